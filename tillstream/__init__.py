"""Real-time analytics for an online shop: active devices, CDC routing, wide orders and order search."""

__version__ = "0.1.0"
