"""Structured Streaming jobs. Each can be stopped at any moment and resumed from its checkpoint."""
