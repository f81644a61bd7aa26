"""Models trained on app logs and order history."""
