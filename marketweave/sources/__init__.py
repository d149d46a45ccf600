"""Reading the marketplace snapshot and request log."""
