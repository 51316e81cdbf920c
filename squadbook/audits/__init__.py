"""Data quality checks on the feeds and the store. They report issues but never block a write."""
