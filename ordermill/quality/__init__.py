"""Data quality checks on accepted rows. They report issues but never block a run or modify data."""
