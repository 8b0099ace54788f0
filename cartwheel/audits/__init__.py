"""Data-quality checks of the topic log and the raw table."""
