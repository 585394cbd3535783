"""Structured Streaming jobs over the transaction feed and landed CSV files."""
