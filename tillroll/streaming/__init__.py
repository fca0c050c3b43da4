"""Structured Streaming jobs that keep the load and the daily summary current."""
