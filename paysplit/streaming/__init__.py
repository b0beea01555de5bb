"""Structured Streaming jobs that keep forecast, denial, roster and batch tables current."""
