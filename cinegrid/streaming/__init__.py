"""Structured Streaming jobs over the rating event feed and the rating log."""
