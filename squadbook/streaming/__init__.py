"""Structured Streaming jobs that update store tables as new feed data arrives."""
