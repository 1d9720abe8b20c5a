"""Structured Streaming jobs over arriving feed, request and status-event files."""
