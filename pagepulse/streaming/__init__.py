"""Structured Streaming queries over the event stream and their sinks."""
