"""Readers and decoders for the feed captures, the event topic and stored tables."""
