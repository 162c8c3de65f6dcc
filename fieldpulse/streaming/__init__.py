"""Structured Streaming forms of the event rules and the quality monitor."""
