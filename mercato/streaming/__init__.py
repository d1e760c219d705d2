"""Structured Streaming consumers of the message log."""
