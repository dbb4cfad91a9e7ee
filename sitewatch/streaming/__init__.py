"""Structured Streaming monitors over landed exports and the raw history."""
