"""Structured Streaming jobs over register rows arriving in load order."""
