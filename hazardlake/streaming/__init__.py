"""Structured Streaming jobs over the hazard topics."""
