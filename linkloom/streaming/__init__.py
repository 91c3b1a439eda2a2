"""Structured Streaming jobs that consume the edit, link and type feeds."""
