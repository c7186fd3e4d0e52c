"""Structured Streaming jobs that keep standings and summaries current."""
