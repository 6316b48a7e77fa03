"""Structured Streaming versions of the landing and change-feed jobs."""
