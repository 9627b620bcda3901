"""Structured Streaming versions of the review and interaction jobs."""
