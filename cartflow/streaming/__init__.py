"""Structured Streaming versions of the order validation and web-session jobs."""
