"""Structured Streaming jobs that maintain result tables incrementally."""
