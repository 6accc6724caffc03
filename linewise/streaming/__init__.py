"""Structured Streaming versions of the jobs that run continuously."""
