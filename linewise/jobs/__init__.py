"""Runnable queries over a folder of raw tables, and whole jobs with explicit
input and output locations."""
