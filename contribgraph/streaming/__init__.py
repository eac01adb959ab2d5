"""Structured Streaming jobs that survive restarts."""
