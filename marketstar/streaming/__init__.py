"""Structured Streaming jobs that can be stopped and restarted at any point."""
