"""Idempotent batch jobs that persist their results."""
