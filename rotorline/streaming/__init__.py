"""Structured Streaming jobs with checkpoint recovery and idempotent batch writes."""
