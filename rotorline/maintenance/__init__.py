"""Batch jobs for table maintenance. Each is safe to interrupt and rerun."""
