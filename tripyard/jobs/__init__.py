"""Batch jobs that read from caller-supplied locations and write to persistent storage."""
