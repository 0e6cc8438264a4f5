"""Batch jobs that update stored tables through incremental loads."""
