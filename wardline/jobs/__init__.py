"""Batch jobs that read from and publish to storage."""
