"""Batch jobs that read, transform and write data."""
