"""Batch jobs that read source data and update target tables."""
