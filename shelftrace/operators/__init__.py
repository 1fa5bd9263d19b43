"""Reusable DataFrame transformations for jobs and reports."""
