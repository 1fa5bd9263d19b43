"""Readers for Parquet tables, SQL databases and the product service."""
