"""Writers for partitioned Parquet and CSV tables and for SQL databases."""
