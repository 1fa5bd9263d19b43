"""Named queries: jobs and reports that run against the tables in one data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write also take a
``target`` directory (by default a scratch directory on shared storage) and return the written
data. Time-dependent queries take ``as_of``.

Each module has a matching ``*_sql`` module with reference implementations in plain DuckDB SQL.
These share no logic with the Spark code, and the tests compare the results of the two.
"""

from datetime import datetime

# Default as-of timestamp for queries, in UTC.
AS_OF = datetime(2024, 4, 30, 12)
