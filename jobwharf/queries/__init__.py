"""Entry points that run each operator and job against a directory of input tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that wrap a job run it end
to end, writing to a new scratch directory on shared storage. Each ``*_sql`` module provides DuckDB SQL
reference implementations of its sibling module's queries, which the tests compare against.
"""

from datetime import UTC, datetime

# Default as-of time for queries that need one: the end of the input tables' time range.
SNAPSHOT_TIME = datetime(2025, 3, 1, tzinfo=UTC)
