"""Shuffle partition sizing based on row counts.

Spark coalesces shuffle partitions by compressed size. A row of keys and dates compresses to about
ten bytes, but takes about a hundred in each hash table or sort buffer of the task that reads it.
Spark does not coalesce partitions when their count is set explicitly.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def estimate_task_count(*tables: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Count the rows in ``tables`` and return the number of tasks needed, at least one per core."""
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(sum(table.count() for table in tables) / rows_per_task))
