"""Running sums, maxima and row numbers over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardsift.sources.scratch import materialize

_SLICE_COLUMN = "order_slice"


def preceding_rows_window(
    group: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``sums`` (0 if none) and ``maxima`` (null if none) over a group's preceding rows.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    into evenly sized slices that are scanned independently, then combined with the group's
    aggregates from earlier slices. ``order`` must be unique within a group.
    """
    maxima = maxima or {}
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}

    # Range boundaries vary between evaluations, so materialize the slice assignment.
    range_partitioned = df.repartitionByRange(*group, *order)
    sliced = materialize(
        range_partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )

    preceding_slices = preceding_rows_window(group, [_SLICE_COLUMN])
    offsets = (
        sliced.groupBy(*group, _SLICE_COLUMN)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
        .select(
            F.struct(*group, _SLICE_COLUMN).alias("carried_to"),
            F.count("*").over(preceding_slices).alias("earlier_slices"),
            F.struct(
                *(
                    agg_fn(name).over(preceding_slices).alias(name)
                    for name, (agg_fn, _) in measures.items()
                )
            ).alias("carried"),
        )
        .filter(F.col("earlier_slices") > 0)
    )

    preceding_rows = preceding_rows_window([*group, _SLICE_COLUMN], order)
    running_cols = [
        (
            F.zeroifnull(F.sum(value).over(preceding_rows))
            + F.zeroifnull(f"carried.{name}")
        ).alias(name)
        for name, value in sums.items()
    ] + [
        F.greatest(F.max(value).over(preceding_rows), f"carried.{name}").alias(name)
        for name, value in maxima.items()
    ]
    # Only a slice's first group can span earlier slices, so there is at most one offset per slice.
    join_condition = F.struct(*group, _SLICE_COLUMN) == F.col("carried_to")
    # Partition by slice id, since hash partitioning would distribute the slices unevenly.
    num_partitions = max(
        len(sliced.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = sliced.repartitionById(num_partitions, _SLICE_COLUMN)
    return repartitioned.join(F.broadcast(offsets), join_condition, "left").select(
        *df.columns, *running_cols
    )


def with_position(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group."""
    return with_preceding_aggregates(df, group, order, {"position": F.lit(1)})
