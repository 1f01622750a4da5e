"""Utilities for half-open ``[start, stop)`` spans of a document's words or lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.documents import once


def merge_spans(spans: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per ``doc``.

    Spans are merged only if they match on the ``within`` columns, which are kept as struct fields.
    """
    window_spec = Window.partitionBy("doc", *within).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select("doc", *within, "start", "stop")
        .distinct()
        .repartition("doc")
        .withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("span_no", F.count_if("opens").over(window_spec))
        .groupBy("doc", *within, "span_no")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop", *within))).alias(
                "spans"
            )
        )
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint spans, or 0 if ``spans`` is null."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(spans, zero, lambda acc, span: acc + span.stop - span.start), zero
    )


def outside(items: Column, spans: Column) -> Column:
    """Return the array items not covered by ``spans``, which must be sorted and disjoint."""

    def slice_between_spans(items: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(items))
        return F.zip_with(
            starts, stops, lambda start, stop: F.slice(items, start + 1, stop - start)
        )

    return F.flatten(once(items, slice_between_spans))
