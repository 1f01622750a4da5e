"""Temporal lookups between stays and a patient's other records, without range joins.

Each operator first aggregates its input to one row per patient and day. This bounds each window
partition by the number of calendar days, regardless of the patient's record count. Results are
joined back to the stays with a salted equi-join on patient and day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.logic import null_as_false
from wardsift.layout import PATIENT
from wardsift.operators.joins import USED_SALTS, salted_join, lanes_in_use
from wardsift.operators.ordering import preceding_rows_window


def with_next_event(
    stays: DataFrame,
    after: str,
    events: DataFrame,
    event_day: str,
    details: Sequence[str],
    within_days: int,
) -> DataFrame:
    """Add the patient's first event 1 to ``within_days`` days after each stay's ``after`` date.

    The ``next_event`` struct contains ``event_day`` and ``details``, or is null if there is no
    such event. Same-day ties are broken by ``details`` in ascending order.
    """
    dated_events = events.filter(F.col(event_day).isNotNull()).select(
        PATIENT,
        F.col(event_day).alias("day"),
        F.struct(event_day, *details).alias("event"),
    )
    lookup_keys = stays.select(
        PATIENT, F.col(after).alias("day"), F.col("dad_id").alias("asker")
    )
    next_event = F.last("event", ignorenulls=True).over(
        preceding_rows_window([PATIENT], [F.desc("day")])
    )
    event_lookup = (
        dated_events.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(PATIENT, "day")
        .agg(F.min("event").alias("event"), lanes_in_use("asker"))
        .withColumn("next_event", next_event)
        .filter(
            F.isnotnull(USED_SALTS)
            & (F.datediff(f"next_event.{event_day}", "day") <= within_days)
        )
        .select(PATIENT, F.col("day").alias(after), "next_event", USED_SALTS)
    )
    return salted_join(stays, event_lookup, [PATIENT, after], "dad_id", "left")


def with_event_totals(
    stays: DataFrame,
    first_day: Column,
    last_day: Column,
    events: DataFrame,
    event_day: str,
    daily_measures: Mapping[str, Column],
) -> DataFrame:
    """Add the patient's event totals from ``first_day`` through ``last_day`` to each stay.

    ``stays`` must be deduplicated. ``daily_measures`` aggregate one day's events and must ignore
    all-null rows. Each total is the running sum on ``last_day`` minus the running sum on the day
    before ``first_day``, so the cost is independent of period length and overlap.
    """
    boundaries = F.array(
        F.struct(F.date_sub(first_day, 1).alias("day"), F.lit(False).alias("is_last")),
        F.struct(last_day.alias("day"), F.lit(True).alias("is_last")),
    )
    stay_boundaries = stays.select("*", F.inline(boundaries))
    lookup_keys = stay_boundaries.select(PATIENT, "day", F.col("dad_id").alias("asker"))
    running_window = (
        Window.partitionBy(PATIENT)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        events.filter(F.col(event_day).isNotNull())
        .withColumn("day", F.col(event_day))
        .unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(PATIENT, "day")
        .agg(
            lanes_in_use("asker"),
            *(measure.alias(name) for name, measure in daily_measures.items()),
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in daily_measures}
        )
        .filter(F.isnotnull(USED_SALTS))
    )

    def total_at(name: str, is_boundary: Column) -> Column:
        return F.zeroifnull(F.max(F.when(is_boundary, F.col(name))))

    is_last = F.col("is_last")
    totals = [
        (total_at(name, is_last) - total_at(name, ~is_last)).alias(name)
        for name in daily_measures
    ]
    joined = salted_join(
        stay_boundaries, running_totals, [PATIENT, "day"], "dad_id", "left"
    )
    return joined.groupBy(stays.columns).agg(*totals)


def with_recent_labels(
    stays: DataFrame,
    before: str,
    events: DataFrame,
    event_day: str,
    label: str,
    lookback_days: int,
) -> DataFrame:
    """Add the sorted, distinct ``labels`` of the patient's events 1 to ``lookback_days`` days prior.

    Dates are bucketed into blocks of ``lookback_days``. A lookback window covers the end of one
    block and the start of the next, so it contains a label if and only if it contains the label's
    first or last occurrence in one of those blocks. Labels must come from a fixed vocabulary.
    """

    def block_id(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / lookback_days)

    def is_in_lookback(date_col: str) -> Column:
        return F.datediff(before, date_col).between(1, lookback_days)

    label_date_ranges = events.groupBy(
        PATIENT, block_id(event_day).alias("block"), label
    ).agg(F.min(event_day).alias("first_day"), F.max(event_day).alias("last_day"))
    label_lookup = (
        stays.groupBy(PATIENT, before)
        .agg(lanes_in_use("dad_id"))
        .withColumn("block", F.explode(F.array(block_id(before) - 1, block_id(before))))
        .join(label_date_ranges, [PATIENT, "block"])
        .filter(is_in_lookback("first_day") | is_in_lookback("last_day"))
        .groupBy(PATIENT, before, USED_SALTS)
        .agg(F.sort_array(F.collect_set(label)).alias("labels"))
    )
    labelled = salted_join(stays, label_lookup, [PATIENT, before], "dad_id", "left")
    return labelled.withColumn("labels", F.coalesce("labels", F.array()))


def with_run_start(
    intervals: DataFrame, start: str, end: str, max_gap_days: int
) -> DataFrame:
    """Group intervals into runs (gaps and islands) and add each run's first day as ``run_start``.

    ``intervals`` must be pre-aggregated to a few rows per patient and ``start`` day. An interval
    continues a run if it starts at most ``max_gap_days`` after the latest preceding end date.
    """
    gap_days = F.datediff(
        start, F.max(end).over(preceding_rows_window([PATIENT], [start]))
    )
    marked = intervals.withColumn(
        "run_start", F.when(~null_as_false(gap_days <= max_gap_days), F.col(start))
    )
    running_window = Window.partitionBy(PATIENT).orderBy(start)
    return marked.withColumn("run_start", F.max("run_start").over(running_window))
