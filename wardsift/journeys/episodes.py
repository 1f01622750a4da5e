"""Group a patient's stays so that each hospitalisation is counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.records import is_completed_stay
from wardsift.layout import PATIENT, STAYS
from wardsift.operators.records import deduplicate_records
from wardsift.operators.temporal import with_run_start


def merge_episodes(stays: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """Merge each patient's overlapping, nested or adjacent stays into one row per episode."""
    deduplicated = deduplicate_records(
        stays.filter(is_completed_stay()),
        STAYS,
        "admission_date",
        "separation_date",
        "hospital",
    )
    intervals = deduplicated.groupBy(PATIENT, "admission_date", "hospital").agg(
        F.max("separation_date").alias("separation_date"), F.count("*").alias("stays")
    )
    return (
        with_run_start(intervals, "admission_date", "separation_date", max_gap_days)
        .groupBy(PATIENT, F.col("run_start").alias("episode_start"))
        .agg(
            F.max("separation_date").alias("episode_end"),
            F.sum("stays").alias("stay_count"),
            F.count_distinct("hospital").alias("hospital_count"),
        )
    )


def select_index_stays(stays: DataFrame, washout_days: int = 30) -> DataFrame:
    """Select each patient's index stays and count the subsequent stays attributed to each.

    A new index stay must begin more than ``washout_days`` after the previous index stay ended.
    Each selection depends on the previous one, so this uses a fold. Only the first stay of a day
    is eligible, so the fold can iterate over a patient's admission dates instead of every stay.
    """
    deduplicated = deduplicate_records(
        stays.filter(is_completed_stay()), STAYS, "admission_date", "separation_date"
    )
    daily_admissions = deduplicated.groupBy(PATIENT, "admission_date").agg(
        F.min("dad_id").alias("dad_id"),
        F.min_by("separation_date", "dad_id").alias("separation_date"),
        F.count("*").alias("stays"),
    )
    cumulative_stays = F.sum("stays").over(
        Window.partitionBy(PATIENT).orderBy("admission_date")
    )
    day = F.struct("admission_date", "separation_date", "dad_id", "stays_before")
    histories = (
        daily_admissions.withColumn("stays_before", cumulative_stays - F.col("stays"))
        .groupBy(PATIENT)
        .agg(
            F.sort_array(F.collect_list(day)).alias("days"),
            F.sum("stays").alias("all_stays"),
        )
    )

    def append_if_index_stay(acc: Column, candidate: Column) -> Column:
        gap = F.datediff(
            candidate["admission_date"], F.element_at(acc, -1)["separation_date"]
        )
        return F.when(gap > washout_days, F.concat(acc, F.array(candidate))).otherwise(
            acc
        )

    index_stays = F.aggregate("days", F.slice("days", 1, 1), append_if_index_stay)
    next_index_offset = F.lead("col.stays_before").over(
        Window.partitionBy(PATIENT).orderBy("pos")
    )
    absorbed_count = (
        F.coalesce(next_index_offset, "all_stays") - F.col("col.stays_before") - 1
    )
    return histories.select(PATIENT, "all_stays", F.posexplode(index_stays)).select(
        "col.dad_id",
        PATIENT,
        (F.col("pos") + 1).alias("index_no"),
        absorbed_count.alias("absorbed_stays"),
    )
