"""Patient-month panel data for longitudinal analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.dates import DateWindow, date_literal, month_start
from wardsift.functions.records import (
    MONEY_TOTAL_TYPE,
    is_completed_stay,
    is_dated_record,
)
from wardsift.layout import CLAIMS, PATIENT, STAYS
from wardsift.operators.records import deduplicate_records
from wardsift.operators.sizing import ROWS_PER_TASK, estimate_task_count
from wardsift.operators.temporal import with_run_start

_METRIC_TYPES = {
    "claim_count": "bigint",
    "expd_total": MONEY_TOTAL_TYPE,
    "admissions": "bigint",
    "hospital_nights": "int",
}
# Number of salt buckets for the monthly claim aggregation, to avoid skew from placeholder keys.
_LANES = 16


def build_monthly_panel(
    stays: DataFrame,
    claims: DataFrame,
    window: DateWindow,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Aggregate claims, spending, admissions and hospital nights per patient-month in ``window``.

    Each patient has a row for every month from their first record to their last, including months
    with no activity. Nights in overlapping stays count once. Both tables are counted up front so
    that the data can be repartitioned by patient into one partition per ``rows_per_task`` records.
    """
    month = F.col("month")
    num_partitions = estimate_task_count(stays, claims, rows_per_task=rows_per_task)
    min_month, max_month = (
        month_start(date_literal(day)) for day in (window.start, window.end)
    )

    def explode_months(start: Column, end: Column) -> Column:
        start = F.greatest(month_start(start), min_month)
        end = F.least(month_start(end), max_month)
        return F.explode(
            F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
        )

    unique_claims = deduplicate_records(
        claims.filter(is_dated_record(CLAIMS)), CLAIMS, "serv_dt", "expd_amt"
    )
    salt = F.pmod(F.hash(CLAIMS.record_id), F.lit(_LANES))
    claim_totals = (
        unique_claims.withColumns({"month": month_start("serv_dt"), "lane": salt})
        .repartition(num_partitions, PATIENT, month, "lane")
        .groupBy(PATIENT, month, "lane")
        .agg(F.count("*").alias("claim_count"), F.sum("expd_amt").alias("expd_total"))
    )
    intervals = (
        deduplicate_records(
            stays.filter(is_completed_stay()),
            STAYS,
            "admission_date",
            "separation_date",
        )
        .groupBy(PATIENT, "admission_date")
        .agg(F.count("*").alias("admissions"), F.max("separation_date").alias("end"))
        .repartition(num_partitions, PATIENT)
    )
    nights_in_month = F.datediff(
        F.least("end", F.add_months(month, 1)), F.greatest("run_start", month)
    )
    nights = (
        with_run_start(intervals, "admission_date", "end", max_gap_days=0)
        .groupBy(PATIENT, "run_start")
        .agg(F.max("end").alias("end"))
        .withColumn("month", explode_months(F.col("run_start"), F.col("end")))
        .withColumn("hospital_nights", nights_in_month)
    )
    admissions = intervals.withColumn("month", month_start("admission_date"))
    active_months = (
        claim_totals.unionByName(admissions, allowMissingColumns=True)
        .unionByName(nights, allowMissingColumns=True)
        .repartition(num_partitions, PATIENT)
        .groupBy(PATIENT, month)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_TYPES))
    )

    # Fill gaps: each active month also generates zero-filled rows up to the next active month.
    next_active = F.lead(month).over(Window.partitionBy(PATIENT).orderBy(month))
    ranges = active_months.withColumn(
        "until", F.coalesce(F.add_months(next_active, -1), month)
    )
    metric_cols = [
        F.zeroifnull(F.when(F.col("panel_month") == month, F.col(name)))
        .cast(dtype)
        .alias(name)
        for name, dtype in _METRIC_TYPES.items()
    ]
    panel = ranges.withColumn("panel_month", explode_months(month, F.col("until")))
    return panel.select(PATIENT, "panel_month", *metric_cols)
