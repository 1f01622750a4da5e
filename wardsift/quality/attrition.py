"""Attrition reports showing which records each extract filter excludes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.dates import DateLike, date_literal, month_start
from wardsift.functions.logic import first_failed_check, null_as_false
from wardsift.functions.records import is_completed_stay
from wardsift.layout import PATIENT, STAYS
from wardsift.operators.records import deduplicate_records
from wardsift.plans.extract import Extract


def build_attrition_table(records: DataFrame, extract: Extract) -> DataFrame:
    """Count the rows and patients remaining after each extract filter, in a single pass."""
    checks = extract.tests()
    steps = ["all", *checks]
    steps_passed = F.coalesce(
        *(F.when(~null_as_false(check), i) for i, check in enumerate(checks.values())),
        F.lit(len(checks)),
    )
    per_patient_df = (
        records.select(PATIENT, steps_passed.alias("passed"))
        .groupBy(PATIENT)
        .agg(
            *(
                F.count_if(F.col("passed") >= i).alias(step)
                for i, step in enumerate(steps)
            )
        )
    )
    row_counts = [F.zeroifnull(F.sum(step)) for step in steps]
    step_structs = [
        F.struct(
            F.lit(i).alias("step_no"),
            F.lit(step).alias("step_name"),
            row_counts[i].alias("row_count"),
            F.count_if(F.isnotnull(PATIENT) & (F.col(step) > 0)).alias("patient_count"),
            (row_counts[max(i - 1, 0)] - row_counts[i]).alias("rows_removed"),
        )
        for i, step in enumerate(steps)
    ]
    return per_patient_df.agg(F.array(*step_structs).alias("lines")).select(
        F.inline("lines")
    )


def exclusion_reasons(records: DataFrame, extract: Extract) -> DataFrame:
    """Return each record's outcome (``kept`` or its first failed check) and failed check count."""
    checks = extract.tests()
    return records.select(
        extract.dataset.record_id,
        F.coalesce(first_failed_check(checks), F.lit("kept")).alias("outcome"),
        sum((~null_as_false(check)).cast("int") for check in checks.values()).alias(
            "failed_count"
        ),
    ).distinct()


def count_boundary_crossings(
    stays: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Count stays by the month boundaries they cross, for each month from ``start`` to ``end``.

    A single-month extract would include only the ``contained`` stays. Stays are pre-aggregated by
    admission and separation month, so only the aggregated spans are exploded into months.
    """
    first_month = month_start(date_literal(start))
    last_month = month_start(date_literal(end))
    admission_month = F.col("admitted")
    separation_month = F.col("separated")
    month = F.col("window_start")
    overlapping_df = stays.filter(
        is_completed_stay()
        & (F.col("admission_date") <= F.last_day(last_month))
        & (F.col("separation_date") >= first_month)
    )
    deduplicated_df = deduplicate_records(
        overlapping_df,
        STAYS,
        month_start("admission_date").alias("admitted"),
        month_start("separation_date").alias("separated"),
    )
    # Add a zero-count span over the whole period so that months with no stays get a row of zeros.
    full_period_df = stays.sparkSession.range(1).select(
        first_month, last_month, F.lit(0)
    )
    spans_df = (
        deduplicated_df.groupBy(admission_month, separation_month)
        .agg(F.count("*").alias("stays"))
        .union(full_period_df)
    )
    months = F.sequence(
        F.greatest(admission_month, first_month),
        F.least(separation_month, last_month),
        F.expr("INTERVAL 1 MONTH"),
    )

    def count_stays_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("stays")).otherwise(0))

    starts_before = admission_month < month
    ends_after = separation_month > month
    by_month = spans_df.withColumn("window_start", F.explode(months)).groupBy(month)
    return by_month.agg(
        F.sum("stays").alias("overlapping"),
        count_stays_if(~starts_before & ~ends_after).alias("contained"),
        count_stays_if(starts_before & ~ends_after).alias("crosses_start"),
        count_stays_if(~starts_before & ends_after).alias("crosses_end"),
        count_stays_if(starts_before & ends_after).alias("crosses_both"),
    )
