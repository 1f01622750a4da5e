"""Bed occupancy, case mix and readmissions by hospital."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.ages import age_group
from wardsift.functions.dates import DateLike, date_literal
from wardsift.functions.logic import null_as_false
from wardsift.functions.records import (
    is_completed_stay,
    is_dated_record,
    finite_or_null,
    length_of_stay,
)
from wardsift.journeys.around_stays import is_discharge, with_readmission
from wardsift.layout import STAYS
from wardsift.operators.records import deduplicate_records


def compute_bed_census(stays: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Compute admissions, separations and overnight bed occupancy per hospital and day.

    A stay with no separation date is treated as ongoing. Occupancy is the running sum of admissions
    minus separations, so each stay expands to only two rows regardless of its length.
    """
    start_date = date_literal(start)
    end_date = date_literal(end)
    has_inverted_dates = null_as_false(
        F.col("separation_date") < F.col("admission_date")
    )
    valid_stays = stays.filter(
        is_dated_record(STAYS) & F.isnotnull("hospital") & ~has_inverted_dates
    )
    deduped_stays = deduplicate_records(
        valid_stays, STAYS, "hospital", "admission_date", "separation_date"
    )
    stay_events = F.posexplode(F.array("admission_date", "separation_date"))
    daily_counts = (
        deduped_stays.select("hospital", stay_events.alias("leaves", "census_date"))
        .groupBy("hospital", "census_date")
        .agg(
            F.sum(1 - F.col("leaves")).alias("admissions"),
            F.sum("leaves").alias("separations"),
        )
    )
    hospitals = valid_stays.select("hospital").distinct()
    date_spine = hospitals.withColumn(
        "census_date", F.explode(F.sequence(start_date, end_date))
    )
    running_window = Window.partitionBy("hospital").orderBy("census_date")
    return (
        date_spine.join(
            daily_counts.filter(F.col("census_date") <= end_date),
            date_spine.columns,
            "full",
        )
        .fillna(0, ["admissions", "separations"])
        .withColumn(
            "occupied",
            F.sum(F.col("admissions") - F.col("separations")).over(running_window),
        )
        .filter(F.col("census_date") >= start_date)
    )


def compute_case_mix(stays: DataFrame) -> DataFrame:
    """Summarise length of stay, resource weight and ALC days by hospital and major case-mix group.

    Percentiles are exact. They are computed from a histogram of whole days, so no task has to hold
    all of a group's stays in memory.
    """
    group_cols = ["hospital", "cmg_mcc_label"]
    expected_days = finite_or_null("cmg_expct_stay_days")
    deduped_stays = deduplicate_records(
        stays.filter(is_completed_stay()),
        STAYS,
        *group_cols,
        length_of_stay().alias("days"),
        F.when(expected_days > 0, expected_days).alias("expected"),
        finite_or_null("grpr_riw").alias("weight"),
        "alc_days",
    )
    histogram = deduped_stays.groupBy(*group_cols, "days").agg(
        F.count("*").alias("stays"),
        (F.count("expected") * F.col("days")).alias("observed_days"),
        F.sum("expected").alias("expected_days"),
        F.count("weight").alias("weighed_stays"),
        F.sum("weight").alias("weights"),
        F.sum("alc_days").alias("waiting_days"),
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "this_short": F.sum("stays").over(group_window.orderBy("days")),
            "in_group": F.sum("stays").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("this_short") >= percent * F.col("in_group")
        return F.min(F.when(reaches_percentile, F.col("days")))

    return cumulative.groupBy(group_cols).agg(
        F.sum("stays").alias("stay_count"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.try_divide(F.sum("observed_days"), F.sum("expected_days")).alias(
            "observed_to_expected"
        ),
        F.try_divide(F.sum("weights"), F.sum("weighed_stays")).alias("mean_riw"),
        F.zeroifnull(F.sum("waiting_days")).alias("alc_total"),
    )


def compute_readmission_ratios(stays: DataFrame) -> DataFrame:
    """Compute each hospital's observed-to-expected ratio of 30-day readmissions.

    The expected rate for a discharge is the overall rate for its age group and major case-mix
    group (indirect standardisation). ``z_score`` is observed minus expected, in standard
    deviations; an absolute value above 3 is unlikely to be due to chance.
    """
    stratum_cols = ["age_group", "cmg_mcc_label"]
    with_age_group = stays.filter(is_discharge()).withColumn(
        "age_group", age_group(F.col("age_year"))
    )
    discharges = deduplicate_records(
        with_age_group, STAYS, "separation_date", "hospital", *stratum_cols
    )
    stratum_counts = (
        with_readmission(discharges, stays)
        .groupBy("hospital", *stratum_cols)
        .agg(
            F.count("*").alias("discharges"),
            F.count_if("readmitted").alias("readmissions"),
        )
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    with_rates = stratum_counts.withColumn(
        "rate",
        F.sum("readmissions").over(stratum_window)
        / F.sum("discharges").over(stratum_window),
    )
    rate = F.col("rate")
    observed = F.sum("readmissions")
    expected = F.sum(F.col("discharges") * rate)
    stddev = F.sqrt(F.sum(F.col("discharges") * rate * (1 - rate)))
    return with_rates.groupBy("hospital").agg(
        F.sum("discharges").alias("discharge_count"),
        observed.alias("readmission_count"),
        expected.alias("expected_count"),
        F.try_divide(observed, expected).alias("observed_to_expected"),
        F.try_divide(observed - expected, stddev).alias("z_score"),
    )
