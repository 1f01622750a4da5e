"""Estimate excess physician spending for patients with a disease relative to matched controls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.dates import DateWindow, date_literal, month_index
from wardsift.functions.records import is_dated_record, sum_money, is_valid_patient
from wardsift.layout import CLAIMS, PATIENT, STAYS
from wardsift.operators.records import deduplicate_records
from wardsift.plans.definitions import Disease
from wardsift.sources.scratch import materialize


def compute_excess_spending(
    stays: DataFrame,
    claims: DataFrame,
    disease: Disease,
    period: DateWindow,
    months: int = 12,
) -> DataFrame:
    """Compare mean case and control spending in the ``months`` around each case's first admission.

    Each case is compared, in the same calendar month, with all patients without the disease who
    have the same gender and birth year on their latest claim. Both sides are aggregated by stratum
    and month before the join, which avoids generating individual case-control pairs.
    """
    month = F.col("month")
    is_control = F.isnull("onset")
    first_month, last_month = (
        month_index(date_literal(day)) for day in (period.start, period.end)
    )
    stratum = F.struct("clnt_gndr", "clnt_birth_year").alias("stratum")
    has_demographics = F.isnotnull("clnt_gndr") & F.isnotnull("clnt_birth_year")
    claim_columns = ("serv_dt", "expd_amt", "clnt_gndr", "clnt_birth_year")
    monthly_spending = materialize(
        deduplicate_records(claims.filter(is_valid_patient()), CLAIMS, *claim_columns)
        .groupBy(PATIENT, month_index("serv_dt").alias("month"))
        .agg(
            sum_money().alias("spent"),
            F.max(F.when(has_demographics, F.struct("msp_id", stratum))).alias(
                "latest"
            ),
        )
    )
    onsets = (
        stays.filter(is_dated_record(STAYS) & disease.on_stay())
        .groupBy(PATIENT)
        .agg(F.min(month_index("admission_date")).alias("onset"))
    )
    strata = monthly_spending.groupBy(PATIENT).agg(
        F.max("latest").stratum.alias("stratum")
    )
    patients = materialize(
        strata.filter(F.isnotnull("stratum")).join(onsets, PATIENT, "left")
    )

    counts = patients.groupBy("stratum", "onset").count()
    totals = (
        monthly_spending.join(patients, PATIENT)
        .groupBy("stratum", "onset", "month")
        .agg(F.sum("spent").alias("spent"))
    )
    control_counts = counts.filter(is_control).select(
        "stratum", F.col("count").alias("controls")
    )
    control_totals = totals.filter(is_control).select(
        "stratum", month, F.col("spent").alias("usual")
    )
    expected_spending = (
        F.col("count") * F.zeroifnull("usual").cast("double") / F.col("controls")
    )
    means = (
        counts.withColumn(
            "relative_month", F.explode(F.sequence(F.lit(-months), F.lit(months)))
        )
        .withColumn("month", F.col("onset") + F.col("relative_month"))
        .filter(month.between(first_month, last_month))
        .join(control_counts, "stratum")
        .join(control_totals, ["stratum", "month"], "left")
        .join(totals, ["stratum", "onset", "month"], "left")
        .groupBy("relative_month")
        .agg(
            F.sum("count").alias("case_count"),
            (F.zeroifnull(F.sum("spent")).cast("double") / F.sum("count")).alias(
                "observed_mean"
            ),
            (F.sum(expected_spending) / F.sum("count")).alias("expected_mean"),
        )
        .withColumn("excess_mean", F.col("observed_mean") - F.col("expected_mean"))
    )
    month_spine = claims.sparkSession.range(-months, months + 1)
    month_spine = month_spine.select(F.col("id").cast("int").alias("relative_month"))
    return month_spine.join(means, "relative_month", "left").fillna(0, ["case_count"])
