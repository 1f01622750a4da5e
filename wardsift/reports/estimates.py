"""Approximate aggregations using sketches, which take a few kilobytes per group of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.dates import month_start
from wardsift.functions.records import is_dated_record, is_valid_patient
from wardsift.layout import CLAIMS, ICD9, PATIENT
from wardsift.operators.code_matching import slot_codes

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# The rank error of an approximate quantile is at most 1/2,000 of the row count.
QUANTILE_ACCURACY = 2_000


def estimate_patients_per_code(claims: DataFrame) -> DataFrame:
    """Estimate the distinct patient count per claim diagnosis and year."""
    year = F.year("serv_dt").alias("service_year")
    codes = slot_codes(claims.filter(is_dated_record(CLAIMS)), [ICD9], year, PATIENT)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(PATIENT, SKETCH_BITS))
    return codes.groupBy("service_year", "code").agg(estimate.alias("patient_estimate"))


def build_monthly_patient_sketches(claims: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of patients per specialty and month."""
    return (
        claims.filter(is_dated_record(CLAIMS) & F.isnotnull("clm_spec"))
        .groupBy("clm_spec", month_start("serv_dt").alias("service_month"))
        .agg(F.hll_sketch_agg(PATIENT, SKETCH_BITS).alias("patients"))
    )


def estimate_rolling_patients(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct patients over a rolling window of ``months`` ending at each sketch."""
    month_offset = F.col("months_ahead")
    return (
        sketches.withColumn(
            "months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy(
            "clm_spec",
            F.add_months("service_month", month_offset).alias("service_month"),
        )
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "patient_estimate"
            ),
            (F.min(month_offset) == 0).alias("has_claims"),
        )
        .filter("has_claims")
        .drop("has_claims")
    )


def estimate_amount_quantiles(
    claims: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the row count and approximate amount percentiles per fee item.

    Each percentile is an observed amount, not an interpolated value.
    """
    fractions = [percent / 100 for percent in percents]
    paid_claims = claims.filter(is_valid_patient() & F.isnotnull("expd_amt"))
    summary = paid_claims.groupBy("fitm").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("expd_amt", fractions, QUANTILE_ACCURACY).alias("amounts"),
    )
    percentile_cols = [
        F.col("amounts")[i].alias(f"p{percent}_amt")
        for i, percent in enumerate(percents)
    ]
    return summary.select("fitm", "row_count", *percentile_cols)
