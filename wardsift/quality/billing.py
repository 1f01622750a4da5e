"""Data quality checks for claim billing and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.dates import month_index, month_start
from wardsift.functions.records import sum_money, is_valid_patient
from wardsift.layout import CLAIMS, PATIENT
from wardsift.operators.joins import broadcast_or_salted_join, with_group_aggregates
from wardsift.operators.ordering import with_preceding_aggregates
from wardsift.operators.records import deduplicate_records
from wardsift.sources.scratch import materialize

_SERVICE_KEYS = [PATIENT, "serv_dt", "paye_num", "fitm"]


def find_duplicate_billings(claims: DataFrame) -> DataFrame:
    """Find paid claims for a service that was already paid under a lower claim ID.

    A service is identified by patient, date, payee and fee item. Reversals are not netted.
    """
    paid_df = claims.filter(is_valid_patient() & (F.col("expd_amt") > 0)).dropna(
        subset=_SERVICE_KEYS
    )
    # Duplicate rows do not affect min/max, so only the few rebilled services need deduplication.
    rebilled_services_df = materialize(
        paid_df.groupBy(_SERVICE_KEYS)
        .agg(
            F.min("msp_id").alias("original_msp_id"),
            F.max("msp_id").alias("last_msp_id"),
        )
        .filter(F.col("original_msp_id") < F.col("last_msp_id"))
    )
    duplicates_df = materialize(
        broadcast_or_salted_join(paid_df, rebilled_services_df, _SERVICE_KEYS, "msp_id")
        .filter(F.col("msp_id") > F.col("original_msp_id"))
        .select("msp_id", "original_msp_id", "expd_amt")
        .distinct()
    )
    billing_count = (F.count("*") + 1).alias("billing_count")
    with_counts_df = with_group_aggregates(
        duplicates_df, ["original_msp_id"], "msp_id", billing_count
    )
    return with_counts_df.select(*duplicates_df.columns, "billing_count")


def match_reversals(claims: DataFrame) -> DataFrame:
    """Match each reversal to the claim it cancels; ``reversed_msp_id`` is null if unmatched.

    A reversal has the same service keys as its claim (null-safe) and the negated amount. It cancels
    the nearest such claim with a lower ID that no earlier reversal has cancelled.
    """
    is_reversal = F.col("is_reversal")
    payments_df = claims.filter(is_valid_patient()).select(
        "msp_id",
        F.struct(*_SERVICE_KEYS, F.abs("expd_amt").alias("amount")).alias("payment"),
        (F.col("expd_amt") < 0).alias("is_reversal"),
    )
    reversals_df = materialize(payments_df.filter(is_reversal).distinct())
    reversal_keys_df = reversals_df.select("payment").distinct()
    candidates_df = broadcast_or_salted_join(
        payments_df.filter(~is_reversal), reversal_keys_df, ["payment"], "msp_id"
    )
    combined_df = reversals_df.unionByName(candidates_df.distinct())

    # As in bracket matching, each reversal pairs with the latest claim at the same nesting depth.
    depth_delta = F.when(is_reversal, -1).otherwise(1)
    depth_df = with_preceding_aggregates(
        combined_df, ["payment"], ["msp_id"], {"depth": depth_delta}
    )
    depth_df = depth_df.withColumn("depth", F.col("depth") + (~is_reversal).cast("int"))
    last_claim = {"reversed_msp_id": F.when(~is_reversal, F.col("msp_id"))}
    matched_df = with_preceding_aggregates(
        depth_df, ["payment", "depth"], ["msp_id"], {}, last_claim
    )
    return matched_df.filter(is_reversal).select(
        "msp_id", "reversed_msp_id", f"payment.{PATIENT}", "payment.amount"
    )


def compute_payment_lags(claims: DataFrame) -> DataFrame:
    """Return claim counts, amounts and cumulative claim share by service month and payment lag."""
    paid_df = claims.filter(
        is_valid_patient() & (F.col("first_paid_date") >= F.col("serv_dt"))
    )
    lag_totals_df = (
        deduplicate_records(paid_df, CLAIMS, "serv_dt", "first_paid_date", "expd_amt")
        .groupBy(
            month_start("serv_dt").alias("service_month"),
            (month_index("first_paid_date") - month_index("serv_dt")).alias(
                "lag_months"
            ),
        )
        .agg(F.count("*").alias("claim_count"), sum_money().alias("expd_total"))
    )
    month_window = Window.partitionBy("service_month")
    cumulative_count = F.sum("claim_count").over(month_window.orderBy("lag_months"))
    return lag_totals_df.withColumn(
        "cumulative_share", cumulative_count / F.sum("claim_count").over(month_window)
    )
