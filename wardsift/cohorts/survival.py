"""Survival analysis of the time from first diagnosis to hospital admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.dates import DateLike, date_literal
from wardsift.functions.records import is_valid_patient
from wardsift.layout import PATIENT
from wardsift.plans.definitions import Disease


def compute_followup_times(
    stays: DataFrame, claims: DataFrame, disease: Disease, study_end: DateLike
) -> DataFrame:
    """Compute days from each patient's first claim for a disease to their next admission for it.

    Patients with no such admission are censored at ``study_end``, with ``had_event`` set to false.
    """
    end_date = date_literal(study_end)
    admission_date = F.col("admission_date")
    entries = (
        claims.filter(
            is_valid_patient() & disease.on_claim() & (F.col("serv_dt") < end_date)
        )
        .groupBy(PATIENT)
        .agg(F.min("serv_dt").alias("entry_date"))
    )
    admissions = stays.filter(
        is_valid_patient() & disease.on_stay() & (admission_date <= end_date)
    )
    event_date = F.min(F.when(admission_date > F.col("entry_date"), admission_date))
    return (
        entries.join(
            admissions.select(PATIENT, admission_date).distinct(), PATIENT, "left"
        )
        .groupBy(PATIENT, "entry_date")
        .agg(
            F.datediff(F.coalesce(event_date, end_date), "entry_date").alias(
                "followup_days"
            ),
            event_date.isNotNull().alias("had_event"),
        )
    )


def kaplan_meier(followup_times: DataFrame) -> DataFrame:
    """Estimate the survival curve from ``compute_followup_times`` output, one row per duration."""
    had_event = F.col("had_event")
    daily_counts = followup_times.groupBy("followup_days").agg(
        F.count_if(had_event).alias("event_count"),
        F.count_if(~had_event).alias("censored_count"),
    )
    # Unpartitioned windows are safe here: there is one row per day, regardless of cohort size.
    days = F.col("followup_days")
    exit_count = F.col("event_count") + F.col("censored_count")
    at_risk = F.sum(exit_count).over(Window.orderBy(days.desc()))
    survival = F.product(1 - F.col("event_count") / F.col("at_risk")).over(
        Window.orderBy(days)
    )
    risk_table = daily_counts.select(
        "followup_days", at_risk.alias("at_risk"), "event_count", "censored_count"
    )
    return risk_table.withColumn("survival", survival)
