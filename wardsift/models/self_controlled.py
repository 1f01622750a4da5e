"""Self-controlled case series (SCCS) screening of code lists as exposures for an event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.dates import DateWindow, date_literal
from wardsift.functions.records import is_dated_record, is_valid_patient
from wardsift.layout import CLAIMS, ICD9, PATIENT
from wardsift.operators.code_matching import exact_hits, slot_codes

_TOTALS = ("patient_count", "event_days", "risk_days", "risk_events")
# Halving the step size from 32 finds any log ratio in [-64, 64] to double precision.
_BISECTION_STEPS = [32 / 2**i for i in range(60)]


def screen_exposures(
    event_stays: DataFrame,
    claims: DataFrame,
    code_lists: DataFrame,
    observation_window: DateWindow,
    risk_days: int = 30,
) -> DataFrame:
    """Estimate each code list's admission rate ratio in the risk period after a matching claim.

    This is a self-controlled case series: only patients with both event days and risk days
    contribute, so time-invariant patient characteristics cannot confound the ``rate_ratio``. A
    standard normal prior on the log rate ratio keeps the estimate finite.
    """
    cases = (
        event_stays.filter(
            is_valid_patient() & observation_window.contains("admission_date")
        )
        .groupBy(PATIENT)
        .agg(F.collect_set("admission_date").alias("events"))
    )
    claim_codes = slot_codes(
        claims.filter(is_dated_record(CLAIMS)), [ICD9], PATIENT, "serv_dt"
    )
    exposures = (
        exact_hits(claim_codes, code_lists)
        .select("list_name", PATIENT, "serv_dt")
        .distinct()
    )

    # Truncate each risk period at the next claim to avoid double-counting days.
    next_claim_date = F.lead("serv_dt").over(
        Window.partitionBy("list_name", PATIENT).orderBy("serv_dt")
    )
    risk_period = {
        "first": F.greatest(
            F.date_add("serv_dt", 1), date_literal(observation_window.start)
        ),
        "last": F.least(
            F.date_add("serv_dt", risk_days),
            next_claim_date,
            date_literal(observation_window.end),
        ),
    }
    risk_event_count = F.size(
        F.filter("events", lambda day: day.between(F.col("first"), F.col("last")))
    )
    patient_stats = (
        exposures.join(cases, PATIENT)
        .withColumns(risk_period)
        .filter(F.col("first") <= F.col("last"))
        .groupBy("list_name", PATIENT)
        .agg(
            F.lit(1).alias("patient_count"),
            F.max(F.size("events")).alias("event_days"),
            F.sum(F.datediff("last", "first") + 1).alias("risk_days"),
            F.sum(risk_event_count).alias("risk_events"),
        )
    )

    # The likelihood only needs event days per exposure length, so the number of collected cells
    # is bounded by the length of the observation window.
    totals = [F.sum(name).alias(name) for name in _TOTALS]
    list_stats = (
        patient_stats.groupBy("list_name", F.col("risk_days").alias("exposed"))
        .agg(*totals)
        .groupBy("list_name")
        .agg(
            *totals,
            F.sort_array(F.collect_list(F.struct("exposed", "event_days"))).alias(
                "cells"
            ),
        )
        .withColumn(
            "rate_ratio",
            F.exp(
                _estimate_log_rate_ratio(
                    (observation_window.end - observation_window.start).days + 1
                )
            ),
        )
    )
    list_names = (
        code_lists.filter(F.col("code_system") == ICD9).select("list_name").distinct()
    )
    return list_names.join(list_stats.drop("cells"), "list_name", "left").fillna(
        0, _TOTALS
    )


def _estimate_log_rate_ratio(observation_days: int) -> Column:
    """Find the root of the penalised score by bisection. The score decreases in the log ratio."""

    def bisection_step(estimate: Column, step: Column) -> Column:
        def add_expected_events(acc: Column, cell: Column) -> Column:
            weight = cell.exposed * F.exp(estimate)
            return acc + cell.event_days * weight / (
                weight + (observation_days - cell.exposed)
            )

        score = (
            F.col("risk_events")
            - F.aggregate("cells", F.lit(0.0), add_expected_events)
            - estimate
        )
        return estimate + F.signum(score) * step

    return F.aggregate(F.lit(_BISECTION_STEPS), F.lit(0.0), bisection_step)
