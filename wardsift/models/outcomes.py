"""Cox proportional hazards model for the effect of an intervention on readmission."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.ages import PLAUSIBLE_AGES
from wardsift.functions.codes import any_slot_starts_with
from wardsift.functions.dates import DateLike, date_literal
from wardsift.functions.logic import null_as_false
from wardsift.functions.records import is_completed_stay, is_valid_patient
from wardsift.layout import DIAGNOSIS_SLOTS, INTERVENTION_SLOTS, PATIENT
from wardsift.models.features import slot_count
from wardsift.operators.temporal import with_next_event
from wardsift.sources.scratch import held
from wardsift.sources.tables import create_literal_table

TERMS = ("treated", "age", "female", "diagnoses")

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


class _Objective(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def outcome_cohort(
    stays: DataFrame, intervention: str, last_day: DateLike, max_days: int = 365
) -> DataFrame:
    """Return each patient's first discharge home with ``TERMS``, ``followup_days`` and ``event``.

    The event is a non-transfer admission. Follow-up is censored after ``max_days`` or at
    ``last_day``, whichever comes first.
    """
    separation_date = F.col("separation_date")
    study_end = date_literal(last_day)
    term_exprs = [
        null_as_false(any_slot_starts_with(INTERVENTION_SLOTS, [intervention])),
        F.col("age_year") / 10,
        F.col("gender").eqNullSafe("F"),
        slot_count(DIAGNOSIS_SLOTS),
    ]
    terms = [expr.cast("double").alias(name) for name, expr in zip(TERMS, term_exprs)]
    is_eligible = (separation_date < study_end) & F.col("age_year").between(
        *PLAUSIBLE_AGES
    )
    index_stays = (
        stays.where(is_completed_stay() & is_eligible & F.isnull("hosp_to"))
        .groupBy(PATIENT)
        .agg(F.min(F.struct(separation_date, "dad_id", *terms)).alias("stay"))
        .select(PATIENT, "stay.*")
    )
    is_observed = F.col("admission_date") <= study_end
    admissions = stays.where(is_valid_patient() & F.isnull("hosp_from") & is_observed)
    cohort = with_next_event(
        index_stays, "separation_date", admissions, "admission_date", [], max_days
    )
    followup_end = F.least(
        "next_event.admission_date", F.date_add(separation_date, max_days), study_end
    )
    outcome = {
        "followup_days": F.datediff(followup_end, separation_date),
        "event": F.isnotnull("next_event"),
    }
    return cohort.withColumns(outcome).drop("next_event")


def hazard_ratios(cohort: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Estimate the hazard ratio and standard error of each term.

    Uses Breslow's method for ties and a unit ridge penalty. Patients with identical covariates and
    follow-up are aggregated up front. Each Newton step then collects only their weighted moments,
    with one row per follow-up day.
    """
    counts = [F.count("*").alias("patients"), F.count_if("event").alias("events")]
    with held(cohort.groupBy("followup_days", *terms).agg(*counts)) as group_counts:
        totals = group_counts.agg(
            *(F.zeroifnull(F.sum(name)) for name in ("patients", "events"))
        ).first()
        beta, information = _maximise_likelihood(group_counts, terms)
    estimates = {
        "term": terms,
        "hazard_ratio": np.exp(beta),
        "std_error": np.sqrt(np.diag(np.linalg.inv(information))),
        "patient_count": totals[0],
        "event_count": totals[1],
    }
    return create_literal_table(cohort.sparkSession, pd.DataFrame(estimates))


def _maximise_likelihood(
    group_counts: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    beta, step_size = np.zeros(len(terms)), 1.0
    best = _evaluate_objective(group_counts, terms, beta)
    for _ in range(_MAX_ITERATIONS):
        step = step_size * np.linalg.solve(best.information, best.gradient)
        if np.abs(step).max() < _TOLERANCE:
            return beta + step, best.information
        candidate = _evaluate_objective(group_counts, terms, beta + step)
        if candidate.value >= best.value - _TOLERANCE * abs(best.value):
            beta = beta + step
            best = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise RuntimeError("the hazard model did not converge")


def _evaluate_objective(
    group_counts: DataFrame, terms: Sequence[str], beta: np.ndarray
) -> _Objective:
    design_cols = [F.lit(1.0), *map(F.col, terms)]
    risk = F.col("patients") * F.exp(
        sum(x * coef for x, coef in zip(design_cols[1:], beta.tolist()))
    )
    by_day = group_counts.groupBy("followup_days").agg(
        F.array(*(F.sum(risk * a * b) for a in design_cols for b in design_cols)).alias(
            "moments"
        ),
        F.array(*(F.sum(F.col("events") * a) for a in design_cols)).alias("observed"),
    )
    daily_rows = sorted(by_day.collect(), reverse=True)
    n_cols = len(design_cols)
    at_risk = np.reshape(
        [row.moments for row in daily_rows], (-1, n_cols, n_cols)
    ).cumsum(axis=0)
    observed = np.reshape([row.observed for row in daily_rows], (-1, n_cols))

    events = observed[:, 0]
    event_terms = observed[:, 1:].sum(axis=0)
    weights = at_risk[:, 0, 0]
    means = at_risk[:, 0, 1:] / weights[:, None]
    covariances = (
        at_risk[:, 1:, 1:] / weights[:, None, None] - means[:, :, None] * means[:, None]
    )
    return _Objective(
        event_terms @ beta - events @ np.log(weights) - beta @ beta / 2,
        event_terms - events @ means - beta,
        np.tensordot(events, covariances, 1) + np.eye(len(terms)),
    )
