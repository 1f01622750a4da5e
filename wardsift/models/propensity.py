"""Propensity score weighting and matching for stays with and without an intervention.

The covariates are age (0 to 120), a female indicator and the number of diagnoses (0 to 25), giving
at most 6,292 strata. Model fitting and match planning need only the stay counts per stratum, which
Spark aggregates. The fit is therefore exact and takes a single pass, regardless of the number of
stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.ages import PLAUSIBLE_AGES
from wardsift.functions.codes import (
    INTERVENTION_PUNCTUATION,
    Codes,
    any_slot_starts_with,
    parse_codes,
)
from wardsift.functions.logic import null_as_false
from wardsift.functions.records import is_valid_patient
from wardsift.layout import DIAGNOSIS_SLOTS, INTERVENTION_SLOTS
from wardsift.models.features import slot_count
from wardsift.models.logistic import LogisticModel
from wardsift.operators.ordering import with_position
from wardsift.sources.scratch import materialize
from wardsift.sources.tables import create_literal_table

_STRATUM_KEYS = ["age_year", "is_female", "diagnoses"]
# Age enters the model in decades, which matters because the coefficients are penalised.
_COVARIATE_SCALES = np.array([10.0, 1.0, 1.0])
_PLAN_BLOCKS = 50_000


def build_treatment_subjects(stays: DataFrame, interventions: Codes) -> DataFrame:
    """Return ``treated`` and the covariates for each stay with a valid patient and plausible age."""
    prefixes = parse_codes(interventions, INTERVENTION_PUNCTUATION)
    subjects = stays.where(
        is_valid_patient() & F.col("age_year").between(*PLAUSIBLE_AGES)
    ).select(
        "dad_id",
        null_as_false(any_slot_starts_with(INTERVENTION_SLOTS, prefixes)).alias(
            "treated"
        ),
        "age_year",
        F.col("gender").eqNullSafe("F").cast("int").alias("is_female"),
        slot_count(DIAGNOSIS_SLOTS).alias("diagnoses"),
    )
    return materialize(subjects.distinct())


def inverse_probability_weights(subjects: DataFrame) -> DataFrame:
    """Compute each subject's propensity score and inverse probability of treatment weight.

    Both are null if the treated or control group is empty.
    """
    model = _fit_propensity_model(_count_by_stratum(subjects))
    propensity = F.when(F.lit(model.is_trained), model.probability())
    assignment_probability = F.when(F.col("treated"), propensity).otherwise(
        1 - propensity
    )
    weight = F.try_divide(F.lit(1.0), assignment_probability)
    return subjects.select(
        "dad_id",
        "treated",
        propensity.alias("propensity"),
        weight.alias("study_weight"),
    )


def match_controls(
    subjects: DataFrame, caliper: float = 0.02, seed: int = 0
) -> DataFrame:
    """Match treated stays 1:1 to controls within ``caliper``, without replacement.

    Stays are numbered within each stratum in a seeded random order. The match plan pairs ranges
    of these positions, so matching reduces to one equi-join on a unique key. Unmatched treated
    stays have null control columns.
    """
    strata = _count_by_stratum(subjects)
    plan = create_literal_table(
        subjects.sparkSession, _build_match_plan(strata, caliper)
    )
    random_key = F.xxhash64(F.lit(seed), "dad_id")
    numbered = with_position(
        subjects, [*_STRATUM_KEYS, "treated"], [random_key, "dad_id"]
    )

    # Bin positions into blocks for the range join, as a large stratum may be split into many ranges.
    # With at most four ranges per stratum on average, the plan stays below 100,000 rows.
    block_size = int((strata["treated"] + strata["controls"]).sum()) // _PLAN_BLOCKS + 1
    start = F.col("first_position")
    position = F.col("position")
    blocks = F.sequence(
        *(F.floor(bound / block_size) for bound in (start, start + F.col("size")))
    )
    ranges = F.broadcast(plan.withColumn("block", F.explode(blocks)))
    offset = position - start
    assigned = (
        numbered.withColumn("block", F.floor(position / block_size))
        .join(ranges, [*_STRATUM_KEYS, "treated", "block"])
        .where((offset >= 0) & (offset < F.col("size")))
        .select("treated", "match_no", offset.alias("seat"), "dad_id", "propensity")
    )
    controls = assigned.where(~F.col("treated")).select(
        "match_no",
        "seat",
        F.col("dad_id").alias("control_dad_id"),
        F.col("propensity").alias("control_propensity"),
    )
    pairs = assigned.where("treated").join(controls, ["match_no", "seat"], "left")
    return pairs.select("dad_id", "propensity", "control_dad_id", "control_propensity")


def _count_by_stratum(subjects: DataFrame) -> pd.DataFrame:
    treated = F.col("treated")
    counts = [
        F.count_if(treated).alias("treated"),
        F.count_if(~treated).alias("controls"),
    ]
    return (
        subjects.groupBy(_STRATUM_KEYS)
        .agg(*counts)
        .toPandas()
        .sort_values(_STRATUM_KEYS, ignore_index=True)
    )


def _fit_propensity_model(strata: pd.DataFrame) -> LogisticModel:
    """Fit a logistic model with a unit ridge penalty on all coefficients except the intercept.

    If either group is empty, return an intercept-only model that predicts 0 or 1.
    """
    if not (strata["treated"].any() and strata["controls"].any()):
        return LogisticModel(np.inf if strata["treated"].any() else -np.inf)
    design = np.column_stack(
        [np.ones(len(strata)), strata[_STRATUM_KEYS].to_numpy() / _COVARIATE_SCALES]
    )
    beta = _fit_ridge_logistic(
        design, strata["treated"].to_numpy(), strata["controls"].to_numpy()
    )
    return LogisticModel(
        float(beta[0]),
        dict(zip(_STRATUM_KEYS, (beta[1:] / _COVARIATE_SCALES).tolist())),
    )


def _build_match_plan(strata: pd.DataFrame, caliper: float) -> pd.DataFrame:
    """Build position ranges within strata, pairing treated and control ranges by ``match_no``.

    Stays are first matched exactly within their stratum. The rest are greedily matched to the
    nearest remaining controls in descending propensity order. Unmatched treated stays form a range
    with no corresponding control range.
    """
    model = _fit_propensity_model(strata)
    coefficients = [model.slopes.get(name, 0.0) for name in _STRATUM_KEYS]
    scores = _sigmoid(
        model.intercept + strata[_STRATUM_KEYS].to_numpy(float) @ coefficients
    )
    remaining = {
        True: np.array(strata["treated"], int),
        False: np.array(strata["controls"], int),
    }
    ranges = []

    def allocate(stratum_by_arm: dict[bool, int]) -> None:
        size = min(remaining[arm][stratum] for arm, stratum in stratum_by_arm.items())
        match_no = len(ranges)
        if size > 0:
            for arm, stratum in stratum_by_arm.items():
                remaining[arm][stratum] -= size
                ranges.append((stratum, arm, match_no, remaining[arm][stratum], size))

    for stratum in range(len(scores)):
        allocate({True: stratum, False: stratum})
    for stratum in np.argsort(-scores, kind="stable"):
        while remaining[True][stratum]:
            distance = np.where(
                remaining[False] > 0, np.abs(scores - scores[stratum]), np.inf
            )
            nearest = distance.argmin()
            allocate(
                {True: stratum, False: nearest}
                if distance[nearest] <= caliper
                else {True: stratum}
            )

    columns = ["cell", "treated", "match_no", "first_position", "size"]
    plan = pd.DataFrame(ranges, columns=columns, dtype="int64").astype(
        {"treated": bool}
    )
    scored_strata = strata[_STRATUM_KEYS].astype("int32").assign(propensity=scores)
    return plan.join(scored_strata, on="cell").drop(columns="cell")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_ridge_logistic(
    design: np.ndarray, successes: np.ndarray, failures: np.ndarray
) -> np.ndarray:
    """Fit grouped outcomes with Newton's method. The first column is the unpenalised intercept."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))

    def loss(beta: np.ndarray) -> float:
        log_odds = design @ beta
        neg_log_likelihood = successes @ np.logaddexp(
            0, -log_odds
        ) + failures @ np.logaddexp(0, log_odds)
        return neg_log_likelihood + beta @ penalty @ beta / 2

    beta = np.zeros(design.shape[1])
    for _ in range(100):
        probability = _sigmoid(design @ beta)
        gradient = (
            design.T @ ((successes + failures) * probability - successes)
            + penalty @ beta
        )
        hessian = (
            design.T * ((successes + failures) * probability * (1 - probability))
        ) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        while loss(beta - step) > loss(beta) * (1 + 1e-12):
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta
