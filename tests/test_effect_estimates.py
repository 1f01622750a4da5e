"""Tests for hazard and rate ratios against patient-level reference likelihoods."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from tests.tables import claim, entries, make_df, stay, write_tables
from wardsift.models.jobs import intervention_outcome_study, self_controlled_screen
from wardsift.models.outcomes import TERMS, outcome_cohort


def day(offset):
    return date(2021, 1, 1) + timedelta(offset)


def test_follow_up_starts_at_first_discharge_home(spark):
    stays = [
        stay(1, day(-9), day(-5), hosp_to="B"),
        stay(2, day(-5), day(0), gender="F", interv_code_9="1WZ19X", diag_code_7="E11"),
        stay(3, day(3), day(4), hosp_from="B"),
        stay(4, day(365), None),
        *(
            stay(i, day(offset), day(offset), patient=2)
            for i, offset in ((5, 0), (6, 0), (7, 366))
        ),
        stay(8, "2022-12-01", "2022-12-30", patient=3),
        stay(9, "2023-01-01", None, patient=3),
        stay(10, "2022-12-01", "2022-12-31", patient=4),
    ]
    cohort_df = outcome_cohort(
        make_df(spark, "stays", stays * 2), "1WZ19", "2022-12-31"
    )
    assert collect_sorted_rows(
        cohort_df.select("dad_id", *TERMS, "followup_days", "event")
    ) == [
        (2, 1, 3, 1, 2, 365, True),
        (5, 0, 3, 0, 1, 365, False),
        (8, 0, 3, 0, 1, 1, False),
    ]


def test_hazard_ratios_maximize_partial_likelihood(spark, store, sample_dir):
    estimates = {
        row.term: row
        for row in intervention_outcome_study(spark, sample_dir, store.folder).collect()
    }
    cohort = store.read("outcome_cohort").toPandas()
    covariates = cohort[list(TERMS)].to_numpy()
    durations = cohort.followup_days.to_numpy()
    at_risk = durations >= durations[cohort.event, None]

    def objective(coefs):
        scores = covariates @ coefs
        return (
            np.sum(scores[cohort.event] - np.log(at_risk @ np.exp(scores)))
            - coefs @ coefs / 2
        )

    def approximate_gradient(func, x):
        differences = [func(x + step) - func(x - step) for step in 0.001 * np.eye(4)]
        return np.array(differences) / 0.002

    fitted_coefs = np.log([estimates[term].hazard_ratio for term in TERMS])
    hessian = approximate_gradient(
        lambda x: approximate_gradient(objective, x), fitted_coefs
    )
    assert np.linalg.solve(
        hessian, approximate_gradient(objective, fitted_coefs)
    ) == pytest.approx(0, abs=1e-5)
    std_errors = np.sqrt(np.diag(np.linalg.inv(-hessian)))
    assert [estimates[term].std_error for term in TERMS] == pytest.approx(
        std_errors, 1e-4
    )
    assert estimates["age"][3:] == (len(cohort), cohort.event.sum())


def test_empty_cohort_estimates_depend_only_on_l2_penalty(spark, empty_dir):
    expected = [(term, 1, 1, 0, 0) for term in sorted(TERMS)]
    assert collect_sorted_rows(intervention_outcome_study(spark, empty_dir)) == expected


def test_risk_days_are_deduplicated_and_clipped_to_observation_period(spark, tmp_path):
    outcomes = [(1, day(0)), (1, day(40)), (1, day(41)), (2, "2019-01-01"), (3, day(0))]
    exposures = [
        (1, day(0)),
        (1, day(10)),
        (2, "2018-12-02"),
        (3, "2022-12-31"),
        (4, day(0)),
    ]
    data_dir = write_tables(
        tmp_path,
        stays=[
            stay(i, admission_date, None, key, diag_code_1="I21")
            for i, (key, admission_date) in enumerate(outcomes * 2)
        ],
        claims=[
            claim(i, service_date, key, diag_cd_2="487")
            for i, (key, service_date) in enumerate(exposures * 2)
        ],
        code_lists=entries(
            ("flu", "icd9", "487"), ("rare", "icd9", "1"), ("stays", "icd10", "I")
        ),
    )
    flu, rare = collect_sorted_rows(self_controlled_screen(spark, data_dir))
    assert (flu[:5], rare) == (("flu", 2, 4, 41, 2), ("rare", 0, 0, 0, 0, None))
    expected = sum(
        n * r * flu[5] / (r * flu[5] + 1461 - r) for n, r in [(3, 40), (1, 1)]
    )
    assert 2 - expected == pytest.approx(math.log(flu[5]))
