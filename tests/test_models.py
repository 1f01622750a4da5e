"""Test models on held-out data, against brute-force references and on degenerate inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, settings
from tests.tables import claim, make_df, stay, write_tables
from wardsift.catalog import get_reference_sql
from wardsift.journeys.jobs import readmission_30d
from wardsift.layout import PATIENT
from wardsift.models import jobs
from wardsift.models.readmission import build_discharge_examples
from wardsift.models.segments import MEASURES

VALID = "patient_master_key BETWEEN 1 AND 1999999999"
COVARIATES = ["decades", "female", "diagnoses"]
SUBJECTS = f"""
    SELECT DISTINCT dad_id, age_year / 10 AS decades,
        (gender IS NOT DISTINCT FROM 'F')::INT AS female,
        list_count([*COLUMNS('^diag_code_')]) AS diagnoses,
        list_contains([left(c, 5) FOR c IN [*COLUMNS('^interv_code_')]], '1WZ19') AS treated
    FROM stays WHERE {VALID} AND age_year BETWEEN 0 AND 120
"""


def table(result, index):
    arrow = result.toArrow() if hasattr(result, "toArrow") else result
    return arrow.to_pandas().set_index(index, verify_integrity=True).sort_index()


def compute_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("data", "min_area", "max_bias"),
    [("large_sample_dir", 0.68, 0.03), ("sample_dir", 0.6, 0.1), ("awkward_dir", 0, 1)],
)
def test_readmission_auc_and_bias_on_holdout_year(
    request, spark, data, min_area, max_bias
):
    data_dir = request.getfixturevalue(data)
    scored = table(jobs.readmission_risk_model(spark, data_dir), "dad_id")
    outcomes_sql = f"""
        SELECT dad_id, readmitted FROM ({get_reference_sql(readmission_30d)}) SEMI JOIN
            (FROM stays WHERE separation_date BETWEEN '2022-01-01' AND '2022-11-30') USING (dad_id)
    """
    assert scored.readmitted.equals(
        table(run_sql(data_dir, outcomes_sql), "dad_id").readmitted
    )
    assert scored.risk.between(0, 1).all()
    assert compute_auc(scored.readmitted, scored.risk) >= min_area
    assert abs(scored.risk.mean() - scored.readmitted.mean()) <= max_bias


def test_future_stays_change_label_without_leaking_into_features(spark):
    history = [stay(1, "2021-01-01", "2021-01-02"), stay(2, "2021-06-01", "2021-06-05")]
    before, after = (
        build_discharge_examples(make_df(spark, "stays", stays))
        .where("dad_id = 2")
        .first()
        .asDict()
        for stays in (history, [*history, stay(3, "2021-06-06", "2021-06-07")])
    )
    assert not before["readmitted"]
    assert after == before | {"readmitted": True}


def test_saved_model_scores_without_retraining(spark, store, sample_dir, tmp_path):
    first_run_df = jobs.readmission_risk_model(spark, sample_dir, store.folder)
    assert_same_rows(
        jobs.readmission_risk_model(spark, sample_dir, store.folder), first_run_df
    )
    scoring_dir = write_tables(
        tmp_path / "new", stays=[stay(1, "2022-03-01", "2022-03-02")]
    )
    assert (
        jobs.readmission_risk_model(spark, scoring_dir, store.folder).first().risk < 0.3
    )
    assert jobs.readmission_risk_model(spark, scoring_dir).first().risk == 0.5
    assert store.version("readmission_model") == 1


@pytest.mark.parametrize(
    ("data", "max_ratio"),
    [("large_sample_dir", 0.55), ("sample_dir", 0.75), ("awkward_dir", 2)],
)
def test_resource_weight_holdout_rmse_against_mean_baseline(
    request, spark, data, max_ratio
):
    data_dir = request.getfixturevalue(data)
    weights_sql = f"""
        SELECT DISTINCT dad_id, CASE WHEN isfinite(grpr_riw) AND grpr_riw > 0 THEN ln(grpr_riw) END
            AS log_weight, log_weight IS NOT NULL AND year(separation_date) < 2022 AS learnt
        FROM stays WHERE {VALID} AND admission_date <= separation_date
    """
    targets = table(run_sql(data_dir, weights_sql), "dad_id")
    predicted = table(jobs.resource_weight_model(spark, data_dir), "dad_id")
    held_out = targets.log_weight[~targets.learnt]
    assert (predicted.row_role == "test").equals(held_out.notna())
    assert np.isfinite(np.log(predicted.predicted_riw)).all()
    model_mse = ((np.log(predicted.predicted_riw) - held_out) ** 2).mean()
    baseline_mse = ((targets.log_weight[targets.learnt].mean() - held_out) ** 2).mean()
    assert np.sqrt(model_mse / baseline_mse) <= max_ratio


@pytest.mark.parametrize(
    ("data", "min_area", "max_bias"),
    [
        ("large_sample_dir", 0.9, 0.03),
        ("sample_dir", 0.85, 0.03),
        ("awkward_dir", 0, 1),
    ],
)
def test_phenotype_model_identifies_confirmed_cases(
    request, spark, data, min_area, max_bias
):
    data_dir = request.getfixturevalue(data)
    labels_sql = f"""
        SELECT DISTINCT patient_master_key, patient_master_key IN (
            SELECT patient_master_key FROM stays
            WHERE {VALID} AND list_bool_or([c LIKE 'J44%' FOR c IN [*COLUMNS('^diag_code_')]])
        ) AS is_case
        FROM claims WHERE {VALID}
    """
    scored = table(jobs.claims_phenotype_model(spark, data_dir), PATIENT)
    assert scored.is_case.equals(table(run_sql(data_dir, labels_sql), PATIENT).is_case)
    assert scored.case_probability.between(0, 1).all()
    assert compute_auc(scored.is_case, scored.case_probability) >= min_area
    assert abs(scored.case_probability.mean() - scored.is_case.mean()) <= max_bias


def test_patient_label_does_not_leak_into_own_prediction(spark, tmp_path):
    # Once a session has used an Observation, it cannot be serialised to tasks with a new model.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    claims = [
        claim(n, patient=n, diag_cd="496" if n < 10 else "780") for n in range(1, 31)
    ]
    probabilities = []
    for first_case in (1, 2):
        stays = [stay(n, patient=n, diag_code_1="J440") for n in range(first_case, 8)]
        data_dir = write_tables(tmp_path / str(first_case), stays=stays, claims=claims)
        scored = table(jobs.claims_phenotype_model(spark, data_dir), PATIENT)
        probabilities.append(scored.case_probability)
    abs_diff = (probabilities[0] - probabilities[1]).abs()
    assert abs_diff[1] < 1e-6 < 0.01 < abs_diff.max()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_propensities_maximise_penalised_likelihood(request, spark, data):
    data_dir = request.getfixturevalue(data)
    subjects = table(run_sql(data_dir, SUBJECTS), "dad_id")
    fitted = table(jobs.propensity_weights(spark, data_dir), "dad_id")
    assert fitted.treated.equals(subjects.treated)
    design = np.column_stack([np.ones(len(subjects)), subjects[COVARIATES]])
    log_odds = np.log(fitted.propensity / (1 - fitted.propensity))
    coefficients = np.linalg.lstsq(design, log_odds)[0]
    assert np.allclose(design @ coefficients, log_odds)
    gradient = design.T @ (subjects.treated - fitted.propensity) - [
        0,
        *coefficients[1:],
    ]
    assert np.abs(gradient).max() < 1e-8
    assignment_probability = fitted.propensity.where(
        fitted.treated, 1 - fitted.propensity
    )
    assert np.allclose(fitted.study_weight * assignment_probability, 1)


@pytest.fixture
def scarce_controls_dir(tmp_path):
    """Write stays where most older patients are treated, leaving too few matching controls."""
    rng = np.random.default_rng(4)
    stays = [
        stay(
            n, age_year=age, interv_code_3="1WZ19" if rng.random() < age / 100 else None
        )
        for n, age in enumerate(rng.integers(0, 100, 600).tolist())
    ]
    return write_tables(tmp_path, stays=stays)


@pytest.mark.parametrize(
    "data", ["large_sample_dir", "awkward_dir", "scarce_controls_dir"]
)
def test_matching_is_maximal_balanced_and_within_caliper(request, spark, data):
    data_dir = request.getfixturevalue(data)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs = table(jobs.propensity_matched_pairs(spark, data_dir), "dad_id")
    cohort = table(jobs.propensity_weights(spark, data_dir), "dad_id")
    treated = cohort[cohort.treated]
    untreated = cohort[~cohort.treated]
    assert pairs.index.equals(treated.index)
    assert np.allclose(pairs.propensity, treated.propensity)

    matched = pairs.dropna().astype({"control_dad_id": int})
    assert matched.control_dad_id.is_unique
    assert np.allclose(
        matched.control_propensity, untreated.propensity[matched.control_dad_id]
    )
    assert ((matched.propensity - matched.control_propensity).abs() <= 0.02).all()
    unmatched_control_scores = untreated.propensity.drop(matched.control_dad_id)
    for propensity in pairs.propensity.drop(matched.index):
        assert ((unmatched_control_scores - propensity).abs() > 0.02).all()
    if len(matched) >= 1_000:
        subjects = table(run_sql(data_dir, SUBJECTS), "dad_id")[COVARIATES]
        cases = subjects.loc[matched.index]
        controls = subjects.loc[matched.control_dad_id]
        assert ((cases.mean() - controls.mean()).abs() <= 0.1 * cases.std()).all()


@pytest.mark.parametrize("code", [None, "1WZ19"])
def test_propensity_with_only_one_group(spark, tmp_path, code):
    data_dir = write_tables(tmp_path, stays=[stay(1, interv_code_1=code)])
    assert jobs.propensity_weights(spark, data_dir).collect() == [
        (1, bool(code), None, None)
    ]
    expected = [(1, 1.0, None, None)] if code else []
    assert jobs.propensity_matched_pairs(spark, data_dir).collect() == expected


@pytest.mark.parametrize(
    ("data", "max_share"),
    [("large_sample_dir", 0.25), ("sample_dir", 0.25), ("awkward_dir", 0.5)],
)
def test_segments_have_low_within_cluster_variance(request, spark, data, max_share):
    data_dir = request.getfixturevalue(data)
    segments_df = jobs.patient_segments(spark, data_dir)
    measures_sql = f"""
        SELECT patient_master_key, count(dad_id), count(msp_id), count(DISTINCT paye_num),
            greatest(sum(expd_amt), 0)
        FROM (FROM stays UNION BY NAME FROM claims) WHERE {VALID} GROUP BY ALL
    """
    assert_same_rows(segments_df.drop("segment"), run_sql(data_dir, measures_sql))
    patients = table(segments_df, PATIENT)
    log_measures = np.log1p(patients[list(MEASURES)].astype(float))
    features = (log_measures - log_measures.mean()) / log_measures.std(ddof=0)
    centroids = features.groupby(patients.segment).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == patients.segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(features)), patients.segment].sum()
    assert inertia <= max_share * (features**2).to_numpy().sum()


def test_models_handle_single_patient(spark, tmp_path):
    stays = [stay(1, grpr_riw=2.0), stay(2, "2022-03-01", "2022-03-02")]
    data_dir = write_tables(tmp_path, stays=stays, claims=[claim(1)])
    assert jobs.readmission_risk_model(spark, data_dir).collect() == [(2, False, 0.0)]
    assert jobs.resource_weight_model(spark, data_dir).collect() == [
        (2, "imputed", 2.0)
    ]
    assert jobs.claims_phenotype_model(spark, data_dir).collect() == [(1, False, 0.5)]
    assert jobs.patient_segments(spark, data_dir).collect() == [(1, 2, 1, 0, 0, 0)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.readmission_risk_model,
        jobs.resource_weight_model,
        jobs.claims_phenotype_model,
        jobs.propensity_weights,
        jobs.propensity_matched_pairs,
        jobs.patient_segments,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
