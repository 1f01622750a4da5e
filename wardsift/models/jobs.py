"""Predefined modelling jobs over the stays and claims in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.functions.codes import any_slot_starts_with
from wardsift.functions.dates import DateWindow, date_literal
from wardsift.models import (
    outcomes,
    phenotype,
    propensity,
    readmission,
    resource_weight,
    segments,
)
from wardsift.models.logistic import LogisticModel
from wardsift.models.self_controlled import screen_exposures
from wardsift.plans.definitions import (
    ALL_YEARS,
    COPD,
    HEART_ATTACK,
    STUDIED_INTERVENTION,
)
from wardsift.sources.scratch import materialize
from wardsift.sources.store import Store
from wardsift.sources.tables import TableSources, read_records, read_table


def readmission_risk_model(
    spark: SparkSession,
    data_dir: TableSources,
    output_dir: str | None = None,
    *,
    retrain: bool = False,
) -> DataFrame:
    """Score 2022 discharges with the stored model, training it first if missing or ``retrain`` is set."""
    store = Store(spark, output_dir)
    model_name = "readmission_model"
    examples = readmission.build_discharge_examples(
        read_table(spark, data_dir, "stays")
    )
    model = LogisticModel.load(store, model_name)
    # The training and scoring periods end on November 30 so that outcomes are known by year end.
    if retrain or not model.is_trained:
        examples = materialize(examples)
        training_examples = examples.filter(
            F.col("separation_date") <= date_literal("2021-11-30")
        )
        model = readmission.train_risk_model(training_examples)
        model.save(store, model_name)
    scoring_examples = examples.filter(
        DateWindow.of("2022-01-01", "2022-11-30").contains("separation_date")
    )
    return readmission.score_discharges(scoring_examples, model)


def resource_weight_model(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Predict resource weights for stays missing one and for a test set of stays from 2022 onward."""
    return resource_weight.predict_weights(
        read_table(spark, data_dir, "stays"), "2022-01-01"
    )


def claims_phenotype_model(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Predict each patient's probability of hospital-confirmed COPD from claims alone."""
    return phenotype.predict_case_probabilities(*read_records(spark, data_dir), COPD)


def propensity_weights(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Compute inverse probability of treatment weights for the studied intervention."""
    return propensity.inverse_probability_weights(_load_subjects(spark, data_dir))


def propensity_matched_pairs(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Match stays with the studied intervention to untreated stays by propensity score."""
    return propensity.match_controls(_load_subjects(spark, data_dir))


def patient_segments(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Cluster patients into six segments, ordered from lowest to highest utilisation."""
    return segments.segment_patients(
        segments.compute_utilisation(*read_records(spark, data_dir))
    )


def intervention_outcome_study(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Save and return the studied intervention's adjusted hazard ratio for readmission."""
    store = Store(spark, output_dir)
    stays = read_table(spark, data_dir, "stays")
    cohort = outcomes.outcome_cohort(stays, STUDIED_INTERVENTION, last_day=ALL_YEARS[1])
    estimates = outcomes.hazard_ratios(store.save("outcome_cohort", cohort))
    return store.save("hazard_ratios", estimates)


def self_controlled_screen(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Compare the heart attack rate in the 30 days after a claim with baseline, per code list."""
    stays, claims = read_records(spark, data_dir)
    heart_attacks = stays.filter(
        any_slot_starts_with(["diag_code_1"], HEART_ATTACK.stay_prefixes)
    )
    code_lists = read_table(spark, data_dir, "code_lists")
    return screen_exposures(
        heart_attacks, claims, code_lists, DateWindow.of(*ALL_YEARS)
    )


def _load_subjects(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    return propensity.build_treatment_subjects(
        read_table(spark, data_dir, "stays"), STUDIED_INTERVENTION
    )
