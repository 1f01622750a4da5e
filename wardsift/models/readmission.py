"""30-day readmission risk model, using only features available at discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.logic import null_as_false
from wardsift.functions.records import is_dated_record
from wardsift.journeys.around_stays import is_discharge, with_readmission
from wardsift.layout import PATIENT, STAYS
from wardsift.models.features import stay_predictors
from wardsift.models.logistic import LogisticModel
from wardsift.operators.records import deduplicate_records
from wardsift.operators.temporal import with_event_totals
from wardsift.plans.definitions import CARDIAC, COPD
from wardsift.sources.scratch import materialize

_JOURNEY_COLUMNS = (
    "admission_date",
    "separation_date",
    "hosp_from",
    "hosp_to",
    "diag_code_1",
)
_NON_PREDICTOR_COLUMNS = ("dad_id", "separation_date", "readmitted")


def build_discharge_examples(stays: DataFrame) -> DataFrame:
    """Build one row per discharge with ``dad_id``, ``separation_date``, ``readmitted`` and predictors."""
    predictors = {
        **stay_predictors(),
        "has_copd": null_as_false(COPD.on_stay()).cast("double"),
        "has_heart_disease": null_as_false(CARDIAC.on_stay()).cast("double"),
    }
    with_predictors = stays.filter(is_dated_record(STAYS)).withColumns(predictors)
    unique_stays = materialize(
        deduplicate_records(with_predictors, STAYS, *_JOURNEY_COLUMNS, *predictors)
    )
    with_history = with_event_totals(
        unique_stays.filter(is_discharge()),
        first_day=F.date_sub("admission_date", 365),
        last_day=F.date_sub("admission_date", 1),
        events=unique_stays.select("dad_id", PATIENT, "admission_date"),
        event_day="admission_date",
        daily_measures={"recent_stays": F.count("dad_id")},
    )
    log_recent_stays = F.log1p("recent_stays").alias("log_recent_stays")
    return with_readmission(with_history, unique_stays).select(
        *_NON_PREDICTOR_COLUMNS, *predictors, log_recent_stays
    )


def train_risk_model(examples: DataFrame) -> LogisticModel:
    """Train a model to predict ``readmitted`` from the output of ``build_discharge_examples``."""
    predictors = {
        name: F.col(name)
        for name in examples.columns
        if name not in _NON_PREDICTOR_COLUMNS
    }
    return LogisticModel.train(examples, "readmitted", predictors)


def score_discharges(examples: DataFrame, model: LogisticModel) -> DataFrame:
    """Return ``dad_id``, ``readmitted`` and the predicted ``risk`` for each example."""
    return examples.select("dad_id", "readmitted", model.probability().alias("risk"))
