"""Resource weight prediction, used to estimate the cost of stays with a missing weight."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.dates import DateLike, date_literal
from wardsift.functions.records import is_completed_stay, finite_or_null
from wardsift.layout import STAYS
from wardsift.models.features import stay_predictors
from wardsift.operators.records import deduplicate_records
from wardsift.sources.scratch import materialize

_CATEGORICAL_COLUMNS = [
    "cmg_mcc_label",
    "cmg_cmg_label",
    "cmgp_riw_atpcl_label",
    "cacs_cd_label",
    "hospital",
]

# Clipping bound that keeps predicted weights finite and positive for outliers.
_MAX_LOG_WEIGHT = 30.0


def predict_weights(stays: DataFrame, training_cutoff: DateLike) -> DataFrame:
    """Predict the resource weight of every completed stay outside the training set.

    The model is a ridge regression of the log weight, trained on stays with a known weight and a
    separation date before ``training_cutoff``. ``row_role`` is ``test`` if the true weight is known
    and ``imputed`` otherwise. If the training set is empty, every stay gets the standard weight 1.
    """
    predictors = {
        **stay_predictors(),
        "log_expected_days": F.zeroifnull(F.ln(finite_or_null("cmg_expct_stay_days"))),
    }
    # Encode as JSON so that null becomes a separate category.
    categoricals = {name: F.to_json(F.array(name)) for name in _CATEGORICAL_COLUMNS}
    label = F.ln(finite_or_null("grpr_riw"))
    is_training = label.isNotNull() & (
        F.col("separation_date") < date_literal(training_cutoff)
    )
    columns = {**predictors, **categoricals, "label": label, "learnt": is_training}
    with_predictors = stays.filter(is_completed_stay()).withColumns(columns)
    examples = materialize(deduplicate_records(with_predictors, STAYS, *columns))

    training = examples.filter("learnt")
    to_score = examples.filter(~F.col("learnt"))
    if n_examples := training.count():
        scored = (
            _build_ridge_pipeline(list(predictors), n_examples)
            .fit(training)
            .transform(to_score)
        )
    else:
        scored = to_score.withColumn("prediction", F.lit(0.0))
    clipped_log_weight = F.greatest(
        F.least("prediction", F.lit(_MAX_LOG_WEIGHT)), F.lit(-_MAX_LOG_WEIGHT)
    )
    return scored.select(
        "dad_id",
        F.when(F.isnull("label"), "imputed").otherwise("test").alias("row_role"),
        F.exp(clipped_log_weight).alias("predicted_riw"),
    )


def _build_ridge_pipeline(numeric_cols: list[str], n_examples: int) -> Pipeline:
    """Build a ridge regression pipeline over numeric and one-hot encoded categorical features.

    The penalty on each coefficient carries about the weight of one training example. With up to
    4,096 features, Spark solves this exactly in a single pass.
    """
    indexed, encoded = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_COLUMNS]
        for suffix in ("index", "vector")
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=_CATEGORICAL_COLUMNS, outputCols=indexed, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=indexed, outputCols=encoded),
            VectorAssembler(inputCols=numeric_cols + encoded, outputCol="features"),
            LinearRegression(regParam=1 / n_examples, standardization=False),
        ]
    )
