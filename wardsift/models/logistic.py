"""Logistic models stored as human-readable named coefficients and evaluated in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.sources.store import Store
from wardsift.sources.tables import create_literal_table


def build_logistic_regression() -> LogisticRegression:
    """Build the lightly regularised estimator shared by the logistic models."""
    return LogisticRegression(family="binomial", regParam=0.001, tol=1e-5)


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one coefficient per named predictor. The untrained default predicts 0.5."""

    intercept: float = 0.0
    slopes: dict[str, float] = field(default_factory=dict)

    @classmethod
    def train(
        cls, df: DataFrame, label_col: str, predictors: Mapping[str, Column]
    ) -> LogisticModel:
        """Fit a model to the boolean ``label_col``, or return an untrained one if ``df`` is empty."""
        if df.isEmpty():
            return cls()
        examples = df.select(
            array_to_vector(F.array(*predictors.values()).cast("array<double>")).alias(
                "features"
            ),
            F.col(label_col).cast("double").alias("label"),
        )
        model = build_logistic_regression().fit(examples)
        return cls(
            model.intercept,
            dict(zip(predictors, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, store: Store, name: str) -> LogisticModel:
        """Load the latest model saved under ``name``, or return an untrained one if none exists."""
        if not store.version(name):
            return cls()
        coefficients = store.read(name).first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)

    @property
    def is_trained(self) -> bool:
        """Whether the model has any fitted predictor coefficients."""
        return bool(self.slopes)

    def save(self, store: Store, name: str) -> None:
        """Save the model as a single-row table of coefficients."""
        coefficients = pd.DataFrame([{"intercept": self.intercept, **self.slopes}])
        store.write(name, create_literal_table(store.spark, coefficients))

    def probability(self) -> Column:
        """Return the predicted probability, reading each predictor from the column of the same name."""
        terms = (F.col(name) * coefficient for name, coefficient in self.slopes.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
