"""Patient re-identification risk from the quasi-identifiers in an extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.layout import PATIENT, STAYS
from wardsift.operators.records import deduplicate_records


def compute_disclosure_risk(
    stay_extract: DataFrame,
    age_steps: Sequence[int] = (1, 5, 10, 20),
    min_patients: int = 5,
) -> DataFrame:
    """Count the stays that violate k-anonymity at each generalisation level of age and hospital.

    Stays with the same gender, age and hospital form an equivalence class. A stay is exposed if
    its class has fewer than ``min_patients`` distinct patients.
    """
    generalization_cols = ["age_step", "shows_hospital"]
    equivalence_classes = (
        deduplicate_records(stay_extract, STAYS, "gender", "age_year", "hospital")
        .withColumn("age_step", F.explode(F.lit(list(age_steps))))
        .withColumn("shows_hospital", F.explode(F.lit([True, False])))
        .groupBy(
            *generalization_cols,
            "gender",
            F.floor(F.col("age_year") / F.col("age_step")),
            F.when(F.col("shows_hospital"), F.col("hospital")),
        )
        .agg(F.count("*").alias("stays"), F.count_distinct(PATIENT).alias("patients"))
    )
    exposed_count = F.sum(
        F.when(F.col("patients") < min_patients, F.col("stays")).otherwise(0)
    )
    return equivalence_classes.groupBy(generalization_cols).agg(
        F.count("*").alias("group_count"),
        exposed_count.alias("exposed_stays"),
        (exposed_count / F.sum("stays")).alias("exposed_share"),
    )
