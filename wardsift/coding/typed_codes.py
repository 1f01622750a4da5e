"""Normalize raw hospital-submitted codes to the warehouse format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.codes import stored_diagnosis, stored_intervention


def normalize_submitted_diagnoses(submissions: DataFrame) -> DataFrame:
    """Return the raw and normalized diagnosis code for each submission and position."""
    raw_codes = submissions.select("submission_id", "diag_codes").distinct()
    return raw_codes.select("submission_id", F.posexplode("diag_codes")).select(
        "submission_id",
        (F.col("pos") + 1).alias("code_position"),
        F.col("col").alias("typed_code"),
        stored_diagnosis("col").alias("stored_code"),
    )


def count_intervention_spellings(submissions: DataFrame) -> DataFrame:
    """Count the uses, submissions and distinct spellings of each normalized intervention code."""
    exploded_codes = (
        submissions.filter(F.size("interv_codes") > 0)
        .select("submission_id", "interv_codes")
        .distinct()
        .withColumn("stored", F.transform("interv_codes", stored_intervention))
        .select("stored", F.posexplode("interv_codes").alias("pos", "typed_code"))
        .filter(F.isnotnull("typed_code"))
        .withColumn("stored_code", stored_intervention("typed_code"))
    )
    is_first_in_submission = (
        F.array_position("stored", F.col("stored_code")) == F.col("pos") + 1
    )
    return exploded_codes.groupBy("stored_code").agg(
        F.count("*").alias("use_count"),
        F.count_if(is_first_in_submission).alias("submission_count"),
        F.count_distinct("typed_code").alias("spelling_count"),
    )
