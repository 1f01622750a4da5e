"""Patient index derived from stays and claims, since the sources have no patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import event_columns, is_valid_patient
from wardsift.layout import CLAIMS, PATIENT, STAYS


def reconcile_patients(stays: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each valid patient's record counts and most frequent gender and birth year.

    Ties resolve to null for gender and to the earliest value for birth year. ``has_conflict``
    flags patients whose records disagree on either attribute.
    """
    stay_events = stays.select(*event_columns(STAYS), "gender")
    claim_events = claims.select(
        *event_columns(CLAIMS),
        F.col("clnt_gndr").alias("gender"),
        F.col("clnt_birth_year").alias("birth_year"),
    )
    events = stay_events.unionByName(claim_events, allowMissingColumns=True)
    by_birth_year = (
        events.filter(is_valid_patient())
        .distinct()
        .groupBy(PATIENT, "birth_year")
        .agg(
            F.count_if(F.col("dataset") == STAYS.name).alias("stays"),
            F.count_if(F.col("dataset") == CLAIMS.name).alias("claims"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count_if(F.col("gender") == "F").alias("female"),
            F.count_if(F.col("gender") == "M").alias("male"),
        )
    )
    female_count = F.sum("female")
    male_count = F.sum("male")
    sort_key = F.when(
        F.isnotnull("birth_year"), F.struct(-F.col("claims"), "birth_year")
    )
    return by_birth_year.groupBy(PATIENT).agg(
        F.sum("stays").alias("stay_count"),
        F.sum("claims").alias("claim_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.when(female_count > male_count, "F")
        .when(male_count > female_count, "M")
        .alias("gender"),
        F.min(sort_key)["birth_year"].alias("birth_year"),
        (((female_count > 0) & (male_count > 0)) | (F.count("birth_year") > 1)).alias(
            "has_conflict"
        ),
    )
