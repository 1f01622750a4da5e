"""Suggested additions to code lists, based on patient-level co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.records import is_valid_patient
from wardsift.layout import CCI, ICD9, ICD10, PATIENT
from wardsift.operators.code_matching import exact_hits, prefix_hits, slot_codes
from wardsift.operators.joins import adaptive_join
from wardsift.sources.scratch import materialize

_CODE_KEYS = ["code_system", "code"]


def suggest_codes(
    stays: DataFrame,
    claims: DataFrame,
    code_lists: DataFrame,
    per_system: int = 5,
    min_shared_patients: int = 5,
) -> DataFrame:
    """Return the most similar unlisted codes for each code list and code system.

    ``similarity`` is the correlation (phi coefficient) between a patient having the code and
    having any code on the list. It is near 1 when both cover the same patients and near 0 for
    codes that are merely common. Malformed codes in the data are never suggested.
    """
    stay_codes = slot_codes(stays.filter(is_valid_patient()), [ICD10, CCI], PATIENT)
    claim_codes = slot_codes(claims.filter(is_valid_patient()), [ICD9], PATIENT)
    patient_codes = materialize(
        stay_codes.union(claim_codes).select(PATIENT, *_CODE_KEYS).distinct()
    )
    total_patients = float(patient_codes.select(PATIENT).distinct().count())

    vocabulary = materialize(
        patient_codes.groupBy(_CODE_KEYS).agg(_patient_count("code_patients"))
    )
    matches = prefix_hits(vocabulary, code_lists).union(
        exact_hits(vocabulary, code_lists)
    )
    listed_codes = materialize(matches.select("list_name", *_CODE_KEYS).distinct())
    by_patient = adaptive_join(patient_codes, listed_codes, _CODE_KEYS).groupBy(PATIENT)
    patient_lists = materialize(
        by_patient.agg(F.collect_set("list_name").alias("lists"))
    )
    list_name = F.explode("lists").alias("list_name")
    list_counts = (
        patient_lists.select(list_name)
        .groupBy("list_name")
        .agg(_patient_count("list_patients"))
    )

    # Join each patient's codes to their few matching lists to avoid a quadratic self-join of codes.
    well_formed = patient_codes.filter(F.col("code").rlike(r"\A[A-Z0-9]+\z"))
    cooccurrences = materialize(
        adaptive_join(well_formed, patient_lists, [PATIENT])
        .select(list_name, *_CODE_KEYS)
        .groupBy("list_name", *_CODE_KEYS)
        .agg(_patient_count("shared_patients"))
        .filter(F.col("shared_patients") >= min_shared_patients)
    )
    unlisted_codes = cooccurrences.join(
        listed_codes, ["list_name", *_CODE_KEYS], "anti"
    )
    candidates = unlisted_codes.join(vocabulary, _CODE_KEYS).join(
        list_counts, "list_name"
    )
    return _select_top_suggestions(candidates, total_patients, per_system)


def _patient_count(name: str) -> Column:
    return F.count("*").alias(name)


def _select_top_suggestions(
    candidates: DataFrame, total_patients: float, per_system: int
) -> DataFrame:
    count_cols = ["shared_patients", "code_patients", "list_patients"]
    n_shared, n_code, n_list = (F.col(name).cast("double") for name in count_cols)
    numerator = total_patients * n_shared - n_code * n_list
    denominator = F.sqrt(
        (n_code * (total_patients - n_code)) * (n_list * (total_patients - n_list))
    )
    list_window = Window.partitionBy("list_name", "code_system")
    rank_window = list_window.orderBy(F.desc("similarity"), "code")
    return (
        candidates.withColumn("similarity", F.try_divide(numerator, denominator))
        .filter(F.col("similarity") > 0)
        .withColumn("suggestion_no", F.row_number().over(rank_window))
        .filter(F.col("suggestion_no") <= per_system)
        .select(
            "list_name",
            "code_system",
            "suggestion_no",
            "code",
            "similarity",
            *count_cols,
        )
    )
