"""Detection of possible duplicate patients based on similar hospital diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import is_valid_patient
from wardsift.layout import ICD10, PATIENT
from wardsift.operators.code_matching import slot_codes
from wardsift.operators.similarity import find_similar_pairs


def find_similar_patients(
    stays: DataFrame, min_codes: int = 8, min_jaccard: float = 0.7
) -> DataFrame:
    """Find patient pairs whose diagnosis sets have a Jaccard similarity of at least ``min_jaccard``.

    Patients with fewer than ``min_codes`` distinct codes are excluded. Set size is bounded by the
    code vocabulary, regardless of how many stays a patient has.
    """
    code_sets = (
        slot_codes(stays.filter(is_valid_patient()), [ICD10], PATIENT)
        .filter(F.col("code") != "")
        .groupBy(F.col(PATIENT).alias("owner"))
        .agg(F.sort_array(F.collect_set("code")).alias("items"))
        .filter(F.size("items") >= min_codes)
    )
    pairs = find_similar_pairs(code_sets, min_jaccard)
    return pairs.toDF("patient_a", "patient_b", "shared_codes", "jaccard")
