"""Match records against named code lists and measure list coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.logic import bit_mask
from wardsift.functions.records import is_valid_patient
from wardsift.layout import CCI, DIAGNOSIS_SLOTS, ICD9, ICD10, PATIENT
from wardsift.operators.code_matching import exact_hits, prefix_hits, slot_codes


def tag_stays(stays: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the first matched slots and the matched slot count per stay and matching code list."""

    def first_matched_slot(code_system: str) -> Column:
        return F.min(F.when(F.col("code_system") == code_system, F.col("slot_no")))

    # Use one bit per slot to deduplicate repeated stays and overlapping entries in a single shuffle.
    slot_offset = F.when(F.col("code_system") == CCI, len(DIAGNOSIS_SLOTS)).otherwise(0)
    slot_mask = F.bit_or(bit_mask(slot_offset + F.col("slot_no")))
    matches = prefix_hits(
        slot_codes(stays.filter(is_valid_patient()), [ICD10, CCI], "dad_id"), code_lists
    )
    return matches.groupBy("dad_id", "list_name").agg(
        first_matched_slot(ICD10).alias("first_diag_slot"),
        first_matched_slot(CCI).alias("first_interv_slot"),
        F.bit_count(slot_mask).alias("hit_slots"),
    )


def compute_code_coverage(
    stays: DataFrame, claims: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Count matching records and patients per list entry; 0 indicates a mistyped or unused code."""
    stay_codes = slot_codes(
        stays.filter(is_valid_patient()),
        [ICD10, CCI],
        F.col("dad_id").alias("record_id"),
        PATIENT,
    )
    claim_codes = slot_codes(
        claims.filter(is_valid_patient()),
        [ICD9],
        F.col("msp_id").alias("record_id"),
        PATIENT,
    )
    counts = (
        prefix_hits(stay_codes, code_lists)
        .unionByName(exact_hits(claim_codes, code_lists))
        .select("entry_id", PATIENT, "record_id")
        .distinct()
        .groupBy("entry_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(PATIENT).alias("patient_count"),
        )
    )
    entries = code_lists.select("entry_id", "list_name", "code")
    return entries.join(counts, "entry_id", "left").fillna(
        0, ["record_count", "patient_count"]
    )
