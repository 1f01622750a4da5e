"""Pattern matching, indexing, prefix rollups and near-miss detection for stored codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.codes import (
    code_prefix,
    non_null_codes,
    normalized_starts_with,
    matches_prefix,
)
from wardsift.functions.logic import null_as_false
from wardsift.functions.records import is_valid_patient
from wardsift.layout import (
    CCI,
    CLAIMS,
    DIAGNOSIS_SLOTS,
    ICD10,
    INTERVENTION_SLOTS,
    PATIENT,
    STAYS,
    Dataset,
)
from wardsift.operators.code_matching import slot_codes
from wardsift.operators.records import deduplicate_records
from wardsift.plans.definitions import Disease


def find_pattern_matches(
    stays: DataFrame, slot: str, patterns: Sequence[str]
) -> DataFrame:
    """Return one row per stay and prefix pattern matching ``slot``. Patterns are not normalized."""
    matched_patterns = F.array(
        *(F.when(matches_prefix(F.col(slot), p), F.lit(p)) for p in patterns)
    )
    matches = stays.select(
        "dad_id", F.explode(matched_patterns).alias("code_pattern"), slot
    )
    return matches.filter(F.isnotnull("code_pattern") & F.isnotnull(slot)).distinct()


def build_code_index(stays: DataFrame) -> DataFrame:
    """Unpivot the populated code slots of valid patients' stays, preserving slot numbers."""
    deduped_stays = deduplicate_records(
        stays.filter(is_valid_patient()),
        STAYS,
        "admission_date",
        *DIAGNOSIS_SLOTS,
        *INTERVENTION_SLOTS,
    )
    codes = slot_codes(deduped_stays, [ICD10, CCI], "dad_id", PATIENT, "admission_date")
    return codes.select(
        "dad_id", "code_system", "slot_no", "code", PATIENT, "admission_date"
    )


def roll_up_by_prefix(
    stays: DataFrame, lengths: Sequence[int] = (1, 3, 4)
) -> DataFrame:
    """Count stays and patients for each diagnosis prefix of the given lengths."""

    def extract_prefixes(code: Column) -> Column:
        return non_null_codes([code_prefix(code, length) for length in lengths])

    codes = non_null_codes(DIAGNOSIS_SLOTS).alias("codes")
    deduped_stays = deduplicate_records(
        stays.filter(is_valid_patient()), STAYS, "diag_code_1", codes
    )
    prefix = F.explode(
        F.array_distinct(F.flatten(F.transform("codes", extract_prefixes)))
    )
    return (
        deduped_stays.withColumn("code_prefix", prefix)
        .groupBy(F.length("code_prefix").alias("prefix_length"), "code_prefix")
        .agg(
            F.count("*").alias("stay_count"),
            F.count_if(F.startswith("diag_code_1", "code_prefix")).alias(
                "main_stay_count"
            ),
            F.count_distinct(PATIENT).alias("patient_count"),
        )
    )


def find_near_misses(
    stays: DataFrame, claims: DataFrame, disease: Disease
) -> DataFrame:
    """Find records that a ``disease`` extract misses but that prefix-match after normalization.

    These have malformed stored codes or, for claims, codes more specific than the listed code.
    """
    missed_stays = _find_dataset_near_misses(
        stays, STAYS, disease.on_stay(), disease.stay_prefixes
    )
    missed_claims = _find_dataset_near_misses(
        claims, CLAIMS, disease.on_claim(), disease.claim_codes
    )
    return missed_stays.unionByName(missed_claims)


def _find_dataset_near_misses(
    records: DataFrame, dataset: Dataset, is_match: Column, prefixes: Sequence[str]
) -> DataFrame:
    slots = F.posexplode(F.array(*dataset.diagnosis_slots)).alias("pos", "stored_code")
    return (
        records.filter(is_valid_patient() & ~null_as_false(is_match))
        .select(F.col(dataset.record_id).alias("record_id"), slots)
        .filter(normalized_starts_with(F.col("stored_code"), prefixes))
        .groupBy(F.lit(dataset.name).alias("dataset"), "record_id")
        .agg(
            (F.min("pos") + 1).alias("slot_no"),
            F.min_by("stored_code", "pos").alias("stored_code"),
        )
    )
