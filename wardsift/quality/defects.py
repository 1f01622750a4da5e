"""Checks for source defects that cause extracts to silently drop, duplicate or miss records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.ages import PLAUSIBLE_AGES, service_age
from wardsift.functions.logic import any_of, null_as_false
from wardsift.functions.records import is_valid_patient
from wardsift.layout import (
    CLAIM_SLOTS,
    CLAIMS,
    DIAGNOSIS_SLOTS,
    INTERVENTION_SLOTS,
    STAYS,
    Dataset,
)


def count_defects(stays: DataFrame, claims: DataFrame) -> DataFrame:
    """Count the failing rows per dataset and check, scanning each table once."""
    stay_checks = {
        "missing_date": F.isnull("admission_date") | F.isnull("separation_date"),
        "inverted_dates": F.col("separation_date") < F.col("admission_date"),
        **_common_defect_checks(
            F.col("age_year"), DIAGNOSIS_SLOTS + INTERVENTION_SLOTS
        ),
    }
    claim_checks = {
        "missing_date": F.isnull("serv_dt"),
        **_common_defect_checks(service_age(), CLAIM_SLOTS),
    }
    return _count_failed_checks(stays, STAYS, stay_checks).union(
        _count_failed_checks(claims, CLAIMS, claim_checks)
    )


def _common_defect_checks(age: Column, slots: Sequence[str]) -> dict[str, Column]:
    has_empty_slot = any_of(F.col(slot) == "" for slot in slots)
    return {
        "invalid_key": ~null_as_false(is_valid_patient()),
        "unusable_age": ~null_as_false(age.between(*PLAUSIBLE_AGES)),
        "malformed_code": has_empty_slot | F.concat_ws("", *slots).rlike("[^A-Z0-9]"),
    }


def _count_failed_checks(
    records: DataFrame, dataset: Dataset, defect_checks: Mapping[str, Column]
) -> DataFrame:
    flags_df = records.select(
        dataset.record_id, *(check.alias(name) for name, check in defect_checks.items())
    )
    deduplicated_df = flags_df.groupBy(flags_df.columns).agg(
        F.count("*").alias("copies")
    )
    failure_counts = {
        name: F.sum(F.when(F.col(name), F.col("copies"))) for name in defect_checks
    }
    failure_counts["repeated_row"] = F.sum(F.col("copies") - 1)
    check_structs = [
        F.struct(
            F.lit(dataset.name).alias("dataset"),
            F.lit(name).alias("check_name"),
            F.zeroifnull(failure_count).alias("failed_rows"),
            F.zeroifnull(F.sum("copies")).alias("total_rows"),
        )
        for name, failure_count in failure_counts.items()
    ]
    return deduplicated_df.agg(F.array(*check_structs).alias("lines")).select(
        F.inline("lines")
    )
