"""Ingestion of raw hospital stay submissions into the slot layout used by extracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.codes import stored_diagnosis, stored_intervention
from wardsift.functions.dates import parse_date_lenient
from wardsift.functions.logic import first_failed_check
from wardsift.functions.records import is_valid_patient
from wardsift.layout import (
    DIAGNOSIS_SLOTS,
    INTERVENTION_SLOTS,
    PATIENT,
    SUBMISSION_SCHEMA,
)
from wardsift.sources.keyed import KeyedTable
from wardsift.sources.store import Store
from wardsift.sources.tables import require_schema

_RAW_DATE_COLUMNS = {
    "admission_date": "admission_text",
    "separation_date": "separation_text",
}


def parse_submission_dates(submissions: DataFrame) -> DataFrame:
    """Parse each submission's two dates and count the non-null values that fail to parse."""
    parse_failures = sum(
        (F.isnotnull(raw_col) & F.isnull(date_col)).cast("int")
        for date_col, raw_col in _RAW_DATE_COLUMNS.items()
    )
    parsed = _with_parsed_dates(submissions).withColumn(
        "unreadable_count", parse_failures
    )
    return parsed.select(
        "submission_id", *_RAW_DATE_COLUMNS, "unreadable_count"
    ).distinct()


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Add parsed dates, normalised codes and ``rejection`` (the first failed check, or null)."""
    require_schema(submissions, SUBMISSION_SCHEMA, "stay_submissions")
    parsed = _with_parsed_dates(submissions).withColumns(
        {
            "diagnoses": _normalize_codes("diag_codes", stored_diagnosis),
            "interventions": _normalize_codes("interv_codes", stored_intervention),
        }
    )
    checks = {
        "missing_stay_id": F.isnotnull("dad_id"),
        "invalid_patient_key": is_valid_patient(),
        "unreadable_admission_date": F.isnotnull("admission_date"),
        "unreadable_separation_date": F.isnotnull("separation_date"),
        "no_diagnosis": F.size("diagnoses") > 0,
        "too_many_diagnoses": F.size("diagnoses") <= len(DIAGNOSIS_SLOTS),
        "too_many_interventions": F.size("interventions") <= len(INTERVENTION_SLOTS),
    }
    return parsed.withColumn("rejection", first_failed_check(checks))


def load_submissions(submissions: DataFrame, store: Store) -> DataFrame:
    """Upsert each stay's latest valid submission into ``submitted_stays`` and return that table.

    Invalid submissions are quarantined in ``rejected_submissions`` with a rejection reason. Writes
    to both tables are idempotent and independent of load order.
    """
    validated = validate_submissions(submissions)

    rejected = validated.filter(F.isnotnull("rejection")).select(
        *submissions.columns, "rejection"
    )
    quarantine = KeyedTable(
        store, "rejected_submissions", ["submission_id"], rejected.schema
    )
    quarantine.upsert(rejected.distinct())

    accepted = validated.filter(F.isnull("rejection")).select(
        "dad_id",
        "submission_id",
        PATIENT,
        "age_year",
        "hospital",
        *_RAW_DATE_COLUMNS,
        *_to_slot_columns("diagnoses", DIAGNOSIS_SLOTS),
        *_to_slot_columns("interventions", INTERVENTION_SLOTS),
        "received_at",
    )
    stay_table = KeyedTable(store, "submitted_stays", ["dad_id"], accepted.schema)
    stay_table.upsert_newer(accepted, order=["received_at", "submission_id"])
    return stay_table.read()


def _with_parsed_dates(submissions: DataFrame) -> DataFrame:
    return submissions.withColumns(
        {
            date_col: parse_date_lenient(raw_col)
            for date_col, raw_col in _RAW_DATE_COLUMNS.items()
        }
    )


def _normalize_codes(raw_col: str, normalize: Callable[[Column], Column]) -> Column:
    return F.filter(
        F.transform(F.coalesce(raw_col, F.array()), normalize), lambda code: code != ""
    )


def _to_slot_columns(codes_col: str, slots: Sequence[str]) -> list[Column]:
    return [F.get(codes_col, index).alias(slot) for index, slot in enumerate(slots)]
