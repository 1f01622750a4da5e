"""Predicates and metrics on the standard stay and claim columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsift.layout import MAX_PATIENT_KEY, MIN_PATIENT_KEY, PATIENT, Dataset

MONEY_TOTAL_TYPE = "decimal(22,2)"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name. Unlike ``col``, treat dots and asterisks literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def is_valid_patient() -> Column:
    """Check that the patient key identifies a real person, not a test or placeholder record."""
    return F.col(PATIENT).between(MIN_PATIENT_KEY, MAX_PATIENT_KEY)


def is_completed_stay() -> Column:
    """Check that a stay has a valid patient and non-null dates, with admission <= separation."""
    return is_valid_patient() & (F.col("admission_date") <= F.col("separation_date"))


def is_dated_record(dataset: Dataset) -> Column:
    """Check that a record has a valid patient and a non-null admission or service date."""
    return is_valid_patient() & F.col(dataset.event_date).isNotNull()


def length_of_stay() -> Column:
    """Return the length of stay in days; 0 for a same-day separation."""
    return F.datediff("separation_date", "admission_date")


def event_columns(dataset: Dataset) -> list[Column]:
    """Return the common event columns: ``dataset``, ``record_id``, patient and ``event_date``."""
    return [
        F.lit(dataset.name).alias("dataset"),
        F.col(dataset.record_id).alias("record_id"),
        F.col(PATIENT),
        F.col(dataset.event_date).alias("event_date"),
    ]


def sum_money(amount: Column | str = "expd_amt") -> Column:
    """Sum the non-null amounts to the cent, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a floating-point column with null."""
    return F.when(F.abs(col_name) < float("inf"), F.col(col_name))
