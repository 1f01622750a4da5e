"""Feature expressions shared by several models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsift.functions.ages import PLAUSIBLE_AGES
from wardsift.functions.records import length_of_stay
from wardsift.layout import DIAGNOSIS_SLOTS, INTERVENTION_SLOTS


def slot_count(slots: Sequence[str]) -> Column:
    """Count the non-null slots in each row."""
    return sum(F.isnotnull(slot).cast("int") for slot in slots)


def scaled_age(age: Column) -> Column:
    """Scale age to roughly -2 to 2, imputing 0 for missing and implausible ages."""
    return F.when(age.between(*PLAUSIBLE_AGES), (age - 50) / 25).otherwise(0.0)


def stay_predictors() -> dict[str, Column]:
    """Return the severity predictors by name. All are non-null for completed stays."""
    return {
        "age": scaled_age(F.col("age_year")),
        "log_days": F.log1p(length_of_stay()),
        "log_waiting_days": F.log1p(F.greatest("alc_days", F.lit(0))),
        "diagnoses": slot_count(DIAGNOSIS_SLOTS) / 4,
        "interventions": slot_count(INTERVENTION_SLOTS) / 2,
        "is_day_care": F.col("care_level").eqNullSafe("day").cast("double"),
    }
