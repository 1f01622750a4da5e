"""Study periods, diseases, interventions and age bands used by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import Column

from wardsift.functions.codes import (
    DIAGNOSIS_PUNCTUATION,
    Codes,
    any_slot_equals,
    any_slot_starts_with,
    parse_codes,
)
from wardsift.layout import CLAIM_SLOTS, DIAGNOSIS_SLOTS


class Disease:
    """A disease defined by ICD-10 prefixes for stays and exact ICD-9 codes for claims."""

    def __init__(self, stay_prefixes: Codes = None, claim_codes: Codes = None) -> None:
        self.stay_prefixes = parse_codes(stay_prefixes, DIAGNOSIS_PUNCTUATION)
        self.claim_codes = parse_codes(claim_codes)

    def on_stay(self) -> Column:
        """Return a predicate matching stays with the disease in any diagnosis slot."""
        return any_slot_starts_with(DIAGNOSIS_SLOTS, self.stay_prefixes)

    def on_claim(self) -> Column:
        """Return a predicate matching claims with the disease in any diagnosis slot."""
        return any_slot_equals(CLAIM_SLOTS, self.claim_codes)


COPD = Disease("J44", "496")
ASTHMA = Disease("J45", "493")
AIRWAY = Disease(["J44", "J45"], ["493", "496"])
HEART_ATTACK = Disease("I21", "410")
CARDIAC = Disease(["I21", "I50"], ["410", "428"])

STUDIED_INTERVENTION = "1WZ19"

ALL_YEARS = ("2019-01-01", "2022-12-31")
STUDY_YEAR = ("2021-01-01", "2021-12-31")
PILOT_WINDOW = ("2020-12-01", "2020-12-15")

YOUNG_ADULTS = (18, 40)
WORKING_AGE = (18, 65)
SENIORS = "65+"
