"""Age bands, age groups and patient age at the time of service."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from numbers import Real

from pyspark.sql import Column
from pyspark.sql import functions as F

AgeLike = str | Sequence[float | None]

# Matches an age string: digits with an optional decimal part.
AGE_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Recorded ages outside this range are placeholders or data entry errors.
PLAUSIBLE_AGES = (0, 120)


@dataclass(frozen=True)
class AgeBand:
    """Ages from ``lower`` to ``upper`` inclusive; ``upper`` is None for an open-ended band."""

    lower: float
    upper: float | None = None

    @classmethod
    def of(cls, value: AgeLike) -> AgeBand:
        """Parse a pair such as ``(18, 65)`` or a string such as ``"65+"``.

        A missing or non-finite upper bound makes the band open-ended. A non-numeric lower bound
        raises ``ValueError``, so that a typo cannot silently produce an empty cohort.
        """
        match value:
            case str() if re.fullmatch(rf"{AGE_PATTERN}\+", value):
                return cls(float(value[:-1]))
            case [bool(), _] | [_, bool()]:
                pass
            case [Real() as lower, Real() | None as upper] if not math.isnan(lower):
                is_open_ended = upper is None or not math.isfinite(upper)
                return cls(float(lower), None if is_open_ended else float(upper))
        raise ValueError(
            f"malformed age band {value!r}: expected a pair like (18, 65) or '65+'"
        )

    def contains(self, age: Column) -> Column:
        """Return whether ``age`` is within the band, or null if ``age`` is null."""
        return (
            age >= self.lower
            if self.upper is None
            else age.between(self.lower, self.upper)
        )


def service_age() -> Column:
    """Return a claim's service year minus the patient's birth year, ignoring month and day.

    The result is a ``bigint`` to avoid overflow on extreme birth year values.
    """
    return F.year("serv_dt").cast("bigint") - F.col("clnt_birth_year")


def age_group(age: Column) -> Column:
    """Return the reporting group for ``age``, or null if ``age`` is null."""
    return F.when(age < 18, "under 18").when(age < 65, "18-64").when(age >= 65, "65+")
