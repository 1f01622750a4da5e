"""Date parsing, date expressions and date windows."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = date | str

_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: DateLike) -> date:
    """Parse an argument given as a date or a string such as ``2021-01-31`` or ``2021/1/31``."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    date_match = re.fullmatch("([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})", str(value))
    if not date_match:
        raise ValueError(f"unreadable date {value!r}: expected YYYY-MM-DD")
    try:
        return date(*map(int, date_match.groups()))
    except ValueError as error:
        raise ValueError(f"unreadable date {value!r}: {error}") from error


def date_literal(value: DateLike) -> Column:
    """Return a date literal that is independent of the time zone."""
    return F.lit(parse_date(value).isoformat()).cast("date")


def parse_date_strict(raw_col: Column | str) -> Column:
    """Parse a valid date in exact ``YYYY-MM-DD`` format; return null for anything else."""
    return _extract_date(raw_col, rf"\A(?!0000)({_ISO_DATE})\z")


def parse_date_lenient(raw_col: Column | str) -> Column:
    """Parse like ``parse_date_strict``, ignoring outer spaces and a time after ``T`` or a space."""
    return _extract_date(raw_col, rf"\A *(?!0000)({_ISO_DATE})(?:[T ]|\z)")


def _extract_date(raw_col: Column | str, pattern: str) -> Column:
    return F.regexp_extract(raw_col, pattern, 1).try_cast("date")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range, which is empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def of(cls, start: DateLike, end: DateLike) -> DateWindow:
        """Create a window from two dates or date strings."""
        return cls(parse_date(start), parse_date(end))

    def contains(self, date_col: str) -> Column:
        """Return whether the date in ``date_col`` is within the window."""
        return self.encloses(date_col, date_col)

    def encloses(self, start_col: str, end_col: str) -> Column:
        """Return whether ``start_col`` is on or after ``start`` and ``end_col`` on or before ``end``.

        The two columns are not compared with each other. For timestamp columns, the window
        includes the whole of its last day.
        """
        if self.end == date.max:
            within_upper_bound = F.col(end_col) <= date_literal(self.end)
        else:
            within_upper_bound = F.col(end_col) < date_literal(
                self.end + timedelta(days=1)
            )
        return (F.col(start_col) >= date_literal(self.start)) & within_upper_bound
