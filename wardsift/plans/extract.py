"""Stay and claim extracts that select the records and columns for a study.

An extract is a single filter and projection. It runs without a shuffle on any batch or streaming
DataFrame, returns records rather than patients, and does not deduplicate.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.ages import AgeBand, AgeLike, service_age
from wardsift.functions.codes import (
    DIAGNOSIS_PUNCTUATION,
    INTERVENTION_PUNCTUATION,
    MAX_PUSHDOWN_TERMS,
    Codes,
    any_slot_equals,
    any_slot_starts_with,
    parse_codes,
)
from wardsift.functions.dates import DateLike, DateWindow
from wardsift.functions.logic import all_of, any_of
from wardsift.functions.records import is_valid_patient
from wardsift.layout import (
    CCI,
    CLAIMS,
    ICD9,
    ICD10,
    MAX_PATIENT_KEY,
    MIN_PATIENT_KEY,
    PATIENT,
    SLOTS,
    STAYS,
    Dataset,
)
from wardsift.sources.tables import select_exact_columns, require_columns
from wardsift.sources.warehouse import SqlConditions

ColumnSelection = str | Iterable[str] | None


def select_columns(df: DataFrame, columns: ColumnSelection) -> DataFrame:
    """Select ``columns`` in order, ignoring duplicate names, or all columns if none are given.

    Names are case-sensitive, and an unknown name raises an error.
    """
    names = _normalize_column_names(columns)
    require_columns(df, names, "the source")
    return select_exact_columns(df, names) if names else df


def _normalize_column_names(columns: ColumnSelection) -> tuple[str, ...]:
    if columns is None:
        return ()
    return (columns,) if isinstance(columns, str) else tuple(dict.fromkeys(columns))


class Extract(ABC):
    """Base class for extracts. Invalid arguments raise ``ValueError`` on construction."""

    dataset: ClassVar[Dataset]
    _date_columns: ClassVar[tuple[str, str]]
    _age_column: ClassVar[str]

    def __init__(
        self,
        start: DateLike,
        end: DateLike,
        age: AgeLike | None,
        codes: dict[str, tuple[str, ...]],
        columns: ColumnSelection,
    ) -> None:
        self.window = DateWindow.of(start, end)
        self.age_band = None if age is None else AgeBand.of(age)
        self.codes = {
            system: code_list for system, code_list in codes.items() if code_list
        }
        self.columns = _normalize_column_names(columns)

    @abstractmethod
    def age(self) -> Column:
        """Return the patient age expression used by the age band filter."""

    @abstractmethod
    def code_match(self) -> Column:
        """Return a predicate matching records with any of the listed codes."""

    @abstractmethod
    def _age_in_sql(self, sql: SqlConditions) -> str:
        """Return the SQL equivalent of ``age``."""

    @abstractmethod
    def _code_match_in_sql(self, sql: SqlConditions) -> str:
        """Return the SQL equivalent of ``code_match``."""

    def tests(self) -> dict[str, Column]:
        """Return the active predicates by name, in the order a study flow table reports them."""
        predicates = {
            "window": self.window.encloses(*self._date_columns),
            "valid_key": is_valid_patient(),
        }
        if self.age_band:
            predicates["age"] = self.age_band.contains(self.age())
        if self.codes:
            predicates["codes"] = self.code_match()
        return predicates

    def condition(self) -> Column:
        """Return the combined filter predicate for the extract."""
        return all_of([*self.tests().values(), *self._implied_bounds()])

    def check(self, df: DataFrame) -> None:
        """Raise an error if ``df`` lacks a column required by the filters or the output."""
        required_cols = [PATIENT, *self._date_columns, *self.columns]
        if self.age_band:
            required_cols.append(self._age_column)
        for system in self.codes:
            required_cols.extend(SLOTS[system])
        require_columns(df, required_cols, self.dataset.name)

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter and project ``df``. The column selection never affects which rows are returned."""
        self.check(df)
        return select_columns(df.filter(self.condition()), self.columns)

    def condition_in_sql(self, sql: SqlConditions) -> str:
        """Return the full ``condition`` as SQL for a database, regardless of code list length."""
        predicates = [
            sql.encloses(self.window, *self._date_columns),
            f"{sql.name(PATIENT)} BETWEEN {MIN_PATIENT_KEY} AND {MAX_PATIENT_KEY}",
        ]
        if self.age_band:
            predicates.append(sql.in_band(self.age_band, self._age_in_sql(sql)))
        if self.codes:
            predicates.append(self._code_match_in_sql(sql))
        return " AND ".join(predicates)

    def describe(self) -> dict[str, Any]:
        """Return the arguments as serializable values for logs and extract metadata."""
        return {
            "dataset": self.dataset.name,
            "start": self.window.start.isoformat(),
            "end": self.window.end.isoformat(),
            "age": self.age_band and [self.age_band.lower, self.age_band.upper],
            "codes": {
                system: list(code_list) for system, code_list in self.codes.items()
            },
            "columns": list(self.columns),
        }

    def _implied_bounds(self) -> list[Column]:
        """Return logically redundant predicates that can be pushed down to the source."""
        return []


class StayExtract(Extract):
    """Hospital stays of valid patients, admitted and separated within a date window.

    Stays that cross a window boundary are excluded. ``age`` filters on the stored age.
    ``diagnoses`` and ``interventions`` are code prefixes, with or without punctuation; if both
    are given, a stay may match either. A missing or empty list applies no filter.
    """

    dataset = STAYS
    _date_columns = ("admission_date", "separation_date")
    _age_column = "age_year"

    def __init__(
        self,
        start: DateLike,
        end: DateLike,
        *,
        age: AgeLike | None = None,
        diagnoses: Codes = None,
        interventions: Codes = None,
        columns: ColumnSelection = None,
    ) -> None:
        codes = {
            ICD10: parse_codes(diagnoses, DIAGNOSIS_PUNCTUATION),
            CCI: parse_codes(interventions, INTERVENTION_PUNCTUATION),
        }
        super().__init__(start, end, age, codes, columns)

    def age(self) -> Column:
        return F.col(self._age_column)

    def code_match(self) -> Column:
        num_terms = sum(
            len(SLOTS[system]) * len(prefixes)
            for system, prefixes in self.codes.items()
        )
        # A disjunction can only be pushed down as a whole, so both lists must use the same form.
        pushdown_limit = num_terms if num_terms <= MAX_PUSHDOWN_TERMS else 0
        return any_of(
            any_slot_starts_with(SLOTS[system], prefixes, pushdown_limit)
            for system, prefixes in self.codes.items()
        )

    def _age_in_sql(self, sql: SqlConditions) -> str:
        return sql.name(self._age_column)

    def _code_match_in_sql(self, sql: SqlConditions) -> str:
        code_lists = self.codes.items()
        return sql.any_of(
            [
                sql.any_starts_with(SLOTS[system], prefixes)
                for system, prefixes in code_lists
            ]
        )


class ClaimExtract(Extract):
    """Physician claims of valid patients, with a service date within a date window.

    ``age`` filters on each claim's service year minus its birth year. ``diagnoses`` are exact
    codes, with no normalization or wildcards. A missing or empty list applies no filter.
    """

    dataset = CLAIMS
    _date_columns = ("serv_dt", "serv_dt")
    _age_column = "clnt_birth_year"

    def __init__(
        self,
        start: DateLike,
        end: DateLike,
        *,
        age: AgeLike | None = None,
        diagnoses: Codes = None,
        columns: ColumnSelection = None,
    ) -> None:
        super().__init__(start, end, age, {ICD9: parse_codes(diagnoses)}, columns)

    def age(self) -> Column:
        return service_age()

    def code_match(self) -> Column:
        return any_slot_equals(SLOTS[ICD9], self.codes.get(ICD9, ()))

    def _age_in_sql(self, sql: SqlConditions) -> str:
        # Cast to float so that an out-of-range birth year cannot overflow the subtraction.
        return f"CAST({{fn YEAR({sql.name('serv_dt')})}} AS FLOAT) - {sql.name(self._age_column)}"

    def _code_match_in_sql(self, sql: SqlConditions) -> str:
        return sql.any_equals(SLOTS[ICD9], self.codes[ICD9])

    def _implied_bounds(self) -> list[Column]:
        if self.age_band is None:
            return []
        birth_year = F.col(self._age_column)
        bounds = [birth_year <= self.window.end.year - self.age_band.lower]
        if self.age_band.upper is not None:
            bounds.append(birth_year >= self.window.start.year - self.age_band.upper)
        return bounds


def extract_stays(
    stays: DataFrame, start: DateLike, end: DateLike, **arguments: Any
) -> DataFrame:
    """Build a ``StayExtract`` from the arguments and apply it to ``stays``."""
    return StayExtract(start, end, **arguments).apply(stays)


def extract_claims(
    claims: DataFrame, start: DateLike, end: DateLike, **arguments: Any
) -> DataFrame:
    """Build a ``ClaimExtract`` from the arguments and apply it to ``claims``."""
    return ClaimExtract(start, end, **arguments).apply(claims)
