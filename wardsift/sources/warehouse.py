"""Parallel JDBC reads of SQL warehouse views with predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.functions.ages import AgeBand
from wardsift.functions.dates import DateWindow
from wardsift.functions.records import quoted_col
from wardsift.layout import CLAIMS, PATIENT, STAYS

# Some databases limit the size of an IN list, so longer lists are split into chunks.
_MAX_IN_LIST_VALUES = 1_000


class SqlConditions:
    """Builds SQL predicates for a dialect, using portable JDBC escapes for functions and dates."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def name(self, identifier: str) -> str:
        """Quote a column, view or schema name."""
        return self._dialect.quoteIdentifier(identifier)

    def encloses(self, window: DateWindow, start_col: str, end_col: str) -> str:
        """Return the SQL equivalent of ``DateWindow.encloses``."""
        start_predicate = f"{self.name(start_col)} >= {{d '{window.start}'}}"
        if window.end == date.max:
            return f"{start_predicate} AND {self.name(end_col)} IS NOT NULL"
        return f"{start_predicate} AND {self.name(end_col)} < {{d '{window.end + timedelta(days=1)}'}}"

    def in_band(self, band: AgeBand, age_expr: str) -> str:
        """Return a predicate that checks whether ``age_expr`` is within the age band."""
        bounds = {">=": band.lower} | ({} if band.upper is None else {"<=": band.upper})
        finite_bounds = {
            op: max(min(bound, 1e30), -1e30) for op, bound in bounds.items()
        }
        return " AND ".join(
            f"{age_expr} {op} {bound:.16E}" for op, bound in finite_bounds.items()
        )

    def any_equals(self, columns: Sequence[str], codes: Sequence[str]) -> str:
        """Return a predicate that checks whether any column equals one of ``codes``.

        Trailing spaces are significant, even on databases that normally ignore them.
        """
        plain_lists = self._lists(code for code in codes if not code.endswith(" "))
        padded_lists = self._lists(f"{code}." for code in codes if code.endswith(" "))
        terms = []
        for col in map(self.name, columns):
            terms += [
                f"({col} IN ({values}) AND {col} NOT LIKE '% ')"
                for values in plain_lists
            ]
            terms += [
                f"{{fn CONCAT({col}, '.')}} IN ({values})" for values in padded_lists
            ]
        return self.any_of(terms)

    def any_starts_with(self, columns: Sequence[str], prefixes: Sequence[str]) -> str:
        """Return a predicate that checks whether any column starts with one of ``prefixes``.

        Prefixes are grouped into ``IN`` lists by length. Those that are empty, end in a space or
        contain a wildcard use ``LIKE`` instead.
        """
        like_prefixes = [
            p for p in prefixes if p[-1:] in ("", " ") or "%" in p or "_" in p
        ]
        by_length = groupby(
            sorted(sorted(set(prefixes) - set(like_prefixes)), key=len), len
        )
        in_lists = [
            (size, values) for size, group in by_length for values in self._lists(group)
        ]

        def build_predicate(col: str) -> str:
            terms = [self._like(col, prefix) for prefix in like_prefixes]
            terms += [
                f"{_padded_substring(col, 1, size)} IN ({values})"
                for size, values in in_lists
            ]
            return f"({col} IS NOT NULL AND {self.any_of(terms)})"

        return self.any_of([build_predicate(self.name(col)) for col in columns])

    def any_of(self, terms: Sequence[str]) -> str:
        """Combine one or more terms with ``OR``, as a balanced tree to limit parser nesting."""
        if len(terms) == 1:
            return terms[0]
        middle = len(terms) // 2
        return f"({self.any_of(terms[:middle])} OR {self.any_of(terms[middle:])})"

    def _like(self, col: str, prefix: str) -> str:
        def build_like(pattern: str) -> str:
            # On a bare column, a database may rewrite LIKE as a range and pad its bounds.
            escaped = self._dialect.compileValue(f"{pattern.replace('!', '!!')}%")
            return f"{{fn CONCAT({col}, '')}} LIKE {escaped} ESCAPE '!'"

        if "_" not in prefix:
            return build_like(prefix)
        # Some databases count a character above U+FFFF as two. If one could occur at an
        # underscore wildcard, relax the pattern and let Spark apply the exact filter.
        relaxed_like = build_like(prefix.replace("_", "_%"))
        if "_" in prefix.partition("%")[2]:
            return relaxed_like
        positions = [pos for pos, char in enumerate(prefix, 1) if char == "_"]
        maybe_surrogate = self.any_of(
            [f"{_padded_substring(col, pos, 1)} > '\ud7ff'" for pos in positions]
        )
        return f"({build_like(prefix)} OR {relaxed_like} AND {maybe_surrogate})"

    def _lists(self, values: Iterable[str]) -> list[str]:
        literals = map(self._dialect.compileValue, values)
        return [", ".join(chunk) for chunk in batched(literals, _MAX_IN_LIST_VALUES)]


def _padded_substring(column: str, start: int, length: int) -> str:
    """Build a ``SUBSTRING`` of a padded column, as some databases reject out-of-range bounds."""
    padding = " " * (start + length)
    return f"{{fn SUBSTRING({{fn CONCAT({column}, '{padding}')}}, {start}, {length})}}"


@dataclass(frozen=True)
class WarehouseView:
    """A schema-qualified view accessed over JDBC.

    ``options``, such as ``user`` and ``password``, are passed unchanged to Spark's JDBC reader.
    ``connections`` is the maximum number of concurrent connections. Each task opens its own and
    closes it on success or failure. Rows are partitioned by the integer column ``split_by`` modulo
    ``connections``, which avoids skew even for short date ranges. ``split_by`` defaults to the
    record ID, or to the patient key if the view has no record ID.
    """

    url: str = field(repr=False)
    schema: str
    view: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_by: str | None = None

    def read(self, spark: SparkSession, where: str = "1 = 1") -> DataFrame:
        """Read rows matching the SQL predicate ``where``, with the view's column names and types.

        The database evaluates ``where``. Later projections and non-string filters are also pushed
        down. Strings are compared in Spark, so results do not depend on the database's collation.
        """
        sql = SqlConditions(spark, self.url)
        view = f"{sql.name(self.schema)}.{sql.name(self.view)}"
        options = {"fetchsize": "10000", **self.options}
        columns = spark.read.jdbc(self.url, view, properties=options).columns
        predicates = [
            f"({predicate}) AND {where}" for predicate in self._shares(sql, columns)
        ]
        df = spark.read.jdbc(self.url, view, predicates=predicates, properties=options)
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return df.withColumns(
            {name: F.substr(quoted_col(name), F.lit(1)) for name in string_cols}
        )

    def _shares(self, sql: SqlConditions, columns: Sequence[str]) -> list[str]:
        """Return one partition predicate per connection. Every row matches exactly one."""
        if self.split_by and self.split_by not in columns:
            raise ValueError(f"unknown columns in {self.view}: {[self.split_by]}")
        candidates = (self.split_by, STAYS.record_id, CLAIMS.record_id, PATIENT)
        partition_col = next(
            (sql.name(name) for name in candidates if name in columns), None
        )
        if partition_col is None or self.connections <= 1:
            return ["1 = 1"]
        remainder = (
            f"COALESCE({{fn ABS({{fn MOD({partition_col}, {self.connections})}})}}, 0)"
        )
        return [
            f"{remainder} = {partition_id}" for partition_id in range(self.connections)
        ]
