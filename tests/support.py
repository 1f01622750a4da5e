"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from wardsift import Store
from wardsift.catalog import get_reference_sql


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(table):
    """Return the rows of an Arrow table or DataFrame as tuples, in a deterministic order."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def get_column_types(table):
    """Return the name and Spark type of each column in an Arrow table."""
    return [
        (f.name, f.dataType.simpleString()) for f in from_arrow_schema(table.schema)
    ]


def values(df, column):
    """Collect one column as a sorted list."""
    return sorted(row[0] for row in df.select(column).collect())


def assert_same_rows(found, expected):
    found = collect_sorted_rows(found)
    expected = collect_sorted_rows(expected)
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result, job, data_dir):
    """Assert that a job's result (a DataFrame or Arrow table) matches its reference SQL."""
    result = result.toArrow() if hasattr(result, "toArrow") else result
    expected = run_sql(data_dir, get_reference_sql(job))
    assert get_column_types(result) == get_column_types(expected), get_column_types(
        result
    )
    assert_same_rows(result, expected)


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_operators(df):
    """Yield the physical operators executed by an action on ``df``, with their metrics."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            yield node
            stack += map(node.children().apply, range(node.children().size()))


@contextmanager
def settings(spark, changed):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(table, write_no=1, *, published):
    """Inject a failure into write number ``write_no`` of ``table`` and expect the block to raise.

    The failure occurs just after the write is published if ``published``, otherwise just before.
    """
    original_publish = Store._publish
    write_counter = count(1)

    def publish_with_failure(store, name, manifest):
        should_fail = name == table and next(write_counter) == write_no
        if published or not should_fail:
            original_publish(store, name, manifest)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Store, "_publish", publish_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _sort_key(row):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list)
    ]
    return repr(exact_values), repr(row)


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
