"""Discovery of built-in jobs and their reference SQL queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

# A job takes a SparkSession, a data directory and often an output directory; it returns a DataFrame.
Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "coding",
    "quality",
    "curation",
    "delivery",
    "cohorts",
    "journeys",
    "reports",
    "mining",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"wardsift.{package}.jobs") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
