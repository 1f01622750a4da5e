"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardsift.sources.files import escape_glob_path, resolve_hadoop_path

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return _local_scratch_dir()


@cache
def _local_scratch_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='wardsift-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, grouped by application for later cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_dir(spark)}/wardsift-{app_id}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the scratch directory and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. It also gives Spark accurate size statistics,
    so later joins broadcast the result only if it is actually small. The files are deleted when
    the application exits.
    """
    path = new_scratch_path(frame.sparkSession, "step")
    materialized = _write_and_reload(frame, path)
    fs, hadoop_path = resolve_hadoop_path(frame.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    path = new_scratch_path(frame.sparkSession, "held")
    try:
        yield _write_and_reload(frame, path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(frame.sparkSession, path)
        fs.delete(hadoop_path, True)


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob_path(path))
