"""Helpers for small metadata files, such as manifests, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def folder_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
