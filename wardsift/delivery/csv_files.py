"""Lossless CSV export and import.

Files are UTF-8 with a header. Strings are quoted where needed and embedded quotes are doubled.
Null is written as an empty field and the empty string as ``""``, so strings such as ``NA`` have
no special meaning.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsift.sources.files import escape_glob_path, publish_json, read_json

MANIFEST_FILE = "_delivery.json"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, arguments: Mapping[str, Any], rows_per_file: int = 500_000
) -> None:
    """Write ``df`` as CSV to a new directory, along with a manifest.

    Multiline CSV files are not splittable, so ``rows_per_file`` determines read parallelism. The
    manifest holds the schema, ``arguments``, row count and checksum. It is written last and marks
    the delivery as complete.
    """
    # Single-column output needs a sentinel: a null would produce a blank line, which readers skip.
    null_value = _generate_null_sentinel() if len(df.columns) == 1 else ""
    df.write.options(
        **_CSV_OPTIONS, nullValue=null_value, maxRecordsPerFile=rows_per_file
    ).csv(path)
    manifest = {
        "schema": df.schema.jsonValue(),
        "null": null_value,
        "arguments": {**arguments},
    }
    manifest |= _compute_control_totals(df)
    publish_json(df.sparkSession, f"{path}/{MANIFEST_FILE}", manifest)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and verify a CSV delivery, raising on malformed, missing, extra or modified records."""
    manifest = read_json(spark, f"{path}/{MANIFEST_FILE}")
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        # Empty fields are always read as null. The default would also convert "" to null.
        nullValue=manifest["null"] or _generate_null_sentinel(),
        # The default would drop a NUL character that precedes a quote.
        charToEscapeQuoteEscaping='"',
    )
    df = reader.schema(StructType.fromJson(manifest["schema"])).csv(
        escape_glob_path(path)
    )
    for name, actual in _compute_control_totals(df).items():
        if actual != manifest[name]:
            raise ValueError(
                f"{path}: {name} is {actual}, but {manifest[name]} was delivered"
            )
    return df


def _generate_null_sentinel() -> str:
    return f"null-{uuid4().hex}"


def _compute_control_totals(df: DataFrame) -> dict[str, int]:
    row_hash = F.xxhash64("*").cast("decimal(28,0)")
    row_count, checksum = df.agg(F.count("*"), F.zeroifnull(F.sum(row_hash))).first()
    return {"row_count": row_count, "checksum": int(checksum)}
