"""Pseudonymised releases that preserve patient linkage across datasets."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.functions.records import event_columns
from wardsift.layout import CLAIMS, PATIENT, STAYS, Dataset
from wardsift.operators.joins import broadcast_or_salted_join
from wardsift.sources.store import Store
from wardsift.sources.tables import create_literal_table

MIN_SECRET_BYTES = 16

# Maps each preset date column to the output column holding its offset in days from day_zero.
_RELATIVE_DAY_COLUMNS = {
    "admission_date": "admission_day",
    "separation_date": "separation_day",
    "serv_dt": "service_day",
    "first_paid_date": "first_paid_day",
    "last_paid_date": "last_paid_day",
}
_SUPPRESSED_COLUMNS = {
    PATIENT,
    STAYS.record_id,
    CLAIMS.record_id,
    "file_year",
    "clnt_birth_year",
}


def pseudonymize(spark: SparkSession, identifier: Column, secret: bytes) -> Column:
    """Return the hex HMAC-SHA-256-128 (RFC 2104, RFC 4868) of ``identifier`` cast to a string.

    The secret is passed as data rather than a literal to keep it out of query plans and event logs.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret must have at least {MIN_SECRET_BYTES} bytes")
    block_size = hashlib.sha256().block_size
    padded_key = (
        hashlib.sha256(secret).digest() if len(secret) > block_size else secret
    ).ljust(block_size, b"\0")
    inner, outer = (bytes(byte ^ pad for byte in padded_key) for pad in (0x36, 0x5C))
    pads_df = create_literal_table(
        spark, pd.DataFrame({"inner": [inner], "outer": [outer]})
    )
    pad = pads_df.select(F.struct("inner", "outer")).scalar()
    digest = F.unhex(
        F.sha2(F.concat(pad["inner"], identifier.cast("string").cast("binary")), 256)
    )
    return F.sha2(F.concat(pad["outer"], digest), 256).substr(1, 32)


def release_extracts(
    stays: DataFrame, claims: DataFrame, secret: bytes, release: Store, custody: Store
) -> DataFrame:
    """Write pseudonymised stay and claim extracts and return a record list for the data custodian.

    ``released_stays`` and ``released_claims`` are written to ``release``. They contain the preset
    columns except patient keys, record ids and calendar years, with dates converted to days since
    the patient's first record. The ``pseudonyms`` crosswalk, the only mapping back to the original
    keys and dates, is written to ``custody``.
    """
    if f"{custody.folder}/".startswith(f"{release.folder}/"):
        raise ValueError("the table of pseudonyms must be kept outside the release")
    events = stays.select(event_columns(STAYS)).union(
        claims.select(event_columns(CLAIMS))
    )
    patients = events.groupBy(PATIENT).agg(F.min("event_date").alias("day_zero"))
    study_id = pseudonymize(stays.sparkSession, F.col(PATIENT), secret)
    pseudonyms = custody.save("pseudonyms", patients.withColumn("study_id", study_id))

    def release_dataset(extract: DataFrame, dataset: Dataset) -> DataFrame:
        joined = broadcast_or_salted_join(
            extract, pseudonyms, [PATIENT], dataset.record_id
        )
        deduplicated = joined.select(
            dataset.record_id, *_get_release_columns(dataset)
        ).distinct()
        release.write(f"released_{dataset.name}", deduplicated.drop(dataset.record_id))
        return joined.select(
            F.lit(dataset.name).alias("dataset"),
            F.col(dataset.record_id).alias("record_id"),
            "study_id",
            F.datediff(dataset.event_date, "day_zero").alias("day_offset"),
            F.col(dataset.diagnosis_slots[0]).alias("first_code"),
        )

    return (
        release_dataset(stays, STAYS).union(release_dataset(claims, CLAIMS)).distinct()
    )


def _get_release_columns(dataset: Dataset) -> list[Column]:
    def to_release_column(name: str) -> Column:
        if name in _RELATIVE_DAY_COLUMNS:
            return F.datediff(name, "day_zero").alias(_RELATIVE_DAY_COLUMNS[name])
        return F.col(name)

    return [
        to_release_column(name)
        for name in ("study_id", *dataset.preset)
        if name not in _SUPPRESSED_COLUMNS
    ]
