"""Predefined streaming jobs over a data directory. Each run resumes from its last checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.functions.dates import date_literal
from wardsift.layout import (
    CLAIM_SCHEMA,
    PATIENT,
    REVISION_SCHEMA,
    STAY_PRESET,
    STAY_SCHEMA,
)
from wardsift.plans.definitions import (
    AIRWAY,
    ALL_YEARS,
    ASTHMA,
    CARDIAC,
    STUDIED_INTERVENTION,
    Disease,
)
from wardsift.plans.extract import ClaimExtract, StayExtract
from wardsift.sources.store import Store
from wardsift.sources.tables import (
    ParquetFiles,
    TableSources,
    read_table,
    resolve_source,
)
from wardsift.streaming.extracts import (
    fill_extract,
    apply_revision_stream,
    route_claims,
)
from wardsift.streaming.followup import track_missed_followups
from wardsift.streaming.runner import StreamRunner, read_parquet_stream
from wardsift.streaming.spells import track_spells
from wardsift.streaming.surveillance import count_weekly_claims, detect_cases

_SCHEMAS = {
    "stays": STAY_SCHEMA,
    "claims": CLAIM_SCHEMA,
    "claim_revisions": REVISION_SCHEMA,
}


def stream_stay_extract(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Incrementally extract airway stays and stays with the studied intervention."""
    extract = StayExtract(
        *ALL_YEARS,
        diagnoses=AIRWAY.stay_prefixes,
        interventions=STUDIED_INTERVENTION,
        columns=STAY_PRESET,
    )
    stays = _read_table_stream(spark, data_dir, "stays")
    return fill_extract(
        stays, extract, _create_runner(spark, output_dir), "airway_stays"
    ).select(
        "dad_id",
        PATIENT,
        "age_year",
        "admission_date",
        "separation_date",
        "hospital",
        "diag_code_1",
    )


def stream_claim_extract(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Route incoming claims to one incremental extract per code list."""
    claims = _read_table_stream(spark, data_dir, "claims")
    code_lists = read_table(spark, data_dir, "code_lists")
    return route_claims(claims, code_lists, _create_runner(spark, output_dir))


def stream_claim_revisions(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming revisions to the cardiac claim extract."""
    current_claims = apply_revision_stream(
        read_table(spark, data_dir, "claims"),
        _read_table_stream(spark, data_dir, "claim_revisions"),
        ClaimExtract(*ALL_YEARS, diagnoses=CARDIAC.claim_codes),
        _create_runner(spark, output_dir),
        "cardiac_claims",
    )
    return current_claims.select(
        "msp_id", PATIENT, "serv_dt", "expd_amt", "revision_id"
    )


def stream_weekly_surveillance(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Track the weekly share of bronchitis, asthma and COPD claims by age group."""
    claims = _read_table_stream(spark, data_dir, "claims")
    airway = Disease(claim_codes=["491", "493", "496"])
    weekly = count_weekly_claims(
        claims, airway, _create_runner(spark, output_dir), "weekly_airway_counts"
    )
    counts = weekly.withColumnRenamed("disease_count", "airway_count")
    return counts.withColumn(
        "airway_share", F.col("airway_count") / F.col("claim_count")
    )


def stream_case_detection(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Enrol patients in the asthma registry when their second qualifying claim arrives."""
    claims = _read_table_stream(spark, data_dir, "claims")
    return detect_cases(
        claims, ASTHMA, _create_runner(spark, output_dir), "asthma_registry"
    )


def stream_missed_followup(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for COPD and heart failure discharges with no service within 14 days."""
    has_full_followup = F.col("separation_date") <= F.date_sub(
        date_literal(ALL_YEARS[1]), 14
    )
    return track_missed_followups(
        _read_table_stream(spark, data_dir, "stays"),
        _read_table_stream(spark, data_dir, "claims"),
        Disease(["J44", "I50"]).on_stay() & has_full_followup,
        _create_runner(spark, output_dir),
        within_days=14,
    )


def stream_treatment_spells(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Maintain each patient's spells of care, split on gaps of more than 30 days between claims."""
    return track_spells(
        _read_table_stream(spark, data_dir, "claims"), _create_runner(spark, output_dir)
    )


def _read_table_stream(
    spark: SparkSession, data_dir: TableSources, table: str
) -> DataFrame:
    source = resolve_source(data_dir, table)
    if not isinstance(source, ParquetFiles):
        raise ValueError(f"a stream can follow {table} only as Parquet files")
    return read_parquet_stream(spark, source.path, _SCHEMAS[table])


def _create_runner(spark: SparkSession, output_dir: str | None) -> StreamRunner:
    return StreamRunner(Store(spark, output_dir))
