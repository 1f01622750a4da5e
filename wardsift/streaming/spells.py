"""Incremental sessionization of claims into spells of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.records import MONEY_TOTAL_TYPE, is_dated_record, sum_money
from wardsift.layout import CLAIMS, PATIENT
from wardsift.operators.temporal import with_run_start
from wardsift.sources.keyed import BucketSpec, KeyedTable
from wardsift.sources.scratch import held
from wardsift.sources.store import Metadata
from wardsift.streaming.runner import StreamRunner, deduplicate_stream

_SPELL_KEYS = [PATIENT, "spell_start"]


def track_spells(
    claims: DataFrame,
    runner: StreamRunner,
    name: str = "spells",
    max_gap_days: int = 30,
    num_buckets: int = 16,
) -> DataFrame:
    """Maintain each patient's spells of consecutive claims at most ``max_gap_days`` apart.

    New claims can extend or merge spells but never split them, so each batch is merged with its
    patients' stored spells without rereading earlier claims. The table is bucketed by patient,
    and each batch reads only the buckets it affects.
    """
    dated_claims = claims.filter(is_dated_record(CLAIMS)).select(
        "msp_id", PATIENT, "serv_dt", "expd_amt"
    )
    single_claim_spells = deduplicate_stream(dated_claims).select(
        PATIENT,
        F.col("serv_dt").alias("spell_start"),
        F.col("serv_dt").alias("spell_end"),
        F.lit(1).cast("bigint").alias("claim_count"),
        F.col("expd_amt").cast(MONEY_TOTAL_TYPE).alias("expd_total"),
    )
    bucket_spec = BucketSpec(PATIENT, num_buckets)
    table = KeyedTable(
        runner.store, name, _SPELL_KEYS, single_claim_spells.schema, buckets=bucket_spec
    )

    def merge_batch(batch: DataFrame, metadata: Metadata) -> None:
        daily_totals = batch.groupBy(*_SPELL_KEYS, "spell_end").agg(
            F.sum("claim_count").alias("claim_count"),
            sum_money("expd_total").alias("expd_total"),
        )
        with held(daily_totals) as new_spells:
            bucket_spells = table.read(bucket_spec.touched_by(new_spells))
            existing = bucket_spells.join(
                new_spells.select(PATIENT).distinct(), PATIENT, "semi"
            )
            table.upsert(
                _compute_spell_changes(new_spells, existing, max_gap_days),
                F.col("is_absorbed"),
                metadata,
            )

    arguments = {"max_gap_days": max_gap_days, "buckets": num_buckets}
    runner.for_each_batch(single_claim_spells, name, merge_batch, arguments)
    return table.read()


def _compute_spell_changes(
    new: DataFrame, existing: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return merged spells to upsert, plus superseded ones flagged ``is_absorbed`` for deletion."""
    is_new = F.col("is_new")
    start = F.col("spell_start")
    intervals = new.withColumn("is_new", F.lit(True)).union(
        existing.withColumn("is_new", F.lit(False))
    )
    ordered_window = Window.partitionBy(PATIENT, "run_start").orderBy(start, is_new)
    spell_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = with_run_start(intervals, "spell_start", "spell_end", max_gap_days).select(
        *_SPELL_KEYS,
        is_new,
        F.max("spell_end").over(spell_window).alias("spell_end"),
        F.sum("claim_count").over(spell_window).alias("claim_count"),
        F.sum("expd_total")
        .over(spell_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("expd_total"),
        F.max(is_new).over(spell_window).alias("has_changed"),
        (F.row_number().over(ordered_window) > 1).alias("is_absorbed"),
    )
    return merged.filter(F.col("has_changed") & ~(is_new & F.col("is_absorbed")))
