"""Disease counts and registries maintained incrementally from a stream of claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.ages import age_group, service_age
from wardsift.functions.records import is_dated_record
from wardsift.layout import CLAIMS, PATIENT
from wardsift.plans.definitions import Disease
from wardsift.sources.keyed import KeyedTable
from wardsift.sources.store import Metadata
from wardsift.streaming.runner import StreamRunner, deduplicate_stream


def count_weekly_claims(
    claims: DataFrame, disease: Disease, runner: StreamRunner, name: str
) -> DataFrame:
    """Maintain ``claim_count`` and ``disease_count`` by service week and age group.

    Late-arriving claims update the counts for their service week. Redelivered claims are ignored.
    """
    group_cols = ["week_start", "age_group"]
    classified_claims = claims.filter(is_dated_record(CLAIMS)).select(
        "msp_id",
        F.date_sub("serv_dt", F.weekday("serv_dt")).alias("week_start"),
        F.coalesce(age_group(service_age()), F.lit("unknown")).alias("age_group"),
        disease.on_claim().alias("has_disease"),
    )
    increments = deduplicate_stream(classified_claims).select(
        *group_cols,
        F.lit(1).cast("bigint").alias("claim_count"),
        F.zeroifnull(F.col("has_disease").cast("bigint")).alias("disease_count"),
    )

    def read_counts() -> DataFrame:
        return runner.store.read(name, if_missing=increments.schema)

    def update_counts(batch: DataFrame, metadata: Metadata) -> None:
        totals = [F.sum(col).alias(col) for col in ("claim_count", "disease_count")]
        runner.store.write(
            name,
            batch.union(read_counts()).groupBy(group_cols).agg(*totals),
            notes=metadata,
        )

    runner.for_each_batch(
        increments, name, update_counts, {"codes": list(disease.claim_codes)}
    )
    return read_counts()


def detect_cases(
    claims: DataFrame,
    disease: Disease,
    runner: StreamRunner,
    name: str,
    within_days: int = 365,
) -> DataFrame:
    """Maintain a registry of patients with disease claims on two days up to ``within_days`` apart.

    ``prior_date`` and ``index_date`` are the first and second dates of the earliest such pair. The
    state holds each patient's distinct service dates, so late-arriving claims can correct both.
    State per patient is bounded by the number of calendar days.
    """

    def pair_with_previous(day: Column, index: Column) -> Column:
        return F.struct(
            day.alias("index_date"), F.get("days", index - 1).alias("prior_date")
        )

    def is_within_window(pair: Column) -> Column:
        return F.datediff(pair["index_date"], pair["prior_date"]) <= within_days

    first_pair = F.slice(
        F.filter(F.transform("days", pair_with_previous), is_within_window), 1, 1
    )
    cases = (
        claims.filter(is_dated_record(CLAIMS) & disease.on_claim())
        .groupBy(PATIENT)
        .agg(F.sort_array(F.collect_set("serv_dt")).alias("days"))
        .select(PATIENT, F.inline(first_pair))
    )
    registry = KeyedTable(runner.store, name, [PATIENT], cases.schema)

    def upsert_batch(batch: DataFrame, metadata: Metadata) -> None:
        registry.upsert(batch, notes=metadata)

    arguments = {"codes": list(disease.claim_codes), "within_days": within_days}
    runner.for_each_batch(cases, name, upsert_batch, arguments)
    return registry.read()
