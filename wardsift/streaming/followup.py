"""Alerts for discharges with no follow-up physician service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import is_dated_record, is_valid_patient
from wardsift.layout import CLAIMS, PATIENT
from wardsift.operators.joins import adaptive_join
from wardsift.sources.keyed import BUCKET_COLUMN, BucketSpec, KeyedTable
from wardsift.sources.scratch import held
from wardsift.sources.store import Metadata
from wardsift.streaming.runner import StreamRunner, deduplicate_stream


def track_missed_followups(
    stays: DataFrame,
    claims: DataFrame,
    stay_filter: Column,
    runner: StreamRunner,
    name: str = "open_alerts",
    within_days: int = 14,
    num_buckets: int = 16,
) -> DataFrame:
    """Maintain a table of matching stays with no claim in the ``within_days`` after discharge.

    A stream-stream join cannot retract an alert. Instead, new stays are checked against the
    history of service days, and new service days delete the open alerts they resolve. Both tables
    are bucketed by patient, and each batch reads only the buckets it affects.
    """
    monitored_stays = stays.filter(
        is_valid_patient() & F.isnotnull("separation_date") & stay_filter
    ).select(
        "dad_id",
        PATIENT,
        "hospital",
        F.date_add("separation_date", within_days).alias("due_date"),
    )
    service_days = claims.filter(is_dated_record(CLAIMS)).select(PATIENT, "serv_dt")
    events = deduplicate_stream(
        monitored_stays.unionByName(service_days, allowMissingColumns=True)
    )
    store = runner.store
    history_table = f"{name}_service_days"
    bucket_spec = BucketSpec(PATIENT, num_buckets)
    alerts = KeyedTable(
        store, name, ["dad_id"], monitored_stays.schema, buckets=bucket_spec
    )
    followup_start = F.date_sub("due_date", within_days - 1)

    def get_followed_up_stays(discharges: DataFrame, days: DataFrame) -> DataFrame:
        followup_days = discharges.withColumn(
            "serv_dt", F.explode(F.sequence(followup_start, "due_date"))
        )
        matched = adaptive_join(followup_days, days, [PATIENT, "serv_dt"], "semi")
        return matched.select(monitored_stays.columns).distinct()

    def compute_alert_changes(new_stays: DataFrame, new_days: DataFrame) -> DataFrame:
        # This filter is pushed down to the scan, which skips history that predates these stays.
        is_recent = F.col("serv_dt") >= new_stays.select(F.min(followup_start)).scalar()
        stored_days = store.read(
            history_table, partitions=bucket_spec.touched_by(new_stays)
        )
        followed_up = get_followed_up_stays(new_stays, stored_days.filter(is_recent))
        new_alerts = new_stays.join(followed_up, "dad_id", "anti").withColumn(
            "is_answered", F.lit(False)
        )
        open_alerts = alerts.read(bucket_spec.touched_by(new_days))
        resolved_alerts = get_followed_up_stays(open_alerts, new_days).withColumn(
            "is_answered", F.lit(True)
        )
        return new_alerts.unionByName(resolved_alerts)

    def update_alerts(batch: DataFrame, metadata: Metadata) -> None:
        with held(batch) as new_events:
            new_days = new_events.filter(F.isnull("dad_id")).select(
                service_days.columns
            )
            new_stays = new_events.filter(F.isnotnull("dad_id")).select(
                monitored_stays.columns
            )
            if store.notes(history_table) != metadata:
                bucketed = new_days.select("*", bucket_spec.number())
                store.append_batch(
                    history_table, bucketed, BUCKET_COLUMN, notes=metadata
                )
            alerts.upsert(
                compute_alert_changes(new_stays, new_days),
                F.col("is_answered"),
                metadata,
            )

    runner.for_each_batch(
        events,
        name,
        update_alerts,
        {"within_days": within_days, "buckets": num_buckets},
    )
    return alerts.read()
