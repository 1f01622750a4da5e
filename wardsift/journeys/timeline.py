"""Chronological timelines of each patient's stays and claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import is_dated_record, event_columns
from wardsift.layout import CLAIMS, PATIENT, STAYS
from wardsift.operators.ordering import with_preceding_aggregates


def build_contact_history(stays: DataFrame, claims: DataFrame) -> DataFrame:
    """Return events with a sequence number, days since the previous event and latest prior stay.

    Each patient's events are ordered by date, then stays before claims, then by id.
    """
    stay_events = stays.filter(is_dated_record(STAYS)).select(event_columns(STAYS))
    claim_events = claims.filter(is_dated_record(CLAIMS)).select(event_columns(CLAIMS))
    events = stay_events.union(claim_events).distinct()
    stay_struct = F.when(
        F.col("dataset") == STAYS.name, F.struct("event_date", "record_id")
    )
    events_with_history = with_preceding_aggregates(
        events,
        group=[PATIENT],
        order=["event_date", F.desc("dataset"), "record_id"],
        sums={"earlier_events": F.lit(1)},
        maxima={"previous_date": F.col("event_date"), "last_stay": stay_struct},
    )
    return events_with_history.select(
        *events.columns,
        (F.col("earlier_events") + 1).alias("event_no"),
        F.datediff("event_date", "previous_date").alias("days_since_previous"),
        F.col("last_stay.record_id").alias("last_dad_id"),
    )
