"""Test that streaming results match batch results across arrival orders, batches and restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from tests.support import collect_sorted_rows, settings, values
from tests.tables import claim, revision, stay, write_tables
from wardsift import ClaimExtract
from wardsift.layout import CLAIM_SCHEMA
from wardsift.sources.keyed import KeyedTable
from wardsift.streaming import jobs
from wardsift.streaming.extracts import fill_extract
from wardsift.streaming.runner import StreamRunner, read_parquet_stream
from wardsift.streaming.spells import track_spells

# Maps each streaming job to the last table it writes in a micro-batch.
STREAMS = {
    jobs.stream_stay_extract: "airway_stays",
    jobs.stream_claim_extract: "listed_claims",
    jobs.stream_claim_revisions: "cardiac_claims",
    jobs.stream_weekly_surveillance: "weekly_airway_counts",
    jobs.stream_case_detection: "asthma_registry",
    jobs.stream_missed_followup: "open_alerts",
    jobs.stream_treatment_spells: "spells",
}


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that appends input rows and runs a streaming job on all available data."""

    def write_and_run(job, **tables):
        return job(spark, write_tables(tmp_path / "data", **tables), store.folder)

    return write_and_run


def test_late_claim_merges_two_spells_within_one_run(spark, store, tmp_path):
    service_dates = ["2021-01-01", "2021-03-02", "2021-04-02", "2021-01-31"]
    claim_rows = [claim(i, day, expd_amt="1.50") for i, day in enumerate(service_dates)]
    for row in claim_rows:
        write_tables(tmp_path, claims=[row, claim_rows[0]])
    claims = read_parquet_stream(
        spark, f"{tmp_path}/claims.parquet", CLAIM_SCHEMA, bytes_per_batch=1
    )
    assert collect_sorted_rows(track_spells(claims, StreamRunner(store))) == [
        (1, date(2021, 1, 1), date(2021, 3, 2), 3, 4.5),
        (1, date(2021, 4, 2), date(2021, 4, 2), 1, 1.5),
    ]
    assert store.notes("spells")["batch_id"] == 3


def test_late_claim_retracts_alert(deliver):
    stays = [
        stay(n, separated="2020-12-10", patient=n, diag_code_1="I500") for n in (1, 2)
    ]
    out_of_window_claims = [
        claim(1, "2020-12-10", patient=2),
        claim(2, "2020-12-25", patient=2),
    ]
    alerts = deliver(
        jobs.stream_missed_followup, stays=stays, claims=out_of_window_claims
    )
    assert values(alerts, "dad_id") == [1, 2]
    alerts = deliver(
        jobs.stream_missed_followup, claims=[claim(3, "2020-12-24", patient=1)]
    )
    assert values(alerts, "dad_id") == [2]


def test_file_with_old_timestamp_updates_registry(deliver, tmp_path):
    service_dates = ["2021-06-01", "2021-07-01", "2020-06-01"]
    claims = [claim(i, day, diag_cd="493") for i, day in enumerate(service_dates)]
    registry = deliver(jobs.stream_case_detection, claims=claims[:2])
    assert collect_sorted_rows(registry) == [(1, date(2021, 7, 1), date(2021, 6, 1))]
    data_dir = write_tables(tmp_path / "data", claims=claims[2:])
    os.utime(Path(data_dir) / "claims.parquet" / "delivery-1.parquet", (1e9, 1e9))
    registry = deliver(jobs.stream_case_detection)
    assert collect_sorted_rows(registry) == [(1, date(2021, 6, 1), date(2020, 6, 1))]


def test_stale_revision_does_not_undo_delete(deliver, store):
    claims = [claim(1, diag_cd="410"), claim(2, diag_cd="428")]
    first_batch = [
        revision(1, "2021-02-01 10:00", "D", 1),
        revision(2, "2021-02-01 10:00", "X", 2),
    ]
    deliver(jobs.stream_claim_revisions, claims=claims, claim_revisions=first_batch)
    late_batch = [
        revision(3, "2021-01-01 10:00", "U", 1, diag_cd="410"),
        first_batch[1],
    ]
    assert values(
        deliver(jobs.stream_claim_revisions, claim_revisions=late_batch), "msp_id"
    ) == [2]
    assert values(
        KeyedTable.open(store, "cardiac_claims_rejected").read(), "revision_id"
    ) == [2]


def test_rejects_mismatched_checkpoint_or_changed_arguments(spark, store, tmp_path):
    write_tables(tmp_path, claims=[claim(1)])
    claims = read_parquet_stream(spark, f"{tmp_path}/claims.parquet", CLAIM_SCHEMA)
    extract = ClaimExtract("2020-01-01", "2020-12-31")
    runner = StreamRunner(store)
    fill_extract(claims, extract, runner, "standing")
    write_tables(tmp_path, claims=[claim(2)])
    with pytest.raises(ValueError, match="other arguments"):
        fill_extract(
            claims, ClaimExtract("2020-06-01", "2020-12-31"), runner, "standing"
        )

    Path(store.path("standing_checkpoint")).rename(tmp_path / "earlier_checkpoint")
    with pytest.raises(ValueError, match="does not belong"):
        fill_extract(claims, extract, runner, "standing")
    assert store.version("standing") == 1


def test_long_running_stream_ingests_new_files_until_stopped(spark, store, tmp_path):
    write_tables(tmp_path, claims=[claim(1)])
    claims = read_parquet_stream(spark, f"{tmp_path}/claims.parquet", CLAIM_SCHEMA)
    extract = ClaimExtract("2020-01-01", "2020-12-31")
    runner = StreamRunner(store, "1 second")

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while store.version("standing") < version and time.monotonic() < deadline:
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fill_extract, claims, extract, runner, "standing")
        try:
            wait_for_version(1)
            write_tables(tmp_path, claims=[claim(2), claim(3, "2019-01-01")])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(future.result(), "msp_id") == [1, 2]
