"""Test that monthly archives and request batches resume after an interrupted run."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, stopped_at, values
from tests.tables import claim, make_df, request, stay
from wardsift import ClaimExtract
from wardsift.layout import CLAIM_PRESET, CLAIMS, STAY_PRESET, STAYS
from wardsift.plans.monthly import read_month, store_by_month
from wardsift.plans.requests import serve_requests

EXTRACT = ClaimExtract("2021-01-01", "2021-12-31", columns=CLAIM_PRESET)
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
APRIL = date(2021, 4, 1)
CLAIM_ROWS = [
    claim(1, "2021-01-31"),
    claim(1, "2021-01-31"),
    claim(2, "2021-02-01", diag_cd="493"),
    claim(3, "2021-04-10"),
    claim(4, None),
]


@pytest.fixture
def claims(spark):
    return make_df(spark, "claims", CLAIM_ROWS)


def test_restart_writes_only_missing_months(store, claims):
    with stopped_at("archive", write_no=3, published=False):
        store_by_month(claims, EXTRACT, store, "archive", months_per_write=1)
    assert values(store.drafts().read("archive"), "msp_id") == [1, 1]
    assert store.version("archive") == 0
    assert store_by_month(claims, EXTRACT, store, "archive") == [FEBRUARY, APRIL]
    assert store_by_month(claims, EXTRACT, store, "archive") == []
    assert values(store.read("archive"), "msp_id") == [1, 1, 2, 3]


def test_month_partitions_can_be_read_and_replaced_independently(spark, store, claims):
    store_by_month(claims, EXTRACT, store, "archive")
    updated_df = make_df(spark, "claims", [*CLAIM_ROWS[:2], claim(9, "2021-02-02")])
    written_months = store_by_month(
        updated_df, EXTRACT, store, "archive", refresh=["2021-02-15"]
    )
    assert written_months == [FEBRUARY, APRIL]
    assert values(store.read("archive"), "msp_id") == [1, 1, 9]
    february_df = read_month(store, "archive", FEBRUARY)
    assert values(february_df, "msp_id") == [9]
    assert (
        "2021-02-01" in get_physical_plan(february_df).partition("PartitionFilters")[2]
    )


def test_rebuilds_archive_when_arguments_change(store, claims):
    store_by_month(claims, EXTRACT, store, "archive")
    new_extract = ClaimExtract("2021-01-01", "2021-02-28", columns=["msp_id"])
    store_by_month(claims, new_extract, store, "archive")
    assert collect_sorted_rows(store.read("archive")) == [
        (1, JANUARY),
        (1, JANUARY),
        (2, FEBRUARY),
    ]


@pytest.mark.parametrize("published", [False, True])
def test_restart_does_not_reprocess_or_duplicate_requests(
    spark, store, claims, published
):
    request_rows = [
        request(1),
        request(2, diag_codes=["493"]),
        request(3, end="2021-01-31"),
    ]
    requests = make_df(
        spark, "study_requests", [*request_rows, request(4, age_filter="90+")]
    )
    with stopped_at("requested_claims", write_no=3, published=published):
        serve_requests(claims, requests, CLAIMS, store, requests_per_pass=1)
    finished_files = set(store.drafts().read("requested_claims").inputFiles())
    assert finished_files and store.version("requested_claims") == 0

    result_df = serve_requests(claims, requests, CLAIMS, store)
    assert result_df.columns == ["request_id", *CLAIM_PRESET]
    expected = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 2), (3, 1), (3, 1)]
    assert collect_sorted_rows(result_df.select("request_id", "msp_id")) == expected
    assert finished_files < set(result_df.inputFiles())
    version = store.version("requested_claims")
    serve_requests(claims, requests, CLAIMS, store)
    assert store.version("requested_claims") == version


def test_invalid_requests_are_quarantined_with_reason(spark, store):
    request_rows = [
        request(1, dataset="stays"),
        request(2, start="last spring", dataset="stays"),
        request(3, end="2021-02-30", dataset="stays"),
        request(4, age_filter="18-65", dataset="stays"),
        request(5, cci_codes=["1WZ", None], dataset="stays"),
    ]
    inverted_dates_df = make_df(
        spark, "stays", [stay(7, admitted="2030-06-01", separated="2019-06-01")]
    )
    result_df = serve_requests(
        inverted_dates_df, make_df(spark, "study_requests", request_rows), STAYS, store
    )
    assert result_df.columns == ["request_id", *STAY_PRESET]
    assert collect_sorted_rows(result_df.select("request_id", "dad_id")) == [(1, 7)]
    assert collect_sorted_rows(
        store.read("rejected_stays_requests").select("request_id", "rejection")
    ) == [
        (2, "unreadable_start_date"),
        (3, "unreadable_end_date"),
        (4, "malformed_age_band"),
        (5, "null_code"),
    ]
