"""Test that rerunning over existing output matches a clean run after data or arguments change."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, stopped_at, values
from tests.tables import claim, make_df, request, revision, stay, write_tables
from wardsift import CatalogTable, ClaimExtract, KeyedTable, Store
from wardsift.curation.jobs import merge_claim_revisions, refresh_claim_extract
from wardsift.curation.revisions import refresh_extract
from wardsift.layout import CLAIMS
from wardsift.plans import jobs
from wardsift.plans.monthly import store_by_month
from wardsift.plans.requests import serve_requests
from wardsift.sources.tables import register_table

YEAR = ("2021-01-01", "2021-12-31")
MAY = ("2021-05-01", "2021-05-02")


def make_tables(amount, code, age_filter, is_later):
    """Build an earlier or later source snapshot, varying the amount, records and requests."""
    request_args = [
        {},
        {"diag_codes": [code], "icd_codes": [f"I{code}"]},
        {"age_filter": age_filter},
        *[{"age_filter": "18+"}] * (not is_later),
    ]
    return {
        "claims": [
            claim(1, MAY[0], diag_cd="493", diag_cd_2="428", expd_amt=amount),
            *(
                claim(n, MAY[1], diag_cd="410", diag_cd_2="496")
                for n in [2, 3 + 2 * is_later, 4]
            ),
        ],
        "stays": [
            stay(1, *MAY, diag_code_1="I493"),
            stay(2 + is_later, *MAY, diag_code_1="I50"),
        ],
        "claim_revisions": [
            revision(n, "2021-06-01", "D", n) for n in [4, 2][: 1 + is_later]
        ],
        "study_requests": [
            request(10 * i + dataset_index, dataset=dataset, **arguments)
            for i, arguments in enumerate(request_args)
            for dataset_index, dataset in enumerate(["stays", "claims"])
        ],
    }


@pytest.fixture(scope="module")
def earlier_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("earlier"), **make_tables("10", "493", "18,65", False)
    )


@pytest.fixture(scope="module")
def later_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("later"), **make_tables("99", "410", "18-65", True)
    )


def stored(store, name):
    return (
        KeyedTable.open(store, name).read()
        if "keys" in store.notes(name)
        else store.read(name)
    )


@pytest.mark.parametrize(
    ("job", "products"),
    [
        (jobs.materialize_extract, ["working_age_claims"]),
        (jobs.request_batch_stays, ["requested_stays", "rejected_stays_requests"]),
        (jobs.request_batch_claims, ["requested_claims", "rejected_claims_requests"]),
        (merge_claim_revisions, ["current_claims"]),
        (refresh_claim_extract, ["airway_claims"]),
        (
            jobs.catalog_study_delivery,
            ["stays", "claims", "cohort", "manifest", "requested_stays"],
        ),
    ],
)
def test_rerun_from_files_matches_clean_run_from_catalog(
    spark, store, tmp_path, earlier_dir, later_dir, job, products
):
    job(spark, earlier_dir, store.folder)
    initial_rows = collect_sorted_rows(stored(store, products[0]))
    job(spark, later_dir, store.folder)

    source_tables = ["stays", "claims", "claim_revisions", "study_requests"]
    clean_store = Store(spark, str(tmp_path / "clean"))
    job(
        spark,
        {
            table: CatalogTable(register_table(spark, later_dir, table))
            for table in source_tables
        },
        clean_store.folder,
    )
    for name in products:
        assert_same_rows(stored(store, name), stored(clean_store, name))
    assert collect_sorted_rows(stored(store, products[0])) != initial_rows


def test_refresh_rebuilds_extract_when_codes_change(spark, store):
    claims = make_df(
        spark,
        "claims",
        [claim(1, MAY[0], diag_cd="493"), claim(2, MAY[0], diag_cd="410")],
    )
    revisions = make_df(spark, "claim_revisions", [])
    for code, expected in (("493", [1]), ("410", [2])):
        changes = refresh_extract(
            claims, revisions, ClaimExtract(*YEAR, diagnoses=code), store, "own"
        )
        assert (changes.count(), values(stored(store, "own"), "msp_id")) == (
            0,
            expected,
        )


def test_readers_see_previous_archive_until_rebuild_completes(spark, store):
    claims = make_df(spark, "claims", [claim(n, f"2021-0{n}-01") for n in (1, 2, 3)])
    store_by_month(claims, ClaimExtract(*YEAR), store, "archive")
    new_extract = ClaimExtract("2021-02-01", YEAR[1])
    with stopped_at("archive", write_no=2, published=True):
        store_by_month(claims, new_extract, store, "archive", months_per_write=1)
    assert values(store.read("archive"), "msp_id") == [1, 2, 3]
    assert len(store_by_month(claims, new_extract, store, "archive")) == 1
    assert values(store.read("archive"), "msp_id") == [2, 3]


def test_new_claim_invalidates_only_requests_covering_its_month(spark, store):
    requests = make_df(spark, "study_requests", [request(1), request(2, *MAY)])
    claim_rows = [claim(1, MAY[0]), claim(2, "2021-06-01")]
    first_df, second_df = (
        serve_requests(
            make_df(spark, "claims", claim_rows[:count]), requests, CLAIMS, store
        )
        for count in (1, 2)
    )
    assert collect_sorted_rows(second_df.select("request_id", "msp_id")) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    (reused_file,) = set(first_df.inputFiles()) & set(second_df.inputFiles())
    assert "request_id=2" in reused_file
