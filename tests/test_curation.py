"""Tests for incremental, out-of-order and replayed loads of submissions and revisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stopped_at,
    values,
)
from tests.tables import claim, make_df, revision
from wardsift import ClaimExtract
from wardsift.curation import jobs
from wardsift.curation.revisions import (
    is_valid_change_type,
    merge_revisions,
    refresh_extract,
)
from wardsift.curation.submissions import load_submissions
from wardsift.layout import CLAIM_PRESET
from wardsift.sources.keyed import KeyedTable
from wardsift.sources.tables import read_table


def split_into_batches(df):
    """Split ``df`` into two disjoint batches, followed by a replay of the first."""
    in_first_batch = F.hash(df.columns[0]) > 0
    return [
        df.filter(in_first_batch),
        df.filter(~in_first_batch),
        df.filter(in_first_batch),
    ]


def test_submissions_can_be_loaded_in_any_order(spark, store, awkward_dir):
    for batch_df in split_into_batches(
        read_table(spark, awkward_dir, "stay_submissions")
    ):
        stays_df = load_submissions(batch_df, store)
    assert_matches_sql(
        stays_df.drop("received_at"), jobs.load_stay_submissions, awkward_dir
    )
    rejected_rows = KeyedTable.open(store, "rejected_submissions").read().collect()
    assert len({row.submission_id for row in rejected_rows}) == len(rejected_rows)
    assert {row.rejection for row in rejected_rows} >= {
        "missing_stay_id",
        "no_diagnosis",
    }


def test_rejected_submissions_include_rejection_reason(spark, store):
    valid_row = {
        "received_at": "2021-03-09 10:00",
        "dad_id": 1,
        "patient_master_key": 1,
        "admission_text": "2021-03-04",
        "separation_text": "2021-03-01",
        "diag_codes": ["J44.0"] * 25 + [".", None],
        "interv_codes": ["1.WZ"] * 20 + ["-"],
    }
    invalid_cases = {
        "missing_stay_id": {"dad_id": None},
        "invalid_patient_key": {"patient_master_key": None},
        "unreadable_admission_date": {"admission_text": "04.03.2021"},
        "unreadable_separation_date": {"separation_text": None},
        "no_diagnosis": {"diag_codes": ["."]},
        "too_many_diagnoses": {"diag_codes": ["J44"] * 26},
        "too_many_interventions": {"interv_codes": ["1WZ"] * 21},
    }
    rows = [
        valid_row | overrides | {"submission_id": n}
        for n, overrides in enumerate([*invalid_cases.values(), {}])
    ]
    loaded_df = load_submissions(make_df(spark, "stay_submissions", rows), store)
    assert collect_sorted_rows(loaded_df.select("diag_code_25", "interv_code_20")) == [
        ("J440", "1WZ")
    ]
    rejected_df = KeyedTable.open(store, "rejected_submissions").read()
    assert collect_sorted_rows(
        rejected_df.select("submission_id", "rejection")
    ) == list(enumerate(invalid_cases))


def test_load_submissions_enforces_schema(spark, store):
    submissions_df = make_df(spark, "stay_submissions", [])
    with pytest.raises(ValueError, match="dad_id is string"):
        load_submissions(submissions_df.withColumn("dad_id", F.lit("1")), store)
    with pytest.raises(ValueError, match="hospital"):
        load_submissions(submissions_df.drop("hospital"), store)


def test_revisions_can_be_merged_in_any_order(spark, store, awkward_dir):
    claims_df = read_table(spark, awkward_dir, "claims")
    revisions_df = read_table(spark, awkward_dir, "claim_revisions")
    for batch_df in split_into_batches(revisions_df):
        merged_df = merge_revisions(claims_df, batch_df, store)
    assert_matches_sql(merged_df, jobs.merge_claim_revisions, awkward_dir)
    rejected_df = KeyedTable.open(store, "rejected_revisions").read()
    assert_same_rows(
        rejected_df, revisions_df.filter(~is_valid_change_type()).distinct()
    )

    extract = ClaimExtract(
        "2019-01-01", "2022-12-31", diagnoses="493", columns=CLAIM_PRESET
    )
    assert (
        refresh_extract(claims_df, revisions_df, extract, store, "asthma").count() > 0
    )
    assert (
        refresh_extract(claims_df, revisions_df, extract, store, "asthma").count() == 0
    )
    assert_same_rows(KeyedTable.open(store, "asthma").read(), extract.apply(merged_df))


def test_interrupted_merge_leaves_table_unchanged(spark, store):
    claims_df = make_df(spark, "claims", [claim(1), claim(2)])
    merge_revisions(claims_df, make_df(spark, "claim_revisions", []), store)
    changes = [
        revision(1, "2021-01-01 10:00", "D", 1),
        revision(2, "2021-01-01 10:00", "I", 3),
    ]
    revisions_df = make_df(spark, "claim_revisions", changes)
    with stopped_at("current_claims", published=False):
        merge_revisions(claims_df, revisions_df, store)
    assert values(KeyedTable.open(store, "current_claims").read(), "msp_id") == [1, 2]
    assert values(merge_revisions(claims_df, revisions_df, store), "msp_id") == [2, 3]
