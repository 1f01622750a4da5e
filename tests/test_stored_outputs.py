"""Tests for the output tables that jobs persist for downstream jobs."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import get_physical_plan, values
from tests.tables import claim, entries, stay, write_tables
from wardsift import STAY_PRESET
from wardsift.coding.jobs import stay_code_index
from wardsift.curation.jobs import patient_index
from wardsift.quality.jobs import claim_exclusion_reasons
from wardsift.streaming.jobs import stream_claim_extract, stream_stay_extract


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"),
        stays=[stay(1, diag_code_7="I210"), stay(2, patient=2, diag_code_1="J440")],
        claims=[
            claim(1, "2019-12-06", diag_cd="410"),
            claim(2, "2019-12-05", diag_cd="493"),
            claim(3, patient=0),
            claim(3, patient=0),
            claim(4, patient=None),
        ],
        code_lists=entries(("heart", "icd10", "I21"), ("heart", "icd9", "410")),
    )


def test_claims_with_invalid_keys_are_quarantined(spark, store, data_dir):
    claim_exclusion_reasons(spark, data_dir, store.folder)
    assert values(store.read("quarantined_claims"), "msp_id") == [3, 4]


def test_streaming_stay_extract_has_preset_columns(spark, store, data_dir):
    stream_stay_extract(spark, data_dir, store.folder)
    assert tuple(store.read("airway_stays").columns) == STAY_PRESET


def test_routed_claims_support_partition_pruning_by_code_list(spark, store, data_dir):
    stream_claim_extract(spark, data_dir, store.folder)
    heart_claims_df = store.read("listed_claims").filter("list_name = 'heart'")
    assert values(heart_claims_df, "msp_id") == [1]
    assert (
        "heart" in get_physical_plan(heart_claims_df).partition("PartitionFilters")[2]
    )
