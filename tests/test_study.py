"""Tests for running studies and parsing study files."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import stopped_at, values
from tests.tables import claim, stay, write_tables
from wardsift import (
    CatalogTable,
    ClaimExtract,
    NamedExtract,
    ParquetFiles,
    StayExtract,
    run_study,
)
from wardsift.plans import jobs
from wardsift.plans.study_file import read_study
from wardsift.sources.tables import register_table

WINDOW = ("2020-12-01", "2020-12-15")
EXAMPLE = Path(__file__).parents[1] / "examples" / "pilot_study.toml"


@pytest.fixture
def data_dir(tmp_path):
    stays = [stay(1), stay(1), stay(2, age_year=70)]
    claims = [claim(5), claim(6, clnt_birth_year=1940), claim(7, "2019-01-01")]
    return write_tables(tmp_path / "data", stays=stays, claims=claims)


def make_study(spark, data_dir, **extract_kwargs):
    stays = ParquetFiles(f"{data_dir}/stays.parquet")
    claims = CatalogTable(register_table(spark, data_dir, "claims"))
    return [
        NamedExtract("my_stays", stays, StayExtract(*WINDOW, **extract_kwargs)),
        NamedExtract("my_claims", claims, ClaimExtract(*WINDOW, **extract_kwargs)),
    ]


def test_rerun_after_interruption_overwrites_both_extracts(spark, store, data_dir):
    run_study(make_study(spark, data_dir), store)
    assert values(spark.table("my_stays"), "dad_id") == [1, 1, 2]
    senior_study = make_study(spark, data_dir, age="65+")
    with stopped_at("my_claims", published=False):
        run_study(senior_study, store)
    assert values(store.read("my_claims"), "msp_id") == [5, 6]
    results = run_study(senior_study, store)
    assert values(store.read("my_stays"), "dad_id") == [2]
    assert values(results["my_claims"].preview, "msp_id") == [6]
    assert set(values(results["my_claims"].overview, "row_count")) == {1}


def test_nothing_is_written_if_any_source_lacks_a_column(spark, store, data_dir):
    with pytest.raises(ValueError, match="unknown columns in claims"):
        run_study(make_study(spark, data_dir, columns=["dad_id"]), store)
    assert store.version("my_stays") == 0


def test_rejects_duplicate_extract_names(spark, store, data_dir):
    with pytest.raises(ValueError, match="different names"):
        run_study(make_study(spark, data_dir) * 2, store)


@pytest.mark.parametrize("other", ["a_preview", "A_overview"])
def test_rejects_extract_name_colliding_with_derived_table(
    spark, store, data_dir, other
):
    study = [
        replace(spec, name=name)
        for spec, name in zip(make_study(spark, data_dir), [other, "a"])
    ]
    with pytest.raises(ValueError, match="different names"):
        run_study(study, store)
    assert store.version(other) == 0


def test_example_file_matches_pilot_study():
    actual = {spec.name: spec.extract.describe() for spec in read_study(EXAMPLE)}
    assert actual == {
        name: extract.describe() for name, extract in jobs.PILOT_STUDY.items()
    }


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("age = [18, 40]", 'age = "18-40"'),
        ("diagnoses = []", "diagnoses = [493]"),
        ("diagnoses = []", "diagnosis = []"),
        ('dataset = "stays"', 'dataset = "visits"'),
        ("source.parquet", "source.sheet"),
        ("start = 2020-12-01", ""),
    ],
)
def test_study_file_errors_include_section_name(tmp_path, right, wrong):
    path = tmp_path / "study.toml"
    path.write_text(EXAMPLE.read_text().replace(right, wrong))
    with pytest.raises(ValueError, match=r"\[stay_extract\]"):
        read_study(path)


def test_password_is_read_from_environment_and_hidden_from_repr(tmp_path, monkeypatch):
    path = tmp_path / "study.toml"
    source = '{url = "jdbc:x", schema = "s", view = "v", options = {password = "$TEST_PASSWORD"}}'
    window = "start = 2021-01-01\nend = 2021-02-01"
    path.write_text(f'[a]\ndataset = "stays"\n{window}\nsource = {source}')
    with pytest.raises(ValueError, match="TEST_PASSWORD"):
        read_study(path)
    # Dummy password used only in this test.
    monkeypatch.setenv("TEST_PASSWORD", "made-up")
    (spec,) = read_study(path)
    assert spec.source.options == {"password": "made-up"}
    assert "made-up" not in repr(spec)
