"""Tests for CSV round trips, pseudonymized releases and patient sampling."""

from __future__ import annotations

import hmac
import math
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import make_df, stay
from wardsift import Store
from wardsift.delivery import jobs
from wardsift.delivery.csv_files import read_csv, write_csv
from wardsift.delivery.pseudonyms import pseudonymize, release_extracts
from wardsift.delivery.sampling import is_sampled
from wardsift.layout import PATIENT
from wardsift.sources.tables import read_records, read_table

# Dummy secret for tests only.
SECRET = b"not a real secret, only a test"


def expected_pseudonym(key, secret=SECRET):
    return hmac.new(secret, str(key).encode(), "sha256").digest()[:16].hex()


def test_csv_round_trips_edge_case_values(spark, tmp_path):
    # Synthetic values: every string of up to three characters that CSV parsers often mishandle.
    special_chars = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\uffff",
        "a",
        "😀",
    ]
    texts = [
        "".join(chars) for n in range(4) for chars in product(special_chars, repeat=n)
    ]
    rows = [stay(n, gender=text, coder_note=text) for n, text in enumerate(texts)]
    rows += [
        stay(-1, coder_note=text) for text in [None, "NA", "null", "\\N", "x" * 100_000]
    ]
    rows += [
        stay(-2, grpr_riw=value) for value in [0.1 + 0.2, 5e-324, -math.inf, math.nan]
    ]
    rows += [stay(-3, "0001-01-01", "9999-12-31"), stay(None, "1582-10-10", None)]
    columns = [
        "gender",
        "dad_id",
        "admission_date",
        "separation_date",
        "grpr_riw",
        "coder_note",
    ]
    stays_df = make_df(spark, "stays", rows).select(columns)
    write_csv(stays_df, f"{tmp_path}/delivery", {})
    assert_same_rows(read_csv(spark, f"{tmp_path}/delivery"), stays_df)


def test_csv_round_trips_single_column_with_nulls(spark, tmp_path):
    rows = [stay(1, gender=gender) for gender in [None, "", " ", "F", None]]
    genders_df = make_df(spark, "stays", rows).select("gender").coalesce(1)
    write_csv(genders_df, f"{tmp_path}/delivery", {})
    assert_same_rows(read_csv(spark, f"{tmp_path}/delivery"), genders_df)


# The file contents are corrupted on purpose.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("dad_id,hospital\n1,A\n", "row_count"),
        ("dad_id,hospital\n1,A\n2,C\n", "checksum"),
        ("dad_id,hospital\n1,A\ntwo,B\n", "MALFORMED"),
        ("dad_id,hospital\n1,A\n2,B,extra\n", "MALFORMED"),
    ],
)
def test_read_csv_rejects_corrupted_delivery(spark, tmp_path, content, complaint):
    stays_df = make_df(spark, "stays", [stay(1, hospital="A"), stay(2, hospital="B")])
    write_csv(stays_df.select("dad_id", "hospital"), f"{tmp_path}/sent", {})
    received_dir = tmp_path / "received"
    received_dir.mkdir()
    (received_dir / "_delivery.json").write_text(
        (tmp_path / "sent" / "_delivery.json").read_text()
    )
    (received_dir / "part.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(received_dir))


@pytest.mark.parametrize("secret", [SECRET, SECRET * 3])
def test_pseudonyms_match_standard_hmac_and_plan_does_not_leak_secret(spark, secret):
    pseudonyms_df = spark.range(3).select(
        "id", pseudonymize(spark, F.col("id"), secret)
    )
    assert pseudonyms_df.collect() == [
        (key, expected_pseudonym(key, secret)) for key in range(3)
    ]
    inner_key = bytes(byte ^ 0x36 for byte in secret)
    assert (
        inner_key.hex().upper()[:32]
        not in pseudonyms_df._jdf.queryExecution().toString()
    )


def test_release_links_records_without_exposing_keys_or_dates(
    spark, awkward_dir, tmp_path
):
    result_df = jobs.pseudonymized_release(
        spark, awkward_dir, str(tmp_path), secret=SECRET
    )
    records = run_sql(
        awkward_dir,
        """
        SELECT dataset, id, key, day - min(day) OVER (PARTITION BY key), code
        FROM (
            SELECT 'stays', dad_id, patient_master_key, admission_date, diag_code_1 FROM stays
            WHERE admission_date >= '2021-01-01' AND separation_date <= '2021-12-31'
            UNION
            SELECT 'claims', msp_id, patient_master_key, serv_dt, diag_cd FROM claims
            WHERE year(serv_dt) = 2021
        ) records(dataset, id, key, day, code)
        WHERE key BETWEEN 1 AND 1999999999
        """,
    )
    expected = [
        (*row[:2], expected_pseudonym(row[2]), *row[3:])
        for row in collect_sorted_rows(records)
    ]
    assert collect_sorted_rows(result_df) == expected

    release_store = Store(spark, f"{tmp_path}/release")
    for dataset, day_column in {
        "stays": "admission_day",
        "claims": "service_day",
    }.items():
        released_df = release_store.read(f"released_{dataset}")
        sensitive_columns = {
            PATIENT,
            "dad_id",
            "msp_id",
            "coder_note",
            "claim_note",
            "file_year",
        }
        assert sensitive_columns.isdisjoint(released_df.columns)
        assert "date" not in dict(released_df.dtypes).values()
        expected_counts = Counter(row[2:4] for row in expected if row[0] == dataset)
        assert (
            Counter(collect_sorted_rows(released_df.select("study_id", day_column)))
            == expected_counts
        )
    mapping = Store(spark, f"{tmp_path}/custody").read("pseudonyms").collect()
    assert {row.study_id for row in mapping} == {row[2] for row in expected}
    assert not any(SECRET in path.read_bytes() for path in Path(tmp_path).rglob("*.*"))


def test_rejects_unsafe_release_config(spark, store, empty_dir):
    records = read_records(spark, empty_dir)
    with pytest.raises(ValueError, match="outside the release"):
        release_extracts(*records, SECRET, store, Store(spark, store.path("inside")))
    with pytest.raises(ValueError, match="at least 16 bytes"):
        jobs.pseudonymized_release(spark, empty_dir, secret=b"short")
    assert jobs.pseudonymized_release(spark, empty_dir, secret=SECRET).count() == 0


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_sample_includes_all_records_for_sampled_patients(request, spark, store, data):
    data_dir = request.getfixturevalue(data)
    patients_df = jobs.patient_sample(spark, data_dir, store.folder)
    counts_sql = """
        SELECT patient_master_key, count(dad_id), count(msp_id)
        FROM (FROM stays UNION ALL BY NAME FROM claims)
        WHERE patient_master_key BETWEEN 1 AND 1999999999
        GROUP BY ALL
    """
    assert_same_rows(patients_df.drop("sampled"), run_sql(data_dir, counts_sql))
    patient_rows = patients_df.collect()
    sampled_keys = [row[PATIENT] for row in patient_rows if row.sampled]
    assert (
        abs(len(sampled_keys) - len(patient_rows) / 10)
        <= 1.2 * math.sqrt(len(patient_rows)) + 1
    )
    for name in ("stays", "claims"):
        expected_df = read_table(spark, data_dir, name).filter(
            F.col(PATIENT).isin(sampled_keys)
        )
        assert_same_rows(store.read(f"sampled_{name}"), expected_df)


def test_samples_are_nested_by_rate_and_differ_by_seed(spark):
    def sample_patients(rate, seed):
        return set(
            spark.range(2_000).toDF(PATIENT).filter(is_sampled(rate, seed)).collect()
        )

    assert (
        set()
        == sample_patients(0, 1)
        < sample_patients(0.1, 1)
        < sample_patients(0.5, 1)
        < sample_patients(1, 1)
    )
    assert len(sample_patients(1, 1)) == 2_000
    assert len(sample_patients(0.1, 1) & sample_patients(0.1, 2)) < 50
    with pytest.raises(ValueError):
        is_sampled(10, 1)
