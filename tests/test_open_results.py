"""Check invariants and error bounds for jobs with more than one valid result."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_sorted_rows, run_sql
from tests.tables import entries, make_df, stay
from wardsift.mining.jobs import similar_patients
from wardsift.mining.related_codes import suggest_codes
from wardsift.reports import jobs as reports
from wardsift.sources.tables import read_records, read_table

VALID = "patient_master_key BETWEEN 1 AND 1999999999"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimated, exact):
    estimated, exact = (
        {row[:-1]: row[-1] for row in collect_sorted_rows(t)}
        for t in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[group] - count), count) for group, count in exact.items()]
    assert all(error <= max(5, 0.15 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


@pytest.mark.parametrize("data", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_cohort_sizes_are_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = f"""
        SELECT year(serv_dt), code, count(DISTINCT patient_master_key)
        FROM (SELECT *, unnest([diag_cd, diag_cd_2, diag_cd_3]) AS code FROM claims)
        WHERE {VALID} AND serv_dt IS NOT NULL AND code IS NOT NULL
        GROUP BY ALL
    """
    assert_estimates_close(
        reports.approx_cohort_sizes(spark, data_dir), run_sql(data_dir, query)
    )


def test_rolling_patient_counts_use_stored_sketches(spark, data_dir):
    query = f"""
        WITH seen AS (
            SELECT DISTINCT clm_spec, date_trunc('month', serv_dt)::DATE AS month,
                patient_master_key
            FROM claims WHERE {VALID}
        )
        SELECT clm_spec, reported.month, count(DISTINCT patient_master_key)
        FROM (SELECT DISTINCT clm_spec, month FROM seen) reported JOIN seen USING (clm_spec)
        WHERE date_diff('month', seen.month, reported.month) BETWEEN 0 AND 11
        GROUP BY ALL
    """
    estimates_df = reports.approx_rolling_patients(spark, data_dir)
    assert_estimates_close(estimates_df, run_sql(data_dir, query))
    assert all("specialty_months" in path for path in estimates_df.inputFiles())


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT fitm, list(expd_amt ORDER BY expd_amt) FROM claims
        WHERE {VALID} AND expd_amt IS NOT NULL GROUP BY ALL
    """
    amounts_by_fee_item = dict(collect_sorted_rows(run_sql(data_dir, query)))
    estimates_df = reports.approx_spend_quantiles(spark, data_dir)
    for fee_item, row_count, *quantiles in estimates_df.collect():
        amounts = amounts_by_fee_item.pop(fee_item)
        assert row_count == len(amounts) and quantiles == sorted(quantiles)
        for fraction, amount in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert amount in amounts
            assert bisect_left(amounts, amount) <= (fraction + 0.005) * row_count
            assert bisect_right(amounts, amount) >= (fraction - 0.005) * row_count
    assert not amounts_by_fee_item


def test_similar_patients_against_brute_force(spark, data_dir):
    all_pairs_sql = f"""
        WITH held AS (
            SELECT DISTINCT patient_master_key AS key, unnest([*COLUMNS('^diag_code_')]) AS code
            FROM stays WHERE {VALID}
        ),
        sized AS (
            SELECT *, count(*) OVER (PARTITION BY key) AS n FROM held
            WHERE code <> '' QUALIFY n >= 8
        )
        SELECT a.key, b.key, count(*), count(*) / (a.n + b.n - count(*)) AS jaccard
        FROM sized a JOIN sized b ON a.code = b.code AND a.key < b.key
        GROUP BY a.key, b.key, a.n, b.n
        HAVING jaccard >= 0.7
    """
    expected = set(collect_sorted_rows(run_sql(data_dir, all_pairs_sql)))
    actual = collect_sorted_rows(similar_patients(spark, data_dir))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected)


def test_suggests_held_out_claim_codes(spark, sample_dir):
    held_out = (
        "list_name = 'copd' AND code = '491' OR list_name = 'asthma' AND code = '493'"
    )
    code_lists = read_table(spark, sample_dir, "code_lists").filter(f"NOT ({held_out})")
    suggestions_df = suggest_codes(
        *read_records(spark, sample_dir), code_lists, per_system=1
    )
    assert suggestions_df.filter(held_out).count() == 2


def test_suggests_held_out_stay_codes(spark):
    def make_stay(key):
        codes = (
            "J440 J431 1GZ31 1GJ50" if key <= 40 else "I210 I251 1IJ50 3IP10"
        ).split()
        code_columns = ("diag_code_1", "diag_code_2", "interv_code_1", "interv_code_2")
        return stay(key, patient=key, **dict(zip(code_columns, codes)))

    stays = make_df(spark, "stays", [make_stay(key) for key in range(1, 121)])
    code_lists = make_df(
        spark,
        "code_lists",
        entries(("lung", "icd10", "J44"), ("lung", "cci", "1.GZ.31")),
    )
    rows = suggest_codes(
        stays, make_df(spark, "claims", []), code_lists, per_system=1
    ).collect()
    by_system = {row.code_system: row.code for row in rows}
    assert "J431".startswith(by_system["icd10"]) and "1GJ50".startswith(
        by_system["cci"]
    )
