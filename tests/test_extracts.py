"""Tests for stay and claim extract filters, argument validation and query plans."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, values
from tests.tables import claim, make_df, stay
from wardsift import ClaimExtract, StayExtract, extract_claims, extract_stays
from wardsift.layout import CLAIM_PRESET, STAY_PRESET
from wardsift.sources.tables import read_records

WINDOW = ("2020-12-01", "2020-12-15")

EDGE_STAYS = [
    stay(1),
    stay(2, "2020-12-01", "2020-12-15"),
    stay(3, admitted="2020-11-30"),
    stay(4, separated="2020-12-16"),
    stay(5, separated=None),
    stay(6, admitted="2020-12-20"),
    stay(7, patient=0),
    stay(8, patient=1_999_999_999),
    stay(9, patient=2_000_000_000),
    stay(10, patient=None),
    *(stay(11 + n, age_year=age) for n, age in enumerate([17, 18, 40, 41, 65, None])),
    stay(17, diag_code_1="J440"),
    stay(18, diag_code_25="J4400"),
    stay(19, diag_code_1=None, diag_code_2="J459"),
    stay(20, diag_code_1="J44.0"),
    stay(21, diag_code_1="j440"),
    stay(22, diag_code_1="AJ44"),
    stay(23, interv_code_20="1LZ19HHU7"),
    stay(24, diag_code_1="J441", diag_code_2="J449", interv_code_1="1WZ19HHXXA"),
    stay(25, diag_code_1=None),
]

EDGE_CLAIMS = [
    claim(1),
    claim(2, "2020-12-01"),
    claim(3, "2020-12-15"),
    claim(4, "2020-11-30"),
    claim(5, "2020-12-16"),
    claim(6, patient=-1),
    *(
        claim(7 + n, clnt_birth_year=y)
        for n, y in enumerate([2002, 2003, 1980, 1979, 1955, None])
    ),
    claim(13, diag_cd="493"),
    claim(14, diag_cd_2="496"),
    claim(15, diag_cd=None, diag_cd_3="493"),
    claim(16, diag_cd="4939"),
    claim(17, diag_cd="493.9"),
    claim(18, diag_cd=None),
]


@pytest.fixture(scope="module")
def stays(spark):
    return make_df(spark, "stays", EDGE_STAYS)


@pytest.fixture(scope="module")
def claims(spark):
    return make_df(spark, "claims", EDGE_CLAIMS)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, [1, 2, 6, 8, *range(11, 26)]),
        ({"age": (18, 40)}, [1, 2, 6, 8, 12, 13, *range(17, 26)]),
        ({"age": (17.5, 18.5)}, [12]),
        ({"age": "65+"}, [15]),
        ({"age": (41, None)}, [14, 15]),
        ({"age": (41, float("inf"))}, [14, 15]),
        ({"age": (41, float("nan"))}, [14, 15]),
        ({"age": (float("-inf"), 17)}, [11]),
        ({"age": (40, 18)}, []),
        ({"diagnoses": []}, [1, 2, 6, 8, *range(11, 26)]),
        ({"diagnoses": "J44"}, [17, 18, 20, 24]),
        ({"diagnoses": ["J44.0"]}, [17, 18]),
        ({"diagnoses": ["J44", "J45"]}, [17, 18, 19, 20, 24]),
        ({"diagnoses": ["J_5"]}, [19]),
        ({"diagnoses": ["J-44"]}, []),
        ({"diagnoses": ["."]}, [1, 2, 6, 8, *range(11, 25)]),
        ({"diagnoses": [], "interventions": ["1.LZ.19.HH-U7"]}, [23]),
        ({"diagnoses": ["J45"], "interventions": ["1WZ"]}, [19, 24]),
        ({"diagnoses": ["J44"], "interventions": ["1WZ"]}, [17, 18, 20, 24]),
    ],
)
def test_stay_filters(stays, arguments, expected):
    assert values(extract_stays(stays, *WINDOW, **arguments), "dad_id") == expected


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, [1, 2, 3, *range(7, 19)]),
        ({"age": (18, 40)}, [1, 2, 3, 7, 9, *range(13, 19)]),
        ({"age": (16.5, 17.5)}, [8]),
        ({"age": (float("-inf"), 17)}, [8]),
        ({"age": "65+"}, [11]),
        ({"diagnoses": []}, [1, 2, 3, *range(7, 19)]),
        ({"diagnoses": ["493", "496"]}, [13, 14, 15]),
        ({"diagnoses": "493.9"}, [17]),
        ({"diagnoses": ["49%"]}, []),
    ],
)
def test_claim_filters(claims, arguments, expected):
    assert values(extract_claims(claims, *WINDOW, **arguments), "msp_id") == expected


@pytest.mark.parametrize("kind", [StayExtract, ClaimExtract])
@pytest.mark.parametrize(
    "arguments",
    [
        *(
            {"age": age}
            for age in [65, "65", "18-65", "abc+", "+", (1, 2, 3), ("18", "65")]
        ),
        *({"age": age} for age in [(None, 65), (float("nan"), 65), (True, 65)]),
        *(
            {"start": day}
            for day in ["last spring", "2021-02-30", "20210304", None, 2021]
        ),
        *({"diagnoses": codes} for codes in [["J44", None], [493], 493, b"J44"]),
    ],
)
def test_rejects_malformed_arguments(kind, arguments):
    with pytest.raises(ValueError):
        kind(**{"start": WINDOW[0], "end": WINDOW[1]} | arguments)


def test_date_bounds_accept_extreme_values_and_mixed_formats(claims):
    assert extract_claims(claims, date.min, date.max).count() == len(EDGE_CLAIMS) - 1
    single_day_df = extract_claims(claims, datetime(2020, 12, 1, 23), date(2020, 12, 1))
    assert values(single_day_df, "msp_id") == [2]
    assert values(extract_claims(claims, "2020/12/1", "2020-12-1"), "msp_id") == [2]


def test_end_date_is_inclusive_for_timestamp_columns(claims):
    df = claims.withColumn(
        "serv_dt", F.to_timestamp("serv_dt") + F.expr("INTERVAL 10 HOURS")
    )
    assert values(extract_claims(df, "2020-12-15", "2020-12-15"), "msp_id") == [3]


def test_selected_columns_are_deduplicated_in_requested_order(claims):
    result_df = extract_claims(
        claims, *WINDOW, age="65+", columns=["fitm", "msp_id", "fitm"]
    )
    assert result_df.columns == ["fitm", "msp_id"]
    assert values(result_df, "msp_id") == [11]
    assert extract_claims(claims, *WINDOW, columns=[]).columns == claims.columns


def test_escapes_special_characters_in_column_names(claims):
    source_df = claims.withColumn("fee.`net`", F.lit(1))
    assert extract_claims(source_df, *WINDOW, columns="fee.`net`").columns == [
        "fee.`net`"
    ]


@pytest.mark.parametrize("name", ["nonsense", "MSP_ID", "*"])
def test_rejects_unknown_columns(claims, name):
    with pytest.raises(ValueError, match="unknown columns"):
        extract_claims(claims, *WINDOW, columns=[name])


def test_requires_only_referenced_source_columns(stays):
    minimal_df = stays.select("patient_master_key", "admission_date", "separation_date")
    assert extract_stays(minimal_df, *WINDOW).count() == 19
    with pytest.raises(ValueError, match="age_year"):
        extract_stays(minimal_df, *WINDOW, age="65+")


def test_presets():
    assert (len(STAY_PRESET), len(CLAIM_PRESET)) == (65, 26)
    assert STAY_PRESET[:2] == ("patient_master_key", "dad_id")
    assert CLAIM_PRESET[:2] == ("patient_master_key", "msp_id")


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    stays, claims = read_records(spark, sample_dir)
    arguments = {
        "age": (18, 40),
        "diagnoses": ["J44", "493"],
        "columns": ["patient_master_key"],
    }
    stay_plan = get_physical_plan(extract_stays(stays, *WINDOW, **arguments))
    claim_plan = get_physical_plan(extract_claims(claims, *WINDOW, **arguments))
    for predicate in [
        "GreaterThanOrEqual(age_year,18)",
        "StringStartsWith(diag_code_25,J44)",
    ]:
        assert predicate in stay_plan
    for predicate in [
        "LessThanOrEqual(clnt_birth_year,2002)",
        "In(diag_cd_3, [493,J44])",
    ]:
        assert predicate in claim_plan
    for plan in (stay_plan, claim_plan):
        assert (
            ",2020-12-01)" in plan
            and "LessThanOrEqual(patient_master_key,1999999999)" in plan
        )
        assert "Exchange" not in plan and "load_date" not in plan


def test_large_prefix_filter_uses_whole_stage_codegen(spark, sample_dir):
    stays, _ = read_records(spark, sample_dir)
    date_range = ("2019-01-01", "2022-12-31")
    prefixes = ["J44", *(f"?{n}" for n in range(5_000))]
    many_prefixes_df = extract_stays(stays, *date_range, diagnoses=prefixes)
    assert "*(1) Filter" in get_physical_plan(many_prefixes_df)
    single_prefix_df = extract_stays(stays, *date_range, diagnoses="J44")
    assert (
        values(many_prefixes_df, "dad_id") == values(single_prefix_df, "dad_id") != []
    )
