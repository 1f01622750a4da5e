"""Tests for JDBC extracts, using the embedded Derby database bundled with Spark."""

from __future__ import annotations

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, values
from wardsift import ClaimExtract, StayExtract, WarehouseView, extract_from
from wardsift.layout import DIAGNOSIS_SLOTS, PATIENT
from wardsift.plans.study import read_with_pushdown

YEAR = ("2021-01-01", "2021-12-31")

SETUP_STATEMENTS = [
    """CREATE TABLE "health"."billed" (
        "msp_id" BIGINT, "patient_master_key" BIGINT, "serv_dt" DATE, "clnt_birth_year" INT,
        "diag_cd" VARCHAR(9), "diag_cd_2" VARCHAR(9), "diag_cd_3" VARCHAR(9))""",
    """INSERT INTO "health"."billed" VALUES
        (1, 1, '2021-01-01', 1950, '493', NULL, NULL),
        (1, 1, '2021-01-01', 1950, '493', NULL, NULL),
        (20, 1, '2021-12-31', NULL, NULL, NULL, '493'),
        (30, 1, '2021-06-01', 1990, '493 ', '4939', NULL),
        (40, 0, '2021-06-01', 1990, '493', NULL, NULL),
        (50, 1, '2022-01-01', 1990, '493', NULL, NULL),
        (60, 1, '2021-06-01', 1990, '4''9', NULL, NULL)""",
    'CREATE VIEW "health"."all claims" AS SELECT * FROM "health"."billed"',
    'CREATE VIEW "health"."none" AS SELECT * FROM "health"."billed" WHERE 1 = 0',
    f"""CREATE TABLE "health"."stays" (
        "dad_id" BIGINT, "patient_master_key" BIGINT DEFAULT 1,
        "admission_date" DATE DEFAULT '2021-05-01', "separation_date" DATE DEFAULT '2021-05-02',
        {", ".join(f'"{slot}" VARCHAR(9)' for slot in DIAGNOSIS_SLOTS)})""",
    """INSERT INTO "health"."stays" ("dad_id", "diag_code_1", "diag_code_25")
        VALUES (1, 'J440', NULL), (2, 'Z000', 'J459'), (3, 'j440', NULL), (4, 'J46', NULL),
        (5, ' J44', ''), (6, 'J', 'J4!')""",
    """CREATE TABLE "health"."no ids" (
        "patient_master_key" BIGINT, "serv_dt" DATE, "batch" INT)""",
    'INSERT INTO "health"."no ids" VALUES '
    + ", ".join(
        f"({i + 1}, '2021-{i // 24 + 1:02}-{i % 24 + 1:02}', {-i or 'NULL'})"
        for i in range(96)
    ),
]


@pytest.fixture(scope="module")
def database(spark):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test_{uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in SETUP_STATEMENTS:
        connection.createStatement().execute(statement)
    yield connection
    connection.close()


def view(database, name, **options):
    return WarehouseView(database.getMetaData().getURL(), "health", name, **options)


@pytest.mark.parametrize("connections", [1, 4])
def test_codes_match_exactly_despite_database_padding(spark, database, connections):
    source = view(database, "all claims", connections=connections)
    df = extract_from(spark, source, ClaimExtract(*YEAR, diagnoses=["493", "4'9"]))
    assert values(df, "msp_id") == [1, 1, 20, 60]
    assert f"numPartitions={connections}" in get_physical_plan(df)


def fetch_source_rows(spark, source, extract, column):
    """Return the ``column`` values read with predicate pushdown, asserting they match the extract."""
    source_values = values(read_with_pushdown(spark, source, extract), column)
    assert source_values == values(extract_from(spark, source, extract), column)
    return source_values


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({"age": "65+", "diagnoses": ["491", "493"]}, [1, 1]),
        ({"age": (31.5, 32)}, [50]),
        ({"diagnoses": ["493 "]}, [30]),
        ({"diagnoses": [*(f"X{i}" for i in range(1_000)), "493"]}, [1, 1, 20, 50]),
    ],
)
def test_claim_filters_are_pushed_down(spark, database, arguments, expected):
    extract = ClaimExtract("2019-01-01", "2022-12-31", columns=["msp_id"], **arguments)
    assert (
        fetch_source_rows(spark, view(database, "all claims"), extract, "msp_id")
        == expected
    )


@pytest.mark.parametrize(
    ("prefixes", "expected"),
    [
        (["J44.0", "J45"], [1, 2]),
        (["J_5"], [2]),
        (["_J4", "J "], [5]),
        (["%!"], [6]),
        (["J44", *(f"X{i}" for i in range(99))], [1]),
    ],
)
def test_stay_filters_are_pushed_down(spark, database, prefixes, expected):
    extract = StayExtract(*YEAR, diagnoses=prefixes)
    assert (
        fetch_source_rows(
            spark, view(database, "stays", connections=2), extract, "dad_id"
        )
        == expected
    )


@pytest.mark.parametrize("split_by", [None, "batch"])
def test_short_date_range_is_partitioned_across_all_connections(
    spark, database, split_by
):
    source = view(database, "no ids", split_by=split_by)
    df = extract_from(spark, source, ClaimExtract("2021-01-01", "2021-01-15"))
    assert values(df, PATIENT) == list(range(1, 16))
    assert values(df.groupBy(F.spark_partition_id()).count(), "count") == [1, *[2] * 7]


def test_rejects_missing_columns_before_reading_rows(spark, database):
    with pytest.raises(ValueError, match="clnt_birth_year"):
        extract_from(spark, view(database, "no ids"), ClaimExtract(*YEAR, age="65+"))
    with pytest.raises(ValueError, match="msp_id"):
        extract_from(
            spark, view(database, "no ids", split_by="msp_id"), ClaimExtract(*YEAR)
        )


def test_empty_view_returns_empty_extract(spark, database):
    assert extract_from(spark, view(database, "none"), ClaimExtract(*YEAR)).count() == 0


def test_extract_does_not_leak_connections(spark, database):
    extract_from(spark, view(database, "all claims"), ClaimExtract(*YEAR)).collect()
    result_set = database.createStatement().executeQuery(
        "SELECT COUNT(*) FROM SYSCS_DIAG.TRANSACTION_TABLE WHERE TYPE = 'UserTransaction'"
    )
    result_set.next()
    assert result_set.getInt(1) == 1
