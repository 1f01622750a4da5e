"""Tests for strict and lenient date parsing."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from wardsift.functions.dates import parse_date_strict, parse_date_lenient

DAY = date(2020, 2, 29)


@pytest.mark.parametrize(
    ("text", "exact", "typed"),
    [
        ("2020-02-29", DAY, DAY),
        ("0001-01-01", date.min, date.min),
        ("  2020-02-29 ", None, DAY),
        ("2020-02-29T23:40:00-08:00", None, DAY),
        ("2020-02-29 about noon", None, DAY),
        *(
            (text, None, None)
            for text in ["2021-02-29", "0000-01-01", "2020-2-29", "20200229"]
        ),
        *(
            (text, None, None)
            for text in ["2020-02-29\n", "\t2020-02-29", "２020-02-29", "", None]
        ),
    ],
)
def test_strict_and_lenient_date_parsing(spark, text, exact, typed):
    column = F.lit(text).cast("string")
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        actual = (
            spark.range(1)
            .select(parse_date_strict(column), parse_date_lenient(column))
            .first()
        )
    assert actual == (exact, typed)
