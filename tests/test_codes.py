"""Tests for code normalization and wildcard prefix matching."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import values
from tests.tables import entries, stay
from wardsift.functions.codes import (
    normalized_starts_with,
    stored_diagnosis,
    stored_intervention,
)

# Synthetic codes with characters that are special to LIKE, regular expressions or UTF-16.
CODES = st.text("JJ445%_.\\-[(*$ \n'😀", max_size=5)


def starts_with(code, prefix):
    if not prefix:
        return True
    if prefix[0] == "%":
        return any(
            starts_with(code[offset:], prefix[1:]) for offset in range(len(code) + 1)
        )
    return (
        bool(code) and prefix[0] in ("_", code[0]) and starts_with(code[1:], prefix[1:])
    )


@pytest.mark.parametrize(
    ("function", "typed", "expected"),
    [
        (stored_diagnosis, "J44.0", "J440"),
        (stored_diagnosis, " j.4-4 ", " j4-4 "),
        (stored_diagnosis, "...", ""),
        (stored_diagnosis, None, None),
        (stored_intervention, "1.LZ.19.HH-U7", "1LZ19HHU7"),
    ],
)
def test_normalization_is_idempotent(spark, function, typed, expected):
    normalized = function(F.lit(typed).cast("string"))
    assert spark.range(1).select(normalized, function(normalized)).first() == (
        expected,
        expected,
    )


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ("*j.4 4x", True),
        ("éK\n35", True),
        ("AJ44", False),
        ("Ｊ44", False),
        ("\u212a35", False),
    ],
)
def test_normalized_match_uses_only_ascii_alphanumerics(spark, stored, expected):
    is_match = normalized_starts_with(F.lit(stored), ["J44", "K_5"])
    assert spark.range(1).select(is_match).first() == (expected,)
