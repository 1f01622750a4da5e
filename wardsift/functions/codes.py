"""Normalisation of diagnosis and intervention codes, and matching against code slots.

Only input codes are normalised. Stored codes are compared as is, including case and whitespace.
In a prefix, ``%`` matches any sequence of characters and ``_`` matches exactly one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsift.functions.logic import any_of

Codes = str | Iterable[str] | None

# Punctuation that appears in input codes but is not stored in the warehouse.
DIAGNOSIS_PUNCTUATION = "."
INTERVENTION_PUNCTUATION = ".-"

# Maximum number of comparisons to expand for predicate pushdown. At twice this limit, the
# generated filter is too large for the JVM to compile and runs three times slower.
MAX_PUSHDOWN_TERMS = 50

_WILDCARDS = {"%": ".*", "_": "."}


def parse_codes(codes: Codes, punctuation: str = "") -> tuple[str, ...]:
    """Validate a code list, strip ``punctuation`` and return the distinct codes.

    A string is treated as a single code. Numbers are rejected because they lose leading zeros.
    """
    if codes is None:
        return ()
    code_list = (
        list(codes)
        if isinstance(codes, Iterable) and not isinstance(codes, str)
        else [codes]
    )
    for code in code_list:
        if not isinstance(code, str):
            raise ValueError(f"codes must be text, got {code!r}")
    translation_table = str.maketrans("", "", punctuation)
    return tuple(dict.fromkeys(code.translate(translation_table) for code in code_list))


def stored_diagnosis(code: Column | str) -> Column:
    """Convert a diagnosis to warehouse format: ``J44.0`` becomes ``J440``."""
    return F.translate(code, DIAGNOSIS_PUNCTUATION, "")


def stored_intervention(code: Column | str) -> Column:
    """A typed intervention in the warehouse's form: ``1.LZ.19.HH-U7`` becomes ``1LZ19HHU7``."""
    return F.translate(code, INTERVENTION_PUNCTUATION, "")


def normalized_starts_with(code: Column, prefixes: Sequence[str]) -> Column:
    """Return whether the ASCII alphanumerics in ``code`` start with any prefix, ignoring case."""
    separator = "[^A-Z0-9]*+"
    wildcards = {"%": ".*", "_": "[A-Z0-9]"}
    branches = [
        separator.join(wildcards.get(char, re.escape(char)) for char in p)
        for p in prefixes
    ]
    return (
        code.rlike(rf"(?is)\A{separator}(?:{'|'.join(branches)})")
        if branches
        else F.lit(False)
    )


def code_prefix(code: Column | str, length: int = 3) -> Column:
    """Return a code's first ``length`` characters (its category by default); null if too short."""
    return F.when(F.length(code) >= length, F.substring(code, 1, length))


def non_null_codes(slots: Sequence[Column | str]) -> Column:
    """Return the non-null codes as an array, in slot order."""
    return F.array_compact(F.array(*slots))


def matches_prefix(code: Column, prefix: Column | str) -> Column:
    """Return whether ``code`` starts with ``prefix``, a string or column that may use wildcards."""
    if isinstance(prefix, Column):
        escaped = F.replace(prefix, F.lit("\\"), F.lit("\\\\"))
        return F.like(code, F.concat(escaped, F.lit("%")))
    if _WILDCARDS.keys().isdisjoint(prefix):
        return code.startswith(prefix)
    return code.like(prefix.replace("\\", "\\\\") + "%")


def literal_prefix(prefix: Column) -> Column:
    """Return the part of a prefix before its first wildcard, or the whole prefix if it has none."""
    return F.substring_index(F.substring_index(prefix, "%", 1), "_", 1)


def any_slot_starts_with(
    slots: Sequence[str],
    prefixes: Sequence[str],
    max_pushdown_terms: int = MAX_PUSHDOWN_TERMS,
) -> Column:
    """Return whether any slot starts with any prefix; null if none match and a slot is null.

    Short lists use simple comparisons that can be pushed down to the scan. Long lists use one
    anchored regex per slot, whose cost scales with code length rather than the number of prefixes.
    """
    columns = [F.col(slot) for slot in slots]
    if len(slots) * len(prefixes) <= max_pushdown_terms:
        return any_of(
            matches_prefix(code, prefix) for code in columns for prefix in prefixes
        )
    pattern = r"(?s)\A" + _build_trie_regex(sorted(prefixes))
    return any_of(code.rlike(pattern) for code in columns)


def any_slot_equals(slots: Sequence[str], codes: Sequence[str]) -> Column:
    """Return whether any slot equals any code; null if none match and a slot is null."""
    return any_of(F.col(slot).isin(*codes) for slot in slots)


def _build_trie_regex(prefixes: Sequence[str]) -> str:
    """Build a regex from sorted prefixes, factoring out common prefixes, e.g. ``J4(?:4|5)``."""
    if prefixes[0] == "":
        return ""
    branches = [
        _WILDCARDS.get(first_char, re.escape(first_char))
        + _build_trie_regex([p[1:] for p in group])
        for first_char, group in groupby(prefixes, key=lambda prefix: prefix[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
