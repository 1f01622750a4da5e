"""Helpers for bit masks and for combining conditions under SQL's three-valued logic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be displayed, summed or negated."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none.

    The expression tree is balanced because chaining a few thousand terms overflows the JVM stack.
    """
    terms = list(conditions)
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(False)
    middle = len(terms) // 2
    return any_of(terms[:middle]) | any_of(terms[middle:])


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~null_as_false(check), name) for name, check in checks.items())
    )


def bit_mask(position: Column) -> Column:
    """Return a ``bigint`` with only the bit at ``position`` set. Positions wrap at 64.

    Masks can be aggregated with ``bit_or`` to represent small sets.
    """
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
