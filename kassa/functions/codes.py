"""Product-code predicates.

The leading letters of a store product code name its business line. Fuel,
agricultural trade and the other lines below are outside the retail scope and
are removed before any report or basket analysis.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product-code prefixes of the business lines that are out of retail scope,
# matched case-sensitively on the raw code.
OUT_OF_SCOPE_PREFIXES: tuple[str, ...] = ("BT", "AEC", "BET", "VOLG", "QSC", "MAT")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_prefix(code: str | Column, prefixes: Sequence[str] = OUT_OF_SCOPE_PREFIXES) -> Column:
    """True when ``code`` starts with any of ``prefixes``; NULL for a NULL code.

    Each test is a ``startswith`` so that Catalyst can push it into the
    Parquet scan as a ``StringStartsWith`` filter.
    """
    c = _col(code)
    if not prefixes:
        return F.when(c.isNotNull(), F.lit(False))
    return reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])


def in_scope(code: str | Column, prefixes: Sequence[str] = OUT_OF_SCOPE_PREFIXES) -> Column:
    """True for a non-NULL code that starts with none of ``prefixes``."""
    c = _col(code)
    if not prefixes:
        return c.isNotNull()
    return c.isNotNull() & reduce(lambda a, b: a & b, [~c.startswith(p) for p in prefixes])


def plain_number(number: str | Column) -> Column:
    """A supplier's product number without leading zeros, if it is made of digits only.

    The exports pad some of these numbers and not others, so ``007`` and ``7`` are one.
    """
    c = _col(number)
    return F.when(c.rlike(r"^[0-9]+\z"), F.regexp_replace(c, r"^0+(?=[0-9])", "")).otherwise(c)
