"""Readable text lines for itemsets, rules and sequential patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bracket(items: str | Column, sep: str = ",") -> Column:
    """``[a,b,c]`` from an array of strings, items sorted by code point."""
    return F.concat(F.lit("["), F.array_join(F.array_sort(_col(items)), sep), F.lit("]"))


def format_itemset(items: str | Column, freq: str | Column) -> Column:
    """``[a,b], 57``: a frequent itemset and its basket count."""
    return F.concat(bracket(items), F.lit(", "), _col(freq).cast("string"))


def format_rule(antecedent: str | Column, consequent: str | Column, confidence: str | Column) -> Column:
    """``[a,b]=> [c],0.4375``: a rule with confidence to exactly 4 decimals.

    The confidence is rounded half up on its decimal value, so that the text
    does not depend on binary floating point.
    """
    conf = _col(confidence).cast("decimal(38,18)").cast("decimal(38,4)").cast("string")
    return F.concat(bracket(antecedent), F.lit("=> "), bracket(consequent), F.lit(","), conf)


def format_sequence(sequence: str | Column, freq: str | Column) -> Column:
    """``[[a], [a, b]], 9``: a sequential pattern and its sequence count."""
    steps = F.transform(
        _col(sequence),
        lambda s: F.concat(F.lit("["), F.array_join(F.array_sort(s), ", "), F.lit("]")),
    )
    return F.concat(F.lit("["), F.array_join(steps, ", "), F.lit("], "), _col(freq).cast("string"))
