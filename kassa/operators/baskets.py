"""Baskets and purchase sequences built from sales lines.

A basket is the set (or list) of items on one receipt or order. Building it is
one aggregation by the basket key: the partial aggregate runs before the
shuffle, so each task sends one partial basket per key it saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def basket_sets(
    lines: DataFrame, keys: str | Sequence[str] = "receipt_id", item: str = "product_id"
) -> DataFrame:
    """Distinct items per basket key, sorted by code point; NULL items ignored."""
    return lines.filter(F.col(item).isNotNull()).groupBy(*_keys(keys)).agg(
        F.array_sort(F.collect_set(item)).alias("items")
    )


def basket_lists(
    lines: DataFrame, keys: str | Sequence[str] = "receipt_id", item: str = "product_id"
) -> DataFrame:
    """Every item per basket key, repeats kept, sorted by code point."""
    return lines.filter(F.col(item).isNotNull()).groupBy(*_keys(keys)).agg(
        F.array_sort(F.collect_list(item)).alias("items")
    )


def basket_text(
    lines: DataFrame,
    keys: str | Sequence[str] = "receipt_id",
    item: str = "product_id",
    first_only: bool = False,
    column: str = "products",
) -> DataFrame:
    """One text line per basket: sorted distinct items joined by single spaces.

    The line reads back with :func:`parse_basket_line`. With ``first_only``
    the line holds just the smallest item of the basket.
    """
    grouped = lines.filter(F.col(item).isNotNull()).groupBy(*_keys(keys))
    if first_only:
        return grouped.agg(F.min(item).alias(column))
    return grouped.agg(F.array_join(F.array_sort(F.collect_set(item)), " ").alias(column))


def parse_basket_line(line: str | Column) -> Column:
    """Items of a text basket line: split at spaces, empty pieces and repeats dropped, sorted.

    Only U+0020 separates items. An empty or all-space line gives an empty
    basket, which still counts as a basket.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.array_sort(F.array_distinct(F.array_remove(F.split(c, " "), "")))


def parse_text_baskets(df: DataFrame, line: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``keep`` columns plus ``items`` parsed from the text column ``line``."""
    return df.select(*keep, parse_basket_line(line).alias("items"))


def customer_sequences(
    lines: DataFrame,
    entity: str = "customer_id",
    step: str = "order_id",
    order_by: str = "order_date",
    item: str = "product_id",
) -> DataFrame:
    """One purchase sequence per entity: one step per order, in time order.

    A step is the order's distinct items. Steps are built first by one
    aggregation per (entity, order), so the second aggregation per entity
    moves one small row per order rather than every line.
    """
    steps = (
        lines.filter(F.col(entity).isNotNull() & F.col(item).isNotNull())
        .groupBy(entity, step)
        .agg(F.min(order_by).alias("_at"), F.array_sort(F.collect_set(item)).alias("_items"))
    )
    return steps.groupBy(entity).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_at", F.col(step).alias("_step"), "_items"))),
            lambda s: s["_items"],
        ).alias("sequence")
    )


def single_step_sequences(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Each basket as a sequence of one step."""
    return baskets.select(F.array(F.col(items)).alias("sequence"))
