"""Keeping the current version of keyed rows.

A row replaces the stored row of its key when its version (for order lines,
the time it reached the platform) is later. The rule is a maximum per key, so
applying increments one by one, several at once or twice gives the same
table; a backfill of many increments is therefore one set-based pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in key and version must be copies of each other; one of them
    is kept.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert(current: DataFrame | None, increment: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """``current`` after merging ``increment``: new keys inserted, later versions replacing."""
    rows = increment if current is None else current.unionByName(increment)
    return latest(rows, keys, version)
