"""Raw tables as Parquet files in one folder, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``folder``.

    Projection and filters applied later are pushed into this Parquet scan by
    Catalyst, so callers never need to select columns up front.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
