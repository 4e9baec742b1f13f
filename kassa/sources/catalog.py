"""Catalog tables: the hand-off points between jobs.

Every version of a table lies in a folder of its own, and its name points to one of
them. A new version is written first; then the name is pointed to it in a single
catalog change. So a reader never finds a missing table, or old and new rows mixed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kassa.sources.workspace import job_folder


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _create(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, "parquet")


def _point(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def _write(df: DataFrame, name: str) -> str:
    path = job_folder(df.sparkSession, "tables/" + name.replace(".", "/"))
    df.write.parquet(path)
    return path


def save_table(df: DataFrame, name: str) -> str:
    """Save ``df`` as table ``name``, replacing any earlier content.

    ``df`` may read the table that it replaces, and a run that stopped midway
    leaves nothing that a new run trips over. A table whose columns change is
    created anew; its name is free for a moment. Earlier folders stay until the
    shared storage is cleaned.
    """
    spark, path = df.sparkSession, _write(df, name)
    if spark.catalog.tableExists(name) and _columns(spark.table(name)) == _columns(df):
        _point(spark, name, path)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet", df.schema)
    return name


def replace_table(spark: SparkSession, df: DataFrame, name: str, check: Callable[[DataFrame], object] | None = None) -> str:
    """Replace the existing table ``name`` by ``df``, which may read it and has the same columns.

    The new rows become ``<name>__staging``; ``check`` gets them and may raise, which
    leaves the table as it was. The old rows stay readable as ``<name>__backup`` until
    the name points to the new ones. Whenever a run stops, the table holds all old or
    all new rows, and another run cleans up after it.
    """
    if _columns(spark.table(name)) != _columns(df):
        raise ValueError(f"the new rows of {name} need its columns")
    staging, backup = f"{name}__staging", f"{name}__backup"
    path = _write(df, name)
    _create(spark, staging, path)
    if check:
        check(spark.table(staging))
    _create(spark, backup, _location(spark, name))
    _point(spark, name, path)
    spark.sql(f"DROP TABLE {backup}")
    spark.sql(f"DROP TABLE {staging}")
    return name
