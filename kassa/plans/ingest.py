"""Loading exports into tables, cleaning in place, exports and merges.

The raw sales arrive as CSV exports (five Latin-1 store files, one web
file) and small dimension files. Loading always uses declared schemas;
every write overwrites its target, so a stopped job can simply be rerun.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kassa.operators import baskets, cleaning, versions
from kassa.plans.store_reports import CLEAN_STORE_SQL, clean_store_lines
from kassa.sources import files, schemas
from kassa.sources.catalog import replace_table, save_table
from kassa.sources.tables import read_table
from kassa.sources.workspace import discard, job_database, job_folder


def _name(path: str) -> str:
    return os.path.basename(path.rstrip("/"))


# Loading ---------------------------------------------------------------------


def ingest_store_files(
    spark: SparkSession, paths: Sequence[str], table: str, encoding: str = files.LATIN_1
) -> tuple[DataFrame, DataFrame]:
    """Load store export files, merge them by column name and save ``table``.

    Each file is read with the declared store schema (no inference) and tagged
    with its file name. Returns the saved table and a per-file profile
    (declared type of each column and the file's row count).
    """
    shards = {_name(p): files.read_store_file(spark, p, encoding) for p in paths}
    prof = cleaning.profile_frames({k: v.drop("source_file") for k, v in shards.items()})
    merged = cleaning.union_shards(list(shards.values()), by_name=True)
    save_table(merged, table)
    return spark.table(table), prof


def ingest_web_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load the web order export (UTF-8 CSV with a header) with the declared schema."""
    save_table(files.read_csv(spark, path, schemas.WEB_LINES), table)
    return spark.table(table)


def load_dimension(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Load a small dimension CSV with a declared schema and save it as ``table``."""
    save_table(files.read_csv(spark, path, schema), table)
    return spark.table(table)


def schema_drift(
    spark: SparkSession,
    paths: Sequence[str],
    declared: T.StructType = schemas.STORE_FILE,
    encoding: str = files.LATIN_1,
) -> DataFrame:
    """Inferred type of every column in every export file, against the declared type.

    Each file is read with type inference, as an undeclared load would; only
    the schemas (a few rows per file) are brought together. ``drifts`` marks
    columns whose inferred type differs between files; ``matches_declared``
    whether inference agrees with the declared schema (codes such as store
    ``0012`` read as numbers lose their zeros).
    """
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    rows = []
    for p in paths:
        df = files.read_csv(spark, p, None, encoding)
        rows += [(f.name, _name(p), f.dataType.simpleString(), want.get(f.name)) for f in df.schema.fields]
    found = spark.createDataFrame(rows, "column_name string, source string, inferred_type string, declared_type string")
    n_types = F.size(F.collect_set("inferred_type").over(Window.partitionBy("column_name")))
    return found.select(
        "column_name",
        "source",
        "inferred_type",
        "declared_type",
        (n_types > 1).alias("drifts"),
        (F.col("inferred_type") == F.col("declared_type")).alias("matches_declared"),
    ).orderBy("column_name", "source")


# Cleaning in place -------------------------------------------------------------


def clean_store_table(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """Replace store table ``table`` by its cleaned copy.

    Before the swap the raw rows are audited in one pass (total, per
    excluded prefix, missing codes, kept), and the cleaned copy is checked to
    hold no excluded line; the check raises otherwise. Returns the cleaned
    table and the audit. Rerunning on cleaned data changes nothing.
    """
    raw = spark.table(table)
    audit = cleaning.prefix_audit(raw)
    audit_rows = audit.collect()
    replace_table(spark, cleaning.exclude_prefixes(raw), table, cleaning.assert_clean)
    return spark.table(table), spark.createDataFrame(audit_rows, audit.schema)


def store_clean_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the merged store table, then replace it by its cleaned copy."""
    folder = job_folder(spark, "store_clean_replace")
    db = job_database(spark, "store_clean", folder)
    table = f"{db}.store_sales"
    save_table(read_table(spark, data_dir, "store_lines"), table)
    cleaned, audit = clean_store_table(spark, table)
    save_table(audit, f"{db}.clean_audit")
    save_table(audit.agg(F.sum("n_rows").alias("n_total")), f"{db}.clean_audit_total")
    return cleaned


STORE_CLEAN_REPLACE_SQL = CLEAN_STORE_SQL


# Exports -----------------------------------------------------------------------


def store_clean_export(spark: SparkSession, data_dir: str, n_files: int = 8) -> DataFrame:
    """Export cleaned store lines as ``n_files`` Snappy Parquet files; return the export."""
    path = job_folder(spark, "store_clean_export") + "/store_clean"
    files.export_parquet(clean_store_lines(spark, data_dir), path, n_files)
    return spark.read.parquet(path)


STORE_CLEAN_EXPORT_SQL = CLEAN_STORE_SQL


def store_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned store lines as a CSV folder with a header; return the rows read back."""
    path = job_folder(spark, "store_csv_export") + "/store_clean_csv"
    files.write_csv(clean_store_lines(spark, data_dir), path)
    return files.read_csv(spark, path, schemas.STORE_LINES)


# CSV has no distinct empty text: an empty string reads back as NULL.
STORE_CSV_EXPORT_SQL = f"""
SELECT receipt_id, nullif(delivery_date, '') AS delivery_date, nullif(product_id, '') AS product_id,
       nullif(product_name, '') AS product_name, nullif(store_id, '') AS store_id,
       nullif(store_name, '') AS store_name, quantity, gross_price,
       nullif(supplier_product_no, '') AS supplier_product_no, nullif(unit, '') AS unit,
       nullif(source_file, '') AS source_file
FROM ({CLEAN_STORE_SQL})
"""


def web_basket_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the online basket text export from web orders: one line per order.

    Returns ``(order_id, line)``; the text folder holds the lines alone, in
    the format the basket text readers take.
    """
    lines = baskets.basket_text(read_table(spark, data_dir, "web_lines"), "order_id", "product_id", column="line")
    folder = job_folder(spark, "web_basket_export")
    path = folder + "/online_baskets_txt"
    db = job_database(spark, "web_basket_export", folder)
    save_table(lines, f"{db}.order_baskets")
    saved = spark.table(f"{db}.order_baskets")
    files.write_text_lines(saved, "line", path)
    return saved


WEB_BASKET_EXPORT_SQL = """
SELECT order_id, array_to_string(list_sort(list_distinct(list(product_id))), ' ') AS line
FROM web_lines WHERE product_id IS NOT NULL GROUP BY order_id
"""


# Current web order lines ---------------------------------------------------------

WEB_KEYS = ("order_id", "line_no")


def upsert_keyed(
    spark: SparkSession,
    increment: DataFrame,
    path: str,
    keys: Sequence[str],
    version: str,
    range_of: str,
    bucket_width: int = 1_000_000,
) -> list[int]:
    """Merge ``increment`` into the keyed Parquet folder ``path``; newest ``version`` wins.

    The folder is partitioned by ranges of the numeric column ``range_of``
    (divided by ``bucket_width``), which all versions of a key have in common.
    So a key always lives in one partition and an increment rewrites only the
    ranges it touches (dynamic partition overwrite); other ranges are neither
    read nor written. The merged ranges are staged first because Spark cannot
    overwrite what it reads. Replaying an increment changes nothing. Returns the
    touched ranges, for :func:`read_keyed`.
    """
    inc = increment.withColumn("_range", F.floor(F.col(range_of) / bucket_width))
    touched = [r["_range"] for r in inc.select("_range").distinct().collect()]
    if not touched:
        return []
    try:
        current = spark.read.parquet(path).filter(F.col("_range").isin(touched))
    except AnalysisException:  # no table before the first increment
        current = None
    merged = versions.upsert(current, inc, keys, version)
    staging = job_folder(spark, "upsert_staging")
    # A range is written by a few tasks, not by all.
    merged.repartition("_range", F.pmod(F.xxhash64(*keys), F.lit(4))).write.partitionBy("_range").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_range")
        .parquet(path)
    )
    discard(spark, staging)
    return touched


def read_keyed(spark: SparkSession, path: str, columns: Sequence[str], ranges: Sequence[int] | None = None) -> DataFrame:
    """The rows of a folder kept by :func:`upsert_keyed`, of some ``ranges`` only or of all."""
    rows = spark.read.parquet(path)
    if ranges is not None:
        rows = rows.filter(F.col("_range").isin(list(ranges)))
    return rows.select(*columns)


def upsert_web_lines(spark: SparkSession, increment: DataFrame, path: str) -> None:
    """Merge web order lines into the current-lines folder: newest ``received_at`` per line wins."""
    upsert_keyed(spark, increment.select(*schemas.WEB_COLUMNS), path, WEB_KEYS, "received_at", "order_id")


def merge_web_history(spark: SparkSession, web: DataFrame, path: str, daily: int = 7) -> None:
    """Fill the current-lines folder from all lines received so far.

    The last ``daily`` days with lines are merged one by one in their order, as the
    nightly increments are. All days before are a first load: the newest version
    wins in any order, so they are merged at once.
    """
    day = F.to_date("received_at")
    last = web.select(day.alias("day")).where("day IS NOT NULL").distinct().orderBy(F.desc("day")).limit(daily).collect()
    days = sorted(r["day"] for r in last)
    upsert_web_lines(spark, web.where(day < days[0]) if days else web, path)
    for each in days:
        upsert_web_lines(spark, web.where(day == each), path)


def web_lines_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current web order lines after merging every daily increment of ``web_lines``."""
    path = job_folder(spark, "web_lines_merge") + "/current_web_lines"
    merge_web_history(spark, read_table(spark, data_dir, "web_lines"), path)
    return read_keyed(spark, path, schemas.WEB_COLUMNS)


WEB_LINES_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY received_at DESC) AS rn FROM web_lines)
WHERE rn = 1
"""


# Nightly run ---------------------------------------------------------------------


def nightly_refresh(
    spark: SparkSession,
    web_export: str,
    store_exports: Sequence[str],
    database: str,
    export_path: str,
    n_files: int = 8,
) -> DataFrame:
    """The nightly load: web sales, then store sales merged, cleaned and exported.

    Targets, in order: ``web_sales`` (web export), ``store_sales`` (merged
    store files, then replaced by its cleaned copy) and the Snappy Parquet
    export of the cleaned rows. Every write overwrites, so a run stopped at
    any point and started again ends in the same state. Returns one row per
    target with its row count, also saved as ``refresh_report``.
    """
    web = ingest_web_export(spark, web_export, f"{database}.web_sales")
    n_web = web.count()
    store, _ = ingest_store_files(spark, store_exports, f"{database}.store_sales")
    n_raw = store.count()
    cleaned, _ = clean_store_table(spark, f"{database}.store_sales")
    n_clean = cleaned.count()
    files.export_parquet(cleaned, export_path, n_files)
    n_export = spark.read.parquet(export_path).count()
    report = spark.createDataFrame(
        [("web_raw", n_web), ("store_raw", n_raw), ("store_clean", n_clean), ("store_export", n_export)],
        "target string, n_rows bigint",
    )
    save_table(report, f"{database}.refresh_report")
    return spark.table(f"{database}.refresh_report")
