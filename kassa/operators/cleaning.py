"""Preparing store sales: prefix filters, audits, validation and profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.codes import OUT_OF_SCOPE_PREFIXES, has_prefix, in_scope
from kassa.functions.dates import parse_day_first


def keep_prefixes(
    df: DataFrame, column: str = "product_id", prefixes: Sequence[str] = OUT_OF_SCOPE_PREFIXES
) -> DataFrame:
    """Rows whose code starts with one of ``prefixes`` (case-sensitive); NULL codes drop."""
    return df.filter(has_prefix(column, prefixes))


def exclude_prefixes(
    df: DataFrame, column: str = "product_id", prefixes: Sequence[str] = OUT_OF_SCOPE_PREFIXES
) -> DataFrame:
    """Clean sales: rows with a code that starts with none of ``prefixes``.

    Rows without a code go as well. Repeated rows stay.
    """
    return df.filter(in_scope(column, prefixes))


def prefix_audit(
    df: DataFrame, column: str = "product_id", prefixes: Sequence[str] = OUT_OF_SCOPE_PREFIXES
) -> DataFrame:
    """Row counts per excluded prefix, for missing codes (``NULL``) and for kept rows.

    One scan with one global aggregate: every bucket is a conditional count,
    so each task sends one partial row and no shuffle by key happens. Every
    bucket appears, with 0 when empty. The first matching prefix wins when
    prefixes overlap.
    """
    c = F.col(column)
    conds: list[tuple[str, F.Column]] = []
    taken = F.lit(False)
    for p in prefixes:
        conds.append((p, c.startswith(p) & ~taken))
        taken = taken | c.startswith(p)
    conds.append(("NULL", c.isNull()))
    conds.append(("kept", in_scope(c, prefixes)))
    counts = df.agg(*[F.count_if(cond).alias(f"b{i}") for i, (_, cond) in enumerate(conds)])
    buckets = F.array(
        *[F.struct(F.lit(name).alias("bucket"), F.col(f"b{i}").alias("n_rows")) for i, (name, _) in enumerate(conds)]
    )
    return counts.select(F.inline(buckets)).select("bucket", F.col("n_rows").cast("bigint"))


def leftover_check(
    clean: DataFrame, column: str = "product_id", prefixes: Sequence[str] = OUT_OF_SCOPE_PREFIXES
) -> DataFrame:
    """One row: cleaned rows and how many of them should have been removed."""
    c = F.col(column)
    return clean.agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.count_if(c.isNull() | has_prefix(c, prefixes)).alias("n_leftover"),
    )


class LeftoverRowsError(RuntimeError):
    """A cleaned table still holds rows the clean should have removed."""


def assert_clean(
    clean: DataFrame, column: str = "product_id", prefixes: Sequence[str] = OUT_OF_SCOPE_PREFIXES
) -> DataFrame:
    """Run :func:`leftover_check` and fail when any excluded row is left."""
    result = leftover_check(clean, column, prefixes)
    row = result.first()
    if row["n_leftover"] != 0:
        raise LeftoverRowsError(f"{row['n_leftover']} excluded rows left among {row['n_clean']} cleaned rows")
    return result


def split_by_date(df: DataFrame, column: str = "delivery_date") -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows with and without a real ``dd.MM.yyyy`` date."""
    d = parse_day_first(column)
    return df.filter(d.isNotNull()), df.filter(d.isNull())


def union_shards(shards: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """Append shards, keeping repeats; by column name unless ``by_name`` is False."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), shards)
    return reduce(lambda a, b: a.union(b), shards)


def profile(
    df: DataFrame, source: str | None = "source_file", schema: T.StructType | None = None
) -> DataFrame:
    """One row per source and data column: declared type and the source's row count.

    Rows are counted in one aggregate by source; the column list is generated
    per counted row, so no join is needed. With ``source=None`` the whole frame
    is one source named ``all``.
    """
    schema = schema or df.schema
    fields = [f for f in schema.fields if f.name != source]
    if source is None:
        counts = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit("all"))
    else:
        counts = df.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n_rows"))
    cols = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().lower()).alias("data_type"))
            for f in fields
        ]
    )
    return counts.select("source", F.inline(cols), F.col("n_rows").cast("bigint"))


def profile_frames(frames: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`profile` of separately read inputs, one source per name."""
    parts = [profile(df.withColumn("_source", F.lit(name)), "_source", None) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def repeat_audit(df: DataFrame, source: str = "source_file") -> DataFrame:
    """Repeated lines per export file.

    ``n_rows`` counts a file's rows, ``n_distinct`` its distinct rows (NULLs
    equal), and ``n_shared`` its distinct rows whose other columns also occur
    in another file. The data is hash-partitioned once on the non-source
    columns; both aggregations below reuse that partitioning, and a line
    group holds at most one entry per file.
    """
    others = [c for c in df.columns if c != source]
    per_row = (
        df.repartition(*others)
        .groupBy(*others, source)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_line = per_row.groupBy(*others).agg(
        F.collect_list(F.struct(F.col(source).alias("file"), "n")).alias("files")
    )
    exploded = per_line.select(
        F.explode("files").alias("f"), (F.size("files") > 1).alias("shared")
    )
    return exploded.groupBy(F.col("f.file").alias(source)).agg(
        F.sum("f.n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if("shared").alias("n_shared"),
    )


def receipt_reuse(df: DataFrame, receipt: str = "receipt_id", store: str = "store_id") -> DataFrame:
    """Receipt numbers seen in two or more stores, with store and line counts."""
    return (
        df.groupBy(receipt)
        .agg(
            F.count_distinct(store).alias("n_stores"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .filter(F.col("n_stores") >= 2)
    )


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows in ascending order of ``order`` (all columns by default), NULLs first.

    Sort plus limit plans as a per-partition top-k, not a full sort.
    """
    cols = list(order or df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
