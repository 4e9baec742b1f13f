"""Near-duplicate documents: word shingles, a MinHash LSH forest, exact verification.

Each tree of the forest is a sorted list of signatures. Documents are compared
with their neighbours in every tree, longest common prefix first; a prefix may
be as short as ``depth``, chosen so that pairs at the wanted similarity meet
in some tree with the target recall. Neighbours form groups, and within a group
all texts are compared by their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.arrays import Hasher, mixed, shingles, text_slices
from kassa.operators.graph import connected_components
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_folder

SHINGLE = 5
TREES = 32
#: Values in a signature's label; the first ``depth`` of them decide who may meet.
LABEL = 12
#: Texts of a group in one block, and shingles that are compared at once.
BLOCK, COLUMNS = 256, 4096
#: Bits of the table that tells which texts may be candidates (4 MB).
BITS = 1 << 25


def prefix_depth(similarity: float, recall: float, trees: int = TREES) -> int:
    """Longest prefix with which pairs of this similarity share one in some tree with at least this probability."""
    depth = LABEL
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _signatures(texts: DataFrame) -> DataFrame:
    """``key, text`` to ``key, tree, label``; texts without words have none."""
    n = TREES * LABEL
    seeds = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True)
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(1)):
                _, _, words, first = hasher.words(data, offsets)
                values, rows = shingles(words, first, SHINGLE)
                has, starts = np.unique(rows, return_index=True)
                if not len(has):
                    continue
                values = (values >> np.uint64(32)).astype(np.uint32)
                least = np.empty((len(has), n), np.uint32)
                for k in range(n):
                    least[:, k] = np.minimum.reduceat(values * np.uint32(seeds[k] & 0xFFFFFFFF) ^ np.uint32(seeds[k] >> 32), starts)
                # One byte of each minimum is enough to order a tree.
                labels = (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).reshape(-1, LABEL)
                bounds = np.arange(0, labels.size + 1, LABEL, dtype=np.int32)
                flat = pa.BinaryArray.from_buffers(pa.binary(), len(labels), [None, pa.py_buffer(bounds), pa.py_buffer(labels.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys[row + has], TREES)), pa.array(np.tile(np.arange(TREES, dtype=np.int32), len(has))), flat],
                    names=["key", "tree", "label"],
                )

    return texts.mapInArrow(run, "key bigint, tree int, label binary")


def _neighbours(signatures: DataFrame, depth: int) -> DataFrame:
    """Pairs ``a, b`` of neighbours in a tree, and how long a prefix they share.

    The range partitions include the whole label and the key, so a large group
    of alike documents is cut over several tasks. What a cut parts in one tree
    meets in others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if not len(batch):
                continue
            held = batch.slice(max(0, len(batch) - 2))
            keys, trees = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            labels = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, LABEL)
            for step in (1, 2):
                same = (labels[step:] == labels[:-step]).cumprod(axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int32)
                hit = (same >= depth) & (trees[step:] == trees[:-step]) & (keys[step:] != keys[:-step])
                a, b = keys[:-step][hit], keys[step:][hit]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(same[hit])], names=["a", "b", "shared"])

    ordered = signatures.repartitionByRange("tree", "label", "key").sortWithinPartitions("tree", "label", "key")
    return ordered.mapInArrow(run, "a bigint, b bigint, shared int").groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``version`` is not in ``wanted``; all that are in it stay.

    Most texts have no neighbour. A table of fixed size goes to every task, with a
    bit set for each wanted hash, so that the other texts are not shuffled.
    """
    place = F.pmod("version", F.lit(BITS))
    bits = wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"))
    return found.where(F.getbit(byte, at % 8) == 1).drop("_bucket", "_bits")


def _links(groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``version, n, other``: the number of texts of its group that each one is like, and one of these.

    A large group is cut into blocks, and each pair of blocks is compared by itself,
    so a text has a row for each of them that holds a text like it. ``other`` is the
    smallest version in the connected part that the text belongs to there.
    """

    # One for all groups of a task, since its tables of powers take longer than a small group.
    hasher = Hasher(lower=True)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        versions, block = table.column("version").to_numpy(), table.column("block").to_numpy()
        values, rows = [], []
        for row, data, offsets in text_slices(table.column("text")):
            _, _, words, first = hasher.words(data, offsets)
            held, of = shingles(words, first, SHINGLE)
            values.append(held)
            rows.append(of + row)
        values, rows = np.concatenate(values), np.concatenate(rows)
        # Each text's different shingles, in order of the shingles.
        order = np.lexsort((rows, values))
        values, rows = values[order], rows[order]
        new = np.append(True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1]))
        values, rows = values[new], rows[new]
        n = len(versions)
        sizes = np.bincount(rows, minlength=n)
        _, kinds, often = np.unique(values, return_inverse=True, return_counts=True)
        shared = often > 1
        rows, kinds = rows[shared[kinds]], (np.cumsum(shared) - 1)[kinds[shared[kinds]]]
        both = np.zeros((n, n))
        cuts = np.searchsorted(kinds, np.arange(0, shared.sum() + COLUMNS, COLUMNS))
        for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
            has = np.zeros((n, COLUMNS), np.float32)
            has[rows[low:high], kinds[low:high] - k * COLUMNS] = 1
            both += has @ has.T
        alike = both >= similarity * (sizes[:, None] + sizes - both)
        np.fill_diagonal(alike, False)
        if key[1].as_py() != key[2].as_py():
            alike &= block[:, None] != block
        least = versions.copy()
        while True:
            lower = np.minimum(least, np.where(alike, least, np.iinfo(np.int64).max).min(axis=1))
            if (lower == least).all():
                break
            least = lower
        count = alike.sum(axis=1)
        return pa.table({"version": versions[count > 0], "n": count[count > 0], "other": least[count > 0]})

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.select(F.col("node").alias("version"), "component", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("with"))
    dealt = dealt.join(texts, "version").select("component", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "version", "block", "text")
    return dealt.groupBy("component", "one", "two").applyInArrow(compare, "version bigint, n bigint, other bigint")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.995, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, version, class_id, n_links``.

    Documents are alike if their sets of five successive words (ASCII case
    ignored; a shorter text is one shingle) have at least this Jaccard
    similarity; classes are connected groups. ``class_id`` is the smallest
    ``doc_id`` of the class. Equal texts are one node: ``n_links`` counts the
    other texts that it is like, plus one if it is stored repeatedly.
    Texts without words, NULL included, are alone in their class. ``version`` is the
    text's hash, which tells rows with a repeated ``doc_id`` apart.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "near")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(body).alias("version"), body.alias("text"))
    # Of equal texts the first is looked at: a hot group of copies is one row from here on.
    nodes = rows.groupBy("version").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    _signatures(rows.select("version", "text")).distinct().write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")
    _neighbours(signatures, prefix_depth(similarity, recall)).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    wanted = pairs.select(F.col("a").alias("version")).union(pairs.select("b")).distinct()
    texts = _likely(rows.select("version", "text"), wanted).join(wanted, "version").groupBy("version").agg(F.first("text").alias("text"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    # Texts that share a prefix are connected by neighbours. All within such a group are compared, however many share it.
    _links(connected_components(pairs, "a", "b"), texts, similarity).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = connected_components(links, "version", "other")
    degree = links.groupBy("version").agg(F.sum("n").alias("links"))
    nodes = nodes.join(groups.withColumnRenamed("node", "version"), "version", "left").join(degree, "version", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "version"))
    classes = nodes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    nodes = nodes.join(classes, "component").select(
        "version", "class_id", (F.coalesce("links", F.lit(0)) + (F.col("copies") > 1).cast("int")).alias("n_links")
    )
    has_words = F.length(F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))) > 0
    found = rows.select("doc_id", "version", has_words.alias("has_words")).join(nodes, "version")
    return found.select(
        "doc_id",
        "version",
        F.when(F.col("has_words"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(F.col("has_words"), F.col("n_links")).otherwise(0).cast("bigint").alias("n_links"),
    )


def keep_first(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row for each class of near duplicates: the one whose ``doc_id`` is smallest.

    Rows whose text has no words all stay, as does one of rows with equal id and text.
    Other columns stay whatever their names, but for those that begin with ``_near_``.
    """
    blank = F.length(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))) == 0
    worded = docs.where(~blank)
    first = near_duplicates(worded, text=text).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    first = first.select(F.col("version").alias("_near_version"), F.col("class_id").alias("_near_class")).distinct()
    kept = worded.withColumn("_near_version", F.xxhash64(text)).join(first, "_near_version")
    kept = kept.where(F.col("doc_id").eqNullSafe(F.col("_near_class"))).dropDuplicates(["_near_version"])
    return kept.select(*[f"`{c}`" for c in docs.columns]).union(docs.where(blank))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("version")
