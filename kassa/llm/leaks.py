"""Benchmark passages in documents, found by latent semantic retrieval.

Texts are cut into passages and weighted by TF-IDF over hashed words. A
randomised SVD gives a small latent space, in which every passage of every
document is compared with all benchmark items. What comes close is read again:
the longest common subsequence of words must cover most of the item, and an
item's answer, if it has one, must stand there too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.arrays import Hasher, text_slices
from kassa.llm.sums import sum_arrays
from kassa.sources.tables import read_table

FEATURES = 1 << 13
RANK = 96
#: Words in a block; passages are three successive blocks.
BLOCK, SPAN = 12, 3
#: Benchmark items that are held in memory at once; a larger benchmark is searched in several passes.
ITEMS_AT_ONCE = 5_000
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(51)).astype(np.int64)


def _passages(table: np.ndarray, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latent vectors of all passages, with their row and first word."""
    counts = np.diff(first)
    blocks = np.maximum(-(-counts // BLOCK), 0)
    rows = np.repeat(np.arange(len(counts)), blocks)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts, ends = first[:-1][rows] + BLOCK * within, first[1:][rows]
    sums = np.zeros((len(rows) + SPAN, table.shape[1]), np.float32)
    # Places behind the end of a text count as a word without weight.
    table, features = np.vstack([table, np.zeros((1, table.shape[1]), table.dtype)]), np.append(features, len(table))
    for at in range(0, len(starts), 1024):
        here, last = starts[at : at + 1024], ends[at : at + 1024]
        for k in range(BLOCK):
            sums[at : at + len(here)] += np.take(table, features[np.where(here + k < last, here + k, -1)], axis=0)
    total = sums[: len(rows)].copy()
    for k in range(1, SPAN):
        total += np.where((within + k < blocks[rows])[:, None], sums[k : len(rows) + k], 0)
    # The last blocks of a longer text are already part of the passage before them.
    full = (within == 0) | (within + SPAN <= blocks[rows])
    return total[full], rows[full], starts[full]


def word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word over all ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = Hasher(lower=True, blank=SEPARATORS), np.zeros(FEATURES + 1)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                _, _, words, first = hasher.words(data, offsets)
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                held = np.zeros((len(offsets) - 1, FEATURES), bool)
                held[rows, _features(words)] = True
                seen[:-1] += held.sum(axis=0)
                seen[-1] += len(held)
        yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()])], names=["part"])

    seen = sum_arrays(texts, run, FEATURES + 1)
    return np.log((seen[-1] + 1) / (seen[:-1] + 1)) + 0.01


def latent_space(texts: DataFrame, weights: np.ndarray, seed: int = 7) -> np.ndarray:
    """Randomised SVD of the TF-IDF passages: maps a hashed word to its weighted, scaled latent vector."""
    scaled = weights.astype(np.float32)[:, None]

    def project(basis: np.ndarray, back: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, total = Hasher(lower=True, blank=SEPARATORS), np.zeros((FEATURES if back else RANK, RANK))
            for batch in batches:
                for _, data, offsets in text_slices(batch.column(0)):
                    _, _, words, first = hasher.words(data, offsets)
                    if not len(words):
                        continue
                    features = _features(words)
                    vectors, _, starts = _passages(scaled * basis, features, first)
                    if back:
                        owner = np.searchsorted(starts, np.arange(len(words)), side="right") - 1
                        order = np.argsort(features, kind="stable")
                        held, cuts = np.unique(features[order], return_index=True)
                        total[held] += np.add.reduceat(np.take(vectors.T.copy(), owner[order], axis=1), cuts, axis=1).T
                    else:
                        total += vectors.T @ vectors
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

        return run

    basis = np.random.default_rng(seed).standard_normal((FEATURES, RANK)).astype(np.float32)
    image = sum_arrays(texts, project(basis, True), FEATURES * RANK).reshape(FEATURES, RANK)
    basis = np.linalg.qr(image * weights[:, None])[0].astype(np.float32)
    values, turn = np.linalg.eigh(sum_arrays(texts, project(basis, False), RANK * RANK).reshape(RANK, RANK))
    # Scaled by the singular values, so that what most texts share does not make them all alike.
    return scaled * (basis @ (turn / np.sqrt(np.maximum(values, max(values[-1] * 1e-6, 1e-12))))).astype(np.float32)


def common_words(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, by one bit per word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = free = (1 << len(item)) - 1
    for word in words:
        if hit := free & places.get(word, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.45, min_common: float = 0.7, text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, version, item_id, cosine, common``, the best match for each pair.

    ``benchmark(item_id, text[, answer])``; ``common`` is the share of the item's
    words found in order. Case and ASCII punctuation do not matter. Items or texts
    without words match nothing; of repeated rows each pair is listed once.
    ``version`` is the text's hash, which tells rows with one ``doc_id`` apart.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.xxhash64(text).alias("version"), F.col(text).alias("text")).where("text is not null")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"), answer.cast("string").alias("answer")).distinct()
    weights = word_weights(rows.select("text"))
    table = latent_space(rows.select("text"), weights)
    shared_table = spark.sparkContext.broadcast(table)
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        matches = _search(rows, part, shared_table, min_cosine, min_common, items.schema["item_id"].dataType.simpleString())
        found = matches if found is None else found.union(matches)
    return found.groupBy("doc_id", "version", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    leaks = find_leaks(docs, benchmark, text=text).select(F.col("doc_id").alias("_id"), F.col("version").alias("_v")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_v"))
    return docs.join(leaks, same, "left_anti")


def _search(rows: DataFrame, items: pa.Table, shared_table, min_cosine: float, min_common: float, id_type: str) -> DataFrame:
    hasher = Hasher(lower=True, blank=SEPARATORS)

    def word_lists(column: pa.ChunkedArray) -> list[list[int]]:
        out = []
        for _, data, offsets in text_slices(column):
            _, _, words, first = hasher.words(data, offsets)
            out += [words[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        return out

    ids = items.column("item_id").to_pylist()
    item_words, answers = word_lists(items.column("text")), word_lists(items.column("answer"))
    # Long items are looked for by each of their parts.
    size = BLOCK * (SPAN + 1)
    parts = [(i, words[at : at + size]) for i, words in enumerate(item_words) for at in range(0, max(len(words) - size // 2, 1), size) if words]
    owners = np.array([i for i, _ in parts], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hasher = shared_table.value, Hasher(lower=True, blank=SEPARATORS)
        if not parts:
            return
        wanted = np.stack([table[_features(np.array(words, np.uint64))].sum(axis=0) for _, words in parts])
        wanted = (wanted / np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-12)).T.copy()
        # Each item's different words, by their place among all, and how often it has them.
        known, kinds = np.unique(np.array([w for words in item_words for w in words], np.uint64), return_inverse=True)
        cuts = np.cumsum([len(words) for words in item_words])[:-1]
        held = [np.unique(part, return_counts=True) for part in np.split(kinds, cuts)]
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2)):
                _, _, words, first = hasher.words(data, offsets)
                if not len(words):
                    continue
                vectors, of, starts = _passages(table, _features(words), first)
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
                kinds = np.minimum(np.searchsorted(known, words), len(known) - 1)
                kinds = np.where(known[kinds] == words, kinds, len(known))
                # Where each word stands, in order of the words.
                stands = np.sort(kinds * (len(words) + 1) + np.arange(len(words)))
                near = [vectors[at : at + 8192] @ wanted >= min_cosine for at in range(0, len(vectors), 8192)]
                near = np.concatenate(near).T.copy()
                best, so_far = {}, np.zeros(len(words) + 1, np.int32)
                for part in np.flatnonzero(near.any(axis=1)):
                    i, where = int(owners[part]), np.flatnonzero(near[part])
                    reach = len(item_words[i])
                    low = np.maximum(first[of[where]], starts[where] - reach)
                    high = np.minimum(first[of[where] + 1], starts[where] + BLOCK * SPAN + reach)
                    # No common sequence is longer than the number of words that both have, first with, then without surplus repeats.
                    own, most = held[i]
                    has = np.zeros(len(known) + 1, np.int32)
                    has[own] = 1
                    np.cumsum(np.take(has, kinds), dtype=np.int32, out=so_far[1:])
                    enough = (so_far[high] - so_far[low]) / reach >= min_common
                    where, low, high = where[enough], low[enough], high[enough]
                    bounds = own[:, None] * (len(words) + 1)
                    shared = np.searchsorted(stands, bounds + high) - np.searchsorted(stands, bounds + low)
                    enough = np.minimum(shared, most[:, None]).sum(axis=0) / reach >= min_common
                    for passage, start, end in zip(where[enough], low[enough], high[enough]):
                        here = words[start:end].tolist()
                        common = common_words(item_words[i], here) / reach
                        if common >= min_common and common_words(answers[i], here) == len(answers[i]):
                            pair = (row + int(of[passage]), i)
                            cosine = float(vectors[passage] @ wanted[:, part])
                            best[pair] = max(best.get(pair, (0.0, 0.0)), (cosine, common))
                if best:
                    at = pa.array([r for r, _ in best])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(at), batch.column(1).take(at), pa.array([ids[i] for _, i in best], items.schema.field("item_id").type),
                         pa.array([c for c, _ in best.values()]), pa.array([c for _, c in best.values()])],
                        names=["doc_id", "version", "item_id", "cosine", "common"],
                    )

    return rows.mapInArrow(run, f"doc_id bigint, version bigint, item_id {id_type}, cosine double, common double")


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).drop("version")
