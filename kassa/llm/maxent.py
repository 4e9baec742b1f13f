"""A maximum-entropy language model, and word counts to hold against it.

The probability of a word is that of its class, given the words before it, times
that of the word in its class. Classes are learned from which frequent word the
members tend to follow. In a class, words have their share of the counts, which
is the maximum-likelihood solution for a feature per word.

The class softmax has weights for the last word and for the one before it, as far
as they are frequent. Every task trains these on its texts by stochastic gradient
steps; the tasks' weights are averaged, by how often each saw a feature. Every
other last word and every two last words have weights of their own too, however
many there are. These lie in parts, each with all tokens that follow its words,
and need no steps: a context decides alone over its tokens, so the best weights
are those that give each class its share of them, smoothed by the softmax.

Words beyond the vocabulary are one class. Their counts, far too many to send
around, are joined where they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.arrays import Hasher, mixed, text_slices
from kassa.llm.sums import sum_arrays
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_folder

#: Words whose counts every task holds, and those of them that have a class of their own kind.
FREQUENT, VOCABULARY = 1 << 17, 1 << 14
CLASSES, ANCHORS = 32, 64
#: None, and the last word and the one before it: in the vocabulary, not in it, or no word.
FEATURES = 1 + 2 * (VOCABULARY + 2)
END, START = np.uint64(0x0E0D), np.uint64(0x0E0A)
#: Tokens in a part of the contexts or a block of texts, and how many tokens the softmax counts for in each context.
PART, SMOOTHING = 1 << 22, 8
STEP = 4096


def _tokens(hasher: Hasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text starts."""
    _, _, words, first = hasher.words(data, offsets)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


@dataclass
class Model:
    """Counts of frequent words in ascending order of their hashes, and the trained weights."""

    words: np.ndarray
    counts: np.ndarray
    #: Place by frequency: below VOCABULARY the word is in the vocabulary.
    ranks: np.ndarray
    total: int
    distinct: int
    #: By rank: class and natural logarithm of the share in it. The last entry is for all other words.
    classes: np.ndarray | None = None
    shares: np.ndarray | None = None
    weights: np.ndarray | None = None

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (-1: not held here) and rank in the vocabulary."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        found = self.words[at] == tokens
        return np.where(found, self.counts[at], -1), np.where(found, np.minimum(self.ranks[at], VOCABULARY), VOCABULARY)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True)
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            words, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(words)
            words, n = words[order], n[order]
            cuts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            return pa.RecordBatch.from_arrays([pa.array(words[cuts].view(np.int64)), pa.array(np.add.reduceat(n, cuts))], names=["word", "n"])

        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                held.append(np.unique(_tokens(hasher, data, offsets)[0], return_counts=True))
                size += len(held[-1][0])
                if size > 4_000_000:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _word_classes(texts: DataFrame, model: Model) -> np.ndarray:
    """A class for each word of the vocabulary, by k-means on the frequent words that it follows."""
    size = VOCABULARY * ANCHORS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = Hasher(lower=True), np.zeros(size)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                tokens, first = _tokens(hasher, data, offsets)
                _, ranks = model.look_up(tokens)
                places = np.arange(len(tokens))
                last = np.maximum.accumulate(np.where(ranks < ANCHORS, places, 0))
                last = np.concatenate([[0], last[:-1]])
                good = (ranks < VOCABULARY) & (ranks[last] < ANCHORS) & (last >= np.repeat(first[:-1], np.diff(first))) & (last < places)
                seen += np.bincount(ranks[good] * ANCHORS + ranks[last[good]], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()])], names=["part"])

    seen = sum_arrays(texts, run, size).reshape(VOCABULARY, ANCHORS)
    profile = np.sqrt((seen + 0.5 * seen.sum(axis=0) / max(seen.sum(), 1)) / (seen.sum(axis=1, keepdims=True) + 0.5))
    # Frequent words are the first centres, so that runs agree.
    centres = profile[: CLASSES - 1].copy()
    for _ in range(12):
        nearest = np.argmax(profile @ centres.T / np.maximum(np.linalg.norm(centres, axis=1), 1e-9), axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = profile[nearest == k].mean(axis=0)
    return np.append(nearest, CLASSES - 1)


def _before(values: np.ndarray, first: np.ndarray, back: int, none: int | np.uint64) -> np.ndarray:
    """For each token the value of the one so many places before it in its text."""
    place = np.arange(len(values)) - np.repeat(first[:-1], np.diff(first))
    return np.where(place >= back, np.roll(values, back), none)


def _features(ranks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Three features per token, each with a slot of its own: none, last word, the word before the last."""
    one, two = (_before(ranks, first, back, VOCABULARY + 1) for back in (1, 2))
    return np.stack([np.zeros(len(ranks), np.int64), 1 + one, VOCABULARY + 3 + two], axis=1).astype(np.int32)


def _class_logs(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logarithms of the class probabilities."""
    scores = weights[features[:, 0]]
    for k in range(1, features.shape[1]):
        scores = scores + weights[features[:, k]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _train(texts: DataFrame, model: Model, rate: float) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True)
        weights, seen = np.zeros((FEATURES, CLASSES), np.float32), np.zeros(FEATURES)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                tokens, first = _tokens(hasher, data, offsets)
                _, ranks = model.look_up(tokens)
                wanted, features = model.classes[ranks], _features(ranks, first)
                for at in range(0, len(tokens), STEP):
                    here = features[at : at + STEP]
                    slope = np.exp(_class_logs(weights, here))
                    slope[np.arange(len(here)), wanted[at : at + STEP]] -= 1
                    flat = here.ravel()
                    order = np.argsort(flat, kind="stable")
                    held, cuts, n = np.unique(flat[order], return_index=True, return_counts=True)
                    seen[held] += n
                    pace = rate / np.sqrt(n * seen[held])
                    weights[held] -= pace[:, None].astype(np.float32) * np.add.reduceat(slope[order // here.shape[1]], cuts, axis=0)
        out = np.concatenate([weights * seen[:, None], seen[:, None]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()])], names=["part"])

    total = sum_arrays(texts, run, FEATURES * (CLASSES + 1)).reshape(FEATURES, CLASSES + 1)
    return (total[:, :-1] / np.maximum(total[:, -1:], 1)).astype(np.float32)


def fit(texts: DataFrame, folder: str, rate: float = 0.5) -> tuple[Model, DataFrame]:
    """Learn from column ``text``; returns the model and the counts of all words, written to ``folder``."""
    spark = texts.sparkSession
    texts = texts.select("text")
    word_counts(texts).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    if not len(words):
        words, n = np.array([END]), np.array([0])
    by_count = np.lexsort((words.view(np.int64), -n))
    words, n = words[by_count], n[by_count]
    order = np.argsort(words)
    model = Model(words[order], n[order], order, total, distinct)
    model.classes = _word_classes(texts, model)
    held = min(len(n), VOCABULARY)
    in_class = np.bincount(model.classes[:held], weights=n[:held], minlength=CLASSES)
    model.shares = np.zeros(VOCABULARY + 1)
    model.shares[:held] = np.log(np.maximum(n[:held], 1) / np.maximum(in_class[model.classes[:held]], 1))
    # Other words: one more than their count each, and one for all words never seen.
    model.shares[-1] = -np.log(max(total - n[:held].sum() + distinct - held, 0) + 1)
    model.weights = _train(texts, model, rate)
    return model, counts


def _shares(contexts: np.ndarray, classes: np.ndarray, learned: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Each token's class's share of the learned tokens in its context, smoothed by what was expected."""
    codes = contexts * np.uint64(CLASSES) + classes
    order = np.argsort(codes)
    codes, seen = codes[order], np.concatenate([[0], np.cumsum(learned[order])])

    def count(keys: np.ndarray) -> np.ndarray:
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        return np.repeat(np.diff(seen[cuts]), np.diff(cuts))

    out = np.empty(len(codes))
    out[order] = (count(codes) + SMOOTHING * expected[order]) / (count(codes // np.uint64(CLASSES)) + SMOOTHING)
    return out


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for the numbers between each two cuts."""
    bounds = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, bounds, pa.py_buffer(values.tobytes())])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _class_scores(rows: DataFrame, shared, parts: int) -> DataFrame:
    """``version, class_logs``: the sum of the classes' log10 probabilities in texts of each version.

    The tokens of a block of texts are sent to the parts of their contexts in packed
    form, a few bytes each, and one sum per text comes back from each part. The
    contexts of a rare last word are in one part, so that the word itself has weights
    there; a frequent one has them in the softmax, and its contexts spread.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, model = Hasher(lower=True), Model(**shared.value)
        block, known, held, size = TaskContext.get().partitionId() << 32, [], [], 0

        def sent() -> pa.RecordBatch:
            part, text, *others = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(part, kind="stable")
            part, text = part[order], text[order]
            cuts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
            # Steps from text to text, which compress well.
            steps = np.diff(text, prepend=0)
            steps[cuts[:-1]] = text[cuts[:-1]]
            n = len(cuts) - 1
            # The versions go along with the first part only.
            versions = pa.array([np.concatenate(known).tobytes()] + [b""] * (n - 1), pa.binary())
            columns = [pa.array(np.full(n, block)), versions, pa.array(part[cuts[:-1]]), _packed(steps.astype(np.uint32), cuts)]
            return pa.RecordBatch.from_arrays([*columns, *(_packed(x[order], cuts) for x in others)], names=["block", "versions", "part", "steps", "high", "low", "classes", "logs"])

        for batch in batches:
            versions, held_out = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for row, data, offsets in text_slices(batch.column(2)):
                tokens, first = _tokens(hasher, data, offsets)
                _, ranks = model.look_up(tokens)
                features, wanted = _features(ranks, first), model.classes[ranks]
                logs = np.concatenate([
                    _class_logs(model.weights, features[i : i + STEP])[np.arange(len(wanted[i : i + STEP])), wanted[i : i + STEP]]
                    for i in range(0, len(tokens), STEP)
                ])
                one, two = mixed(_before(tokens, first, 1, START)), _before(tokens, first, 2, START)
                rare, pair = features[:, 1] == 1 + VOCABULARY, mixed(one + two)
                lead = np.where(rare, one, pair)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                held.append((
                    2 * (lead % np.uint64(parts)).astype(np.int32) + rare,
                    text + sum(map(len, known)),
                    (lead >> np.uint64(32)).astype(np.uint32),
                    (pair >> np.uint64(16)).astype(np.uint16),
                    # The highest bit tells texts to learn from.
                    (wanted + 128 * ~held_out[row + text].astype(bool)).astype(np.uint8),
                    logs.astype(np.float16),
                ))
                known.append(versions[row : row + len(first) - 1])
                size += len(tokens)
                if size >= PART:
                    yield sent()
                    block, known, held, size = block + 1, [], [], 0
        if held:
            yield sent()

    def weigh(key: tuple, table: pa.Table) -> pa.Table:
        high, low = _unpacked(table["high"], np.uint32).astype(np.uint64), _unpacked(table["low"], np.uint16)
        classes, share = _unpacked(table["classes"], np.uint8), np.exp(_unpacked(table["logs"], np.float16).astype(np.float64))
        learned, classes = classes >= 128, classes & 127
        if key[0].as_py() % 2:
            share = _shares(high, classes, learned, share)
        logs = np.log10(_shares(high << np.uint64(16) | low, classes, learned, share))
        texts, sums, at = [], [], 0
        for steps in table["steps"].to_pylist():
            steps = np.frombuffer(steps, np.uint32)
            starts = np.flatnonzero(np.append(True, steps[1:] > 0))
            texts.append(np.cumsum(steps)[starts].astype(np.uint32).tobytes())
            sums.append(np.add.reduceat(logs[at : at + len(steps)], starts).astype(np.float32).tobytes())
            at += len(steps)
        return pa.table({"block": table["block"], "versions": table["versions"], "texts": pa.array(texts, pa.binary()), "logs": pa.array(sums, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        versions = _unpacked(table["versions"], np.int64)
        logs = np.bincount(_unpacked(table["texts"], np.uint32), weights=_unpacked(table["logs"], np.float32), minlength=len(versions))
        return pa.table({"version": versions, "logs": logs})

    sent = rows.select("version", "held_out", "text").mapInArrow(
        run, "block bigint, versions binary, part int, steps binary, high binary, low binary, classes binary, logs binary"
    )
    sums = sent.groupBy("part").applyInArrow(weigh, "block bigint, versions binary, texts binary, logs binary")
    return sums.groupBy("block").applyInArrow(add, "version bigint, logs double").groupBy("version").agg(F.avg("logs").alias("class_logs"))


def score(rows: DataFrame, model: Model, counts: DataFrame, folder: str) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, base_score, score`` (log10) for ``rows`` of ``doc_id, held_out, text``."""
    spark = rows.sparkSession
    # Plain arrays: workers need not have this package.
    shared = spark.sparkContext.broadcast(vars(model))
    rows = rows.select("doc_id", "held_out", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"), "text")
    added = "n_tokens bigint, held_known bigint, held_logs double, word_logs double, others array<bigint>"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text") + ", " + added

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, model = Hasher(lower=True), Model(**shared.value)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(3)):
                tokens, first = _tokens(hasher, data, offsets)
                counts, ranks = model.look_up(tokens)
                held = np.log10(np.maximum(counts, 0) + 1)
                # Rare words that are held here count in the model as those that are joined later.
                word_logs = model.shares[ranks] / np.log(10) + np.where(ranks == VOCABULARY, held, 0)
                starts, away = first[:-1], counts < 0
                ends = np.concatenate([[0], np.cumsum(away)])[first].astype(np.int32)
                found = [
                    pa.array(np.diff(first)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                    pa.array(np.add.reduceat(held, starts)), pa.array(np.add.reduceat(word_logs, starts)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[away].view(np.int64))),
                ]
                kept = [c.slice(row, len(starts)) for c in batch.columns[:3]]
                yield pa.RecordBatch.from_arrays([*kept, *found], names=[*batch.schema.names[:3], *(a.split(" ")[0] for a in added.split(", "))])

    rows.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    others = scores.select("_row", F.explode("others").alias("word")).join(counts, "word")
    others = others.groupBy("_row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    logs, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("more", F.lit(0))
    classes = _class_scores(rows, shared, model.total // PART + 1)
    return scores.join(others, "_row", "left").join(classes, "version").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("held_known") + more).alias("n_known"),
        (F.col("held_logs") + logs - F.col("n_tokens") * F.lit(float(np.log10(model.total + model.distinct + 1)))).alias("base_score"),
        (F.col("word_logs") + logs + F.col("class_logs")).alias("score"),
    )


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on six sevenths of ``docs(doc_id, text)`` and score all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Words are parted by white space, A-Z count as a-z, and each text has one end
    token, so an empty or NULL text has one token. ``base_score`` is add-one
    unigram, both scores are log10. A NULL ``doc_id`` is held in training. Without
    any training text all words are equally unknown, and scores are finite still.
    Repeated rows are scored each; other columns are left out.
    """
    folder = job_folder(docs.sparkSession, "language_model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    model, counts = fit(rows.where(~F.col("held_out")), folder)
    return score(rows, model, counts, folder).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model and unigram scores of every document."""
    return score_texts(read_table(spark, sf_dir, "documents"))
