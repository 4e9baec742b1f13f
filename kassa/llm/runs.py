"""Stretches of text that repeat the same words over and over.

A run repeats its first words at least three times. Any run contains a block of
``2 ** k`` words that starts at a multiple of its length and is no longer than the
period, and the same block again one period later. So each block is looked up in
the window after it: a suffix array holds its occurrences in one range, and a
wavelet tree over that array gives the next ones. Within a window they are evenly
spaced; each is a candidate period, which is confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.arrays import Hasher, mixed, text_slices

#: Words in the shortest run, repetitions in any run, and words in the smallest block.
LEAST, TIMES, BLOCK = 24, 3, 8
RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


class WaveletTree:
    """Answers about the values in any range of an array of numbers from 0 to its length."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(len(values).bit_length(), 1))):
            high = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(high)]), int(len(values) - high.sum())))
            values = np.concatenate([values[~high], values[high]])

    def below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in ``[start, end)`` are smaller than ``limit``."""
        count = np.zeros(len(start), np.int64)
        for bit, highs, lows in self.levels:
            high, a, b = (limit >> bit & 1).astype(bool), highs[start], highs[end]
            count += np.where(high, end - b - start + a, 0)
            start, end = np.where(high, lows + a, start - a), np.where(high, lows + b, end - b)
        return count

    def nth(self, start: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value in ``[start, end)`` that ``n`` others are smaller than."""
        value = np.zeros(len(start), np.int64)
        for bit, highs, lows in self.levels:
            a, b = highs[start], highs[end]
            low = end - b - start + a
            high = n >= low
            value |= high.astype(np.int64) << bit
            n = np.where(high, n - low, n)
            start, end = np.where(high, lows + a, start - a), np.where(high, lows + b, end - b)
        return value


def sorted_suffixes(words: np.ndarray, longest: int) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, ...]]]:
    """Suffixes in the order of their first words, and where the occurrences of aligned blocks lie in it.

    The sorted length doubles until it exceeds ``longest`` or all suffixes differ.
    Blocks that occur once are left out: ``{length: (block, start, end)}``.
    """
    n, length, blocks = len(words), 1, {}
    second = np.zeros(n, np.int64)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1) + second
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, n))
        rank[order] = np.repeat(starts, sizes)
        if length >= BLOCK:
            size = np.empty(n, np.int64)
            size[order] = np.repeat(sizes, sizes)
            at = np.arange(0, n - length + 1, length)
            at = at[size[at] > 1]
            blocks[length] = at, rank[at], rank[at] + size[at]
        if 2 * length > max(longest, BLOCK) or len(starts) == n:
            return order, blocks
        second = np.zeros(n, np.int64)
        second[:-length] = rank[length:] + 1
        length *= 2


def same_words(words: np.ndarray, a: int, b: int) -> int:
    """How many words are equal from ``a`` and from the later ``b`` on."""
    done, size = 0, 32
    while True:
        later = words[b + done : b + done + size]
        other = np.flatnonzero(words[a + done : a + done + len(later)] != later)
        if len(other):
            return done + int(other[0])
        done += len(later)
        if len(later) < size:
            return done
        size *= 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of ``words`` (numbers) as ``start, length, period``, by start, then period."""
    n = len(words)
    if n < LEAST:
        return []
    order, blocks = sorted_suffixes(words, n // TIMES)
    tree, backwards, found = None, words[::-1], []
    for length, (at, start, end) in blocks.items():
        for period, a, b in found:
            if period <= length and b - a >= 3 * length and len(at):
                known = (at >= a) & (at + 3 * length <= b)
                at, start, end = at[~known], start[~known], end[~known]
        if not len(at):
            continue
        tree = tree or WaveletTree(order)
        candidates = []
        for near, far in ((1, length), (length, 2 * length))[length > BLOCK :]:
            before = tree.below(start, end, np.minimum(at + near, n))
            count = tree.below(start, end, np.minimum(at + far, n)) - before
            hit = np.flatnonzero(count)
            first, several = tree.nth(start[hit], end[hit], before[hit]), count[hit] > 1
            step = np.zeros(len(hit), np.int64)
            more = hit[several]
            step[several] = tree.nth(start[more], end[more], before[more] + 1) - first[several]
            count = count[hit]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            candidates.append((np.repeat(first - at[hit], count) + nth * np.repeat(step, count), np.repeat(at[hit], count)))
        periods, places = (np.concatenate(x) for x in zip(*candidates))
        by_period = np.lexsort((places, periods))
        periods, places = periods[by_period], places[by_period]
        earlier = iter(found[:])
        while len(periods):
            period, a, b = next(earlier, (0, 0, 0))
            if not period:
                period, place = int(periods[0]), int(places[0])
                a = place - same_words(backwards, n - place - period, n - place)
                b = place + period + same_words(words, place, place + period)
                found.append((period, a, b))
            # The same run again, or one that repeats a shorter run only.
            known = (places >= a) & (places + periods + length <= b) & ((periods == period) | (period <= length))
            periods, places = periods[~known], places[~known]
    return sorted((a, b - a, p) for p, a, b in set(found) if b - a >= max(LEAST, TIMES * p))


def may_repeat(hasher: Hasher, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows in which some block of words occurs twice, near enough for a run."""
    if len(words) < BLOCK:
        return np.zeros(0, np.int64)
    hasher.grow(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * hasher.power[: len(words)], dtype=np.uint64)])
    grams = (sums[BLOCK:] - sums[:-BLOCK]) * hasher.inverse[: len(words) - BLOCK + 1]
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(grams)]
    inside = np.flatnonzero(np.arange(len(grams)) + BLOCK <= first[rows + 1])
    keys = grams[inside] ^ mixed(rows[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    at, before = inside[order[again + 1]], inside[order[again]]
    near = (rows[at] == rows[before]) & ((at - before) * TIMES <= np.diff(first)[rows[at]])
    return np.unique(rows[at[near]])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the runs of every text and keep each run's first period only.

    Words are parted by ASCII blanks. A run is as long as its smallest period
    allows, holds that period three times or more, and has 24 words or more.
    Returns ``doc_id, n_words, runs`` (``start, length, period`` in words) and
    ``collapsed``, the words outside runs and those of each run's first period,
    joined by one blank. A NULL text is empty; repeated rows stay, other columns
    are left out. Texts are worked on whole, each in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                starts, ends, words, first = hasher.words(data, offsets)
                rows, raw = len(offsets) - 1, data.tobytes()
                runs, kept = [[]] * rows, [None] * rows
                for i in may_repeat(hasher, words, first).tolist():
                    held = slice(first[i], first[i + 1])
                    runs[i] = find_runs(np.unique(words[held], return_inverse=True)[1])
                    gone = np.zeros(first[i + 1] - first[i], bool)
                    for start, length, period in runs[i]:
                        gone[start + period : start + length] = True
                    stay = zip(starts[held][~gone].tolist(), ends[held][~gone].tolist())
                    kept[i] = b" ".join([raw[a:b] for a, b in stay])
                for i, value in enumerate(kept):
                    if value is None:
                        kept[i] = b" ".join(raw[offsets[i] : offsets[i + 1]].split())
                found = [[dict(zip(("start", "length", "period"), r)) for r in held] for held in runs]
                columns = [
                    batch.column(0).slice(row, rows), pa.array(np.diff(first)), pa.array(found, run_type),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id bigint, n_words bigint, runs {RUN_TYPE}, collapsed string")


def run_digests(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document the number of runs, the one with most repetitions, and digests of all runs and of what is kept.

    Of runs with equally many repetitions the first counts, then the one with the
    shorter period; without runs its columns are NULL.
    """
    best = F.reduce(
        "runs",
        F.lit(None).cast(RUN_TYPE[len("array<") : -1]),
        lambda top, r: F.when(top.isNull() | (r["length"] * top["period"] > top["length"] * r["period"]), r).otherwise(top),
    )
    line = F.transform("runs", lambda r: F.concat_ws(",", *[r[name].cast("string") for name in ("start", "length", "period")]))
    listed = F.concat_ws("", F.transform(line, lambda text: F.concat(text, F.lit("\n"))))
    return collapse_runs(docs, text).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
