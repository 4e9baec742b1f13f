"""Runs of repeating words against a search over all periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from kassa.llm import runs


def all_runs(words):
    """Every stretch that keeps its smallest period for three periods and 24 words."""
    found, seen = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                # A longer period of the same stretch is none of its own.
                if length >= max(24, 3 * period) and not any((start, start + length, q) in seen for q in range(1, period)):
                    found.append((start, length, period))
                if length >= max(24, 3 * period):
                    seen.add((start, start + length, period))
                start = i + 1
    return sorted(found)


def mixture(seed):
    """Made up for the test: noise, periodic stretches, and periods that repeat inside themselves."""
    r = random.Random(seed)
    words = []
    for _ in range(r.randint(1, 5)):
        kind, letters = r.random(), r.choice((1, 2, 3, 50))
        unit = [r.randrange(letters) for _ in range(r.randint(1, 40))]
        if kind < 0.3:
            unit = unit[:3] * r.randint(1, 12) + unit[3:5]
        words += unit if kind > 0.85 else (unit * 9)[: r.randint(1, 4 * len(unit) + 10)]
    return words


@pytest.mark.parametrize("part", range(4))
def test_runs_equal_brute_force(part):
    for seed in range(part * 400, part * 400 + 400):
        words = mixture(seed)
        assert runs.find_runs(np.array(words)) == all_runs(words), seed


def test_wavelet_tree():
    values = np.random.default_rng(1).permutation(37)
    tree = runs.WaveletTree(values)
    spans = np.array([(a, b) for a in range(38) for b in range(a + 1, 38)])
    for limit in (0, 5, 36, 37):
        want = [(values[a:b] < limit).sum() for a, b in spans]
        assert tree.below(spans[:, 0], spans[:, 1], np.full(len(spans), limit)).tolist() == want
    middle = (spans[:, 1] - spans[:, 0]) // 2
    assert tree.nth(spans[:, 0], spans[:, 1], middle).tolist() == [np.sort(values[a:b])[(b - a) // 2] for a, b in spans]


def test_documents(spark):
    texts = [" \n".join(f"w{x}" for x in mixture(i)) for i in range(60)]
    texts += [None, "", " \t\n", "é " * 30, "a b c " * 12, "x " * 30_000, " ".join(map(str, range(5000)))]
    # A repeated row, a missing id, and clashing column names.
    rows = [*enumerate(texts), (3, texts[3]), (None, "x " * 24)]
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], "doc_id long, text string, runs string, best string").repartition(3)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        found = [(0, 30_000, 1)] if len(words) == 30_000 else all_runs(words) if len(words) < 5000 else []
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        want.append((
            doc_id, len(found), *best, best[1] and 1000 * best[1] // best[2], digest("".join("%d,%d,%d\n" % r for r in found)),
            digest(" ".join(w for i, w in enumerate(words) if i not in gone)),
        ))
    key = lambda r: (r[0] is None, r[0])
    assert sorted([tuple(r) for r in runs.run_digests(docs).collect()], key=key) == sorted(want, key=key)
    assert runs.run_digests(docs.where("doc_id < 0")).count() == 0
