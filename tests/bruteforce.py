"""Plain-Python versions of the mining algorithms, used to check the Spark jobs."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations


def frequent_itemsets(baskets: list[list[str]], min_support: float) -> dict[tuple[str, ...], int]:
    """Apriori with pruning; ``n`` counts every basket, empty ones included."""
    n = len(baskets)
    min_count = math.ceil(min_support * n)
    sets = [frozenset(b) for b in baskets]
    counts = Counter(i for s in sets for i in s)
    level = {(i,): c for i, c in counts.items() if c >= min_count}
    result = dict(level)
    k = 1
    while level:
        items = sorted({i for key in level for i in key})
        cands = set()
        for key in level:
            for i in items:
                if i > key[-1]:
                    cand = key + (i,)
                    if all(sub in level for sub in combinations(cand, k)):
                        cands.add(cand)
        cnt = Counter()
        for s in sets:
            if len(s) <= k:
                continue
            for c in cands:
                if s.issuperset(c):
                    cnt[c] += 1
        level = {c: v for c, v in cnt.items() if v >= min_count}
        result.update(level)
        k += 1
    return result


def association_rules(freq: dict[tuple[str, ...], int], min_confidence: float, n: int):
    """``(antecedent, consequent, confidence, lift, support)`` with one consequent."""
    out = []
    for items, f in freq.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(x for x in items if x != c)
            conf = f / freq[ante]
            if conf >= min_confidence:
                out.append((ante, (c,), conf, conf * n / freq[(c,)], f / n))
    return out


def predictions(baskets: list[list[str]], rules) -> list[tuple[str, ...]]:
    out = []
    for b in baskets:
        s = set(b)
        cand = {r[1][0] for r in rules if set(r[0]) <= s}
        out.append(tuple(sorted(cand - s)))
    return out


def _contains(seq: list[frozenset], pattern: tuple[tuple[str, ...], ...]) -> bool:
    pos = 0
    for step in pattern:
        need = set(step)
        while pos < len(seq) and not need <= seq[pos]:
            pos += 1
        if pos == len(seq):
            return False
        pos += 1
    return True


def sequential_patterns(sequences: list[list[list[str]]], min_support: float, max_len: int):
    """Frequent sequential patterns by candidate extension and containment counting."""
    n = len(sequences)
    min_count = math.ceil(min_support * n)
    seqs = [[frozenset(s) for s in q] for q in sequences]
    item_counts = Counter(i for q in seqs for i in set().union(*q) if q)
    items = sorted(i for i, c in item_counts.items() if c >= min_count)
    result = {}
    frontier = [((i,),) for i in items]
    while frontier:
        nxt = []
        for p in frontier:
            c = sum(1 for q in seqs if _contains(q, p))
            if c < min_count:
                continue
            result[p] = c
            if sum(len(s) for s in p) >= max_len:
                continue
            for i in items:
                nxt.append(p + ((i,),))
                if i > p[-1][-1]:
                    nxt.append(p[:-1] + (p[-1] + (i,),))
        frontier = nxt
    return result
