"""Phrases that earlier documents have, against a dictionary of all phrases."""

import random

import pytest

from kassa.llm import phrases


def made_up(seed, n=120):
    """Made up for the test: texts that share passages, near and exact copies, and repeated words."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    stock = [r.choices(vocabulary, k=r.choice((49, 50, 51, 90, 300))) for _ in range(6)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(r.randint(0, 4)):
            words += r.choices(vocabulary, k=r.randint(0, 60))
            part = list(r.choice(stock))
            if r.random() < 0.4:
                part[r.randrange(len(part))] = "other"
            words += part[r.randint(0, 10) :] if r.random() < 0.5 else part
        if r.random() < 0.1:
            words = ["x"] * r.choice((49, 50, 70, 400))
        rows.append((i, (" " if i % 2 else " \n").join(words)))
    rows += [(n + i, rows[i * 3][1]) for i in range(20)]
    return [*rows, (500, None), (501, ""), (502, " \t"), (503, "é " * 60), (504, "é\n" * 60), (7, rows[7][1])]


def expected(rows):
    first, want = {}, []
    split = [(i, [w.decode() for w in (t or "").encode().split()]) for i, t in rows]
    for doc_id, words in split:
        for at in range(len(words) - 49):
            key = tuple(words[at : at + 50])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, words in split:
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < doc_id for k in range(50)}
        want.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(want)


@pytest.mark.parametrize("together", [4000, 3])
def test_phrases_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(phrases, "TOGETHER", together)
    monkeypatch.setattr(phrases, "COMMON", 100)
    rows = made_up(together)
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, version string, row long").repartition(4)
    assert sorted(tuple(r) for r in phrases.remove_phrases(docs).collect()) == expected(rows)


def test_missing_ids_come_first(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (1, "a " + text)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in phrases.remove_phrases(docs).collect()} == {None: text, 1: "a"}
    assert phrases.remove_phrases(docs.where("doc_id > 9")).count() == 0
