"""Pattern search against a search over all choices of edges."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from kassa.operators import graph, patterns
from kassa.plans import graph as jobs
from tests.sqlcheck import assert_same, duck


def made_up_links(seed, n=22):
    """Made up for the test: a small graph with a busy vertex, self-links, parallel edges and missing relationships."""
    r = random.Random(seed)
    ends = [1, 1, 1, 2, 3, 4, 5, 6]
    return [(r.choice(ends), r.choice(ends), r.choice(["friend", "friend", "follow", "Friend", None])) for _ in range(n)]


def all_choices(links, pattern, at_least):
    names = list(dict.fromkeys(n for edge in pattern for n in edge))
    partial = [({}, ())]
    for a, b in pattern:
        grown = []
        for (known, rels), (src, dst, rel) in product(partial, links):
            if known.get(a, src) == src and known.get(b, dst) == dst and (a != b or src == dst):
                grown.append((known | {a: src, b: dst}, (*rels, rel)))
        partial = grown
    return Counter((*[known[n] for n in names], *rels) for known, rels in partial if rels.count("friend") >= at_least)


SHAPES = {
    **{f"{hops} edges in a row": patterns.chain(hops) for hops in (1, 2, 3, 4, 5)},
    "triangle": patterns.TRIANGLE,
    "ring": (("a", "b"), ("b", "c"), ("c", "a")),
    "star": (("a", "b"), ("c", "b"), ("b", "d")),
    "square with a diagonal": (("a", "b"), ("b", "c"), ("d", "c"), ("a", "d"), ("a", "c")),
    "both ways": (("a", "b"), ("b", "a")),
    "same edge twice": (("a", "b"), ("a", "b")),
    "self-link": (("a", "a"), ("a", "b")),
    "two parts": (("a", "b"), ("c", "c")),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_patterns_equal_brute_force(spark, monkeypatch, shape):
    # Vertices with more than three edges are dealt to several tasks.
    monkeypatch.setattr(patterns, "EDGES_TOGETHER", 3)
    pattern = SHAPES[shape]
    links = made_up_links(len(pattern), 14 if len(pattern) > 3 else 30)
    edges = spark.createDataFrame(links, "src long, dst long, relationship string")
    at_least = len(pattern) // 2
    found = patterns.find_pattern(edges, pattern, F.col("relationship") == "friend", at_least)
    want = all_choices(links, pattern, at_least)
    assert want and Counter(map(tuple, found.collect())) == want


def test_names_must_give_distinct_columns(spark):
    edges = spark.createDataFrame([(1, 2, "friend")], "src long, dst long, relationship string")
    for wrong in ((), (("a", "ab_rel"), ("a", "b")), (("_a", "b"),)):
        with pytest.raises(ValueError, match="distinct columns"):
            patterns.find_pattern(edges, wrong)
    assert patterns.find_pattern(edges.where("src > 5")).count() == 0


def test_whole_vertices(spark):
    vertices = spark.createDataFrame([(1, "ann"), (2, "bo")], "id long, name string")
    edges = spark.createDataFrame([(1, 2, "friend"), (2, 1, None)], "src long, dst long, relationship string")
    found = patterns.with_vertices(graph.Graph(vertices, edges), patterns.find_pattern(edges, patterns.chain(2)), ["a", "c"])
    assert {(r.a.name, r.b, r.c.name, r.ab_rel, r.bc_rel) for r in found.collect()} == {("ann", 2, "ann", "friend", None), ("bo", 1, "bo", None, "friend")}


def test_member_triangles_match_sql(spark, sf001):
    assert assert_same(jobs.graph_pattern_search(spark, sf001), duck(sf001), jobs.GRAPH_PATTERN_SEARCH_SQL) > 0


def test_chains_equal_the_friend_paths(spark, sf001):
    found = jobs.graph_pattern_search(spark, sf001, patterns.chain(3))
    assert assert_same(found, duck(sf001), jobs.GRAPH_FRIEND_PATHS_SQL) > 0
