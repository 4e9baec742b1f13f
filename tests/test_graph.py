from collections import Counter

import pytest

from kassa.operators import graph
from kassa.plans import graph as jobs
from tests.sqlcheck import assert_same, duck


def _graph(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(edges, "src string, dst string, relationship string")
    return graph.Graph(v, e)


# Made up for the test: suppliers that recommend each other; "oat" has no links.
NODES = ["fig", "kale", "leek", "oat", "pea", "rye"]
LINKS = [
    ("kale", "leek", "friend"), ("leek", "pea", "follow"), ("pea", "kale", "friend"), ("leek", "rye", "friend"),
    ("rye", "fig", None), ("fig", "leek", "friend"), ("kale", "kale", "follow"), ("rye", "pea", "Friend"),
]


def _ranks(nodes, links, reset=0.01, rounds=20):
    """PageRank by hand: ranks over the nodes after exactly ``rounds`` rounds, scaled to sum to their number."""
    ranks = dict.fromkeys(nodes, 1.0)
    for _ in range(rounds):
        got = dict.fromkeys(nodes, 0.0)
        for src, dst, _rel in links:
            got[dst] += ranks[src] / sum(s == src for s, _d, _r in links)
        ranks = {n: reset + (1 - reset) * got[n] for n in nodes}
    return {n: r * len(nodes) / sum(ranks.values()) for n, r in ranks.items()}


def test_ranks_degrees_and_walks_match_brute_force(spark):
    g = _graph(spark, NODES, LINKS)
    assert {r["id"]: r["pagerank"] for r in graph.pagerank(g).collect()} == pytest.approx(_ranks(NODES, LINKS), abs=1e-6)
    degrees = {n: sum(d == n for _s, d, _r in LINKS) for n in NODES}
    assert {r["id"]: r["in_degree"] for r in graph.in_degrees(g).collect()} == {n: k for n, k in degrees.items() if k}
    assert graph.count_edges(g, "follow").first()["n_edges"] == 2
    walks = [
        (a[0], b[0], c[0], c[1], a[2], b[2], c[2]) for a in LINKS for b in LINKS for c in LINKS if a[1] == b[0] and b[1] == c[0]
    ]
    assert Counter(map(tuple, graph.three_edge_walks(g.edges).collect())) == Counter(walks)
    friends = [w for w in walks if w[4:].count("friend") >= 2]
    assert friends and Counter(map(tuple, graph.walks_with(g.edges).collect())) == Counter(friends)


def test_connected_components(spark):
    # A chain in mixed order, a star, a pair given twice and both ways, a self-link and missing ends.
    chain = [(i, i + 1) if i % 2 else (i + 1, i) for i in range(100, 140)]
    edges = [*chain, *[(7, i) for i in range(8, 30)], (3, 2), (2, 3), (3, 2), (5, 5), (None, 9), (9, None)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}, 2: 2, 3: 2}
    assert graph.connected_components(df.where("src > 999")).count() == 0


def test_friend_circles_hold_every_member_once(spark, sf001):
    rows = jobs.friend_circles(spark, sf001).collect()
    con = duck(sf001)
    ids = [r[0] for r in con.execute("SELECT member_id FROM members").fetchall()]
    circle = {i: i for i in ids}

    def top(i):
        while circle[i] != i:
            i = circle[i]
        return i

    for a, b in con.execute(f"SELECT src, dst FROM ({jobs.MEMBER_EDGES_SQL}) WHERE relationship = 'friend'").fetchall():
        a, b = sorted((top(a), top(b)))
        circle[b] = a
    sizes = Counter(top(i) for i in ids)
    assert sorted((r["id"], r["circle_id"], r["n_members"]) for r in rows) == sorted((i, top(i), sizes[top(i)]) for i in ids)


def test_parallel_edges_and_sinks(spark):
    g = _graph(spark, ["1", "2", "3"], [("1", "2", "x"), ("1", "2", "x"), ("1", "3", "x"), ("2", "3", "x")])
    got = {r["id"]: r["pagerank"] for r in graph.pagerank(g).collect()}
    assert got == pytest.approx({"1": 0.532538, "2": 0.884013, "3": 1.583449}, abs=1e-6)


def test_split_links_keeps_every_row(spark):
    v = spark.createDataFrame([(1,), (2,)], "id long")
    links = spark.createDataFrame(
        [(1, 2, "friend"), (1, 2, "friend"), (2, 2, "follow"), (1, 9, "follow"), (9, 1, None)],
        "src long, dst long, relationship string",
    )
    edges, aside = graph.split_links(links, v)
    assert sorted(edges.collect()) == sorted([(1, 2, "friend"), (1, 2, "friend"), (2, 2, "follow")])
    assert sorted(aside.collect(), key=str) == sorted([(1, 9, "follow"), (9, 1, None)], key=str)


@pytest.mark.parametrize(
    "name", ["member_graph_build", "graph_paths", "graph_friend_paths", "graph_in_degrees", "graph_edge_count", "graph_pagerank"]
)
def test_member_graph_jobs_match_sql(spark, sf001, name):
    con = duck(sf001)
    assert_same(getattr(jobs, name)(spark, sf001), con, getattr(jobs, name.upper() + "_SQL"))


def test_member_graph_summary(spark, sf001):
    rows = jobs.member_graph_summary(spark, sf001).collect()
    con = duck(sf001)
    assert len(rows) == con.execute("SELECT count(*) FROM members").fetchall()[0][0]
    assert sum(r["pagerank"] for r in rows) == pytest.approx(len(rows))
    indeg = dict(con.execute(jobs.GRAPH_IN_DEGREES_SQL).fetchall())
    assert all(r["in_degree"] == indeg.get(r["id"], 0) for r in rows)
