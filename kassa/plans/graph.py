"""Member-graph jobs: members are vertices, member links are directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import graph, patterns
from kassa.sources.catalog import save_table
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_database, job_folder

PAGERANK_RESET = 0.01
PAGERANK_ROUNDS = 20

# Member graph edges in SQL: links whose two ends are members.
MEMBER_EDGES_SQL = """
SELECT l.* FROM member_links l
WHERE l.src IN (SELECT member_id FROM members) AND l.dst IN (SELECT member_id FROM members)
"""


def member_vertices(members: DataFrame) -> DataFrame:
    """Vertices of the member graph: ``id``, ``name``, ``age`` as stored."""
    return members.select(F.col("member_id").alias("id"), "name", "age")


def build_member_graph(spark: SparkSession, data_dir: str) -> tuple[graph.Graph, DataFrame]:
    """The member graph and the links set aside for an unknown endpoint."""
    members = read_table(spark, data_dir, "members")
    links = read_table(spark, data_dir, "member_links")
    vertices = member_vertices(members)
    edges, set_aside = graph.split_links(links, vertices)
    return graph.Graph(vertices, edges), set_aside


def member_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the member graph; save vertices and set-aside links, return the edges."""
    g, set_aside = build_member_graph(spark, data_dir)
    folder = job_folder(spark, "member_graph_build")
    db = job_database(spark, "member_graph", folder)
    save_table(g.vertices, f"{db}.vertices")
    save_table(set_aside, f"{db}.links_quarantine")
    save_table(g.edges, f"{db}.edges")
    return spark.table(f"{db}.edges")


MEMBER_GRAPH_BUILD_SQL = MEMBER_EDGES_SQL


def graph_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three-edge walks of the member graph with each edge's relationship."""
    g, _ = build_member_graph(spark, data_dir)
    return graph.three_edge_walks(g.edges)


GRAPH_PATHS_SQL = f"""
WITH e AS ({MEMBER_EDGES_SQL})
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c, e3.dst AS d,
       e1.relationship AS ab_rel, e2.relationship AS bc_rel, e3.relationship AS cd_rel
FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e2.dst = e3.src
"""


def graph_friend_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-edge walks with at least two exact ``friend`` edges."""
    return graph.walks_with(build_member_graph(spark, data_dir)[0].edges, "friend")


GRAPH_FRIEND_PATHS_SQL = f"""
SELECT * FROM ({GRAPH_PATHS_SQL})
WHERE (coalesce(ab_rel = 'friend', false)::INT + coalesce(bc_rel = 'friend', false)::INT
       + coalesce(cd_rel = 'friend', false)::INT) >= 2
"""


def graph_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of each member with at least one incoming edge."""
    g, _ = build_member_graph(spark, data_dir)
    return graph.in_degrees(g)


GRAPH_IN_DEGREES_SQL = f"""
SELECT dst AS id, count(*)::BIGINT AS in_degree FROM ({MEMBER_EDGES_SQL}) GROUP BY dst
"""


def graph_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ``follow`` edges in the member graph."""
    g, _ = build_member_graph(spark, data_dir)
    return graph.count_edges(g, "follow")


GRAPH_EDGE_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE relationship = 'follow')::BIGINT AS n_edges FROM ({MEMBER_EDGES_SQL})
"""


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every member: reset 0.01, exactly 20 rounds."""
    g, _ = build_member_graph(spark, data_dir)
    return graph.pagerank(g, PAGERANK_RESET, PAGERANK_ROUNDS).select("id", "name", "age", "pagerank")


def member_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole member-graph job.

    Saves the set-aside links, the follow count and the friend chains, and
    writes one summary row per member with in-degree (0 when none) and
    PageRank, which it returns.
    """
    g, set_aside = build_member_graph(spark, data_dir)
    folder = job_folder(spark, "member_graph_summary")
    db = job_database(spark, "member_graph_summary", folder)
    save_table(set_aside, f"{db}.links_quarantine")
    save_table(g.edges, f"{db}.edges")
    saved = graph.Graph(g.vertices, spark.table(f"{db}.edges"))
    save_table(graph.count_edges(saved, "follow"), f"{db}.follow_count")
    save_table(graph.walks_with(saved.edges, "friend"), f"{db}.friend_chains")
    ranks = graph.pagerank(saved, PAGERANK_RESET, PAGERANK_ROUNDS).select("id", "pagerank")
    deg = graph.in_degrees(saved)
    summary = (
        saved.vertices.select("id")
        .join(deg, "id", "left")
        .join(ranks, "id", "left")
        .select("id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"), "pagerank")
    )
    save_table(summary, f"{db}.member_summary")
    return spark.table(f"{db}.member_summary")


def _pagerank_sql(rounds: int, reset: float) -> str:
    """PageRank in SQL: one materialized step per round, then the rescaling."""
    steps = ["r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE AS rank FROM v)"]
    for i in range(1, rounds + 1):
        steps.append(
            f"r{i} AS MATERIALIZED (SELECT v.id, {reset} + {1 - reset} * coalesce(m.s, 0) AS rank FROM v "
            f"LEFT JOIN (SELECT w.dst, sum(r{i - 1}.rank * w.w) AS s FROM w JOIN r{i - 1} ON r{i - 1}.id = w.src "
            f"GROUP BY w.dst) m ON m.dst = v.id)"
        )
    return (
        f"WITH e AS ({MEMBER_EDGES_SQL}), v AS (SELECT member_id AS id, name, age FROM members), "
        "od AS (SELECT src, count(*) AS deg FROM e GROUP BY src), "
        "w AS (SELECT e.src, e.dst, 1.0::DOUBLE / od.deg AS w FROM e JOIN od USING (src)), "
        + ", ".join(steps)
        + f" SELECT v.id, v.name, v.age, r{rounds}.rank * ((SELECT count(*) FROM v)::DOUBLE"
        f" / (SELECT sum(rank) FROM r{rounds})) AS pagerank FROM v JOIN r{rounds} USING (id)"
    )


GRAPH_PAGERANK_SQL = _pagerank_sql(PAGERANK_ROUNDS, PAGERANK_RESET)


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of members joined by exact ``friend`` links, directly or through others.

    One row per member: ``id``, ``circle_id`` (the smallest member id of the
    circle) and ``n_members``.
    """
    g, _ = build_member_graph(spark, data_dir)
    circles = graph.connected_components(g.edges.where(F.col("relationship") == "friend"))
    members = g.vertices.select("id").join(circles.withColumnRenamed("node", "id"), "id", "left")
    members = members.select("id", F.coalesce("component", "id").alias("circle_id"))
    sizes = members.groupBy("circle_id").agg(F.count(F.lit(1)).alias("n_members"))
    return members.join(sizes, "circle_id").select("id", "circle_id", "n_members")


def graph_pattern_search(
    spark: SparkSession,
    data_dir: str,
    pattern: patterns.Pattern = patterns.TRIANGLE,
    relationship: str = "friend",
    at_least: int = 2,
) -> DataFrame:
    """Places in the member graph that match ``pattern``, with ``at_least`` so many edges of exactly ``relationship``."""
    g, _ = build_member_graph(spark, data_dir)
    return patterns.find_pattern(g.edges, pattern, F.col("relationship") == relationship, at_least)


# Triangles a -> b -> c, a -> c with two friend links or more.
GRAPH_PATTERN_SEARCH_SQL = f"""
WITH e AS ({MEMBER_EDGES_SQL})
SELECT ab.src AS a, ab.dst AS b, bc.dst AS c,
       ab.relationship AS ab_rel, bc.relationship AS bc_rel, ac.relationship AS ac_rel
FROM e ab JOIN e bc ON ab.dst = bc.src JOIN e ac ON ac.src = ab.src AND ac.dst = bc.dst
WHERE (coalesce(ab.relationship = 'friend', false)::INT + coalesce(bc.relationship = 'friend', false)::INT
       + coalesce(ac.relationship = 'friend', false)::INT) >= 2
"""
