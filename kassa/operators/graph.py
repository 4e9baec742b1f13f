"""Property-graph analysis on DataFrames: walks, degrees, edge counts, PageRank.

A graph is a pair of DataFrames: vertices with an ``id`` column and directed
edges with ``src`` and ``dst``. Parallel edges and self-links are ordinary
edges. Every step is a join or an aggregation that Spark partitions by vertex
id; nothing is gathered on the driver except single numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.sources.workspace import shared_folder


@dataclass(frozen=True)
class Graph:
    """Directed property graph: ``vertices(id, ...)`` and ``edges(src, dst, ...)``."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        if "id" not in self.vertices.columns:
            raise ValueError("vertices need an 'id' column")
        missing = {"src", "dst"} - set(self.edges.columns)
        if missing:
            raise ValueError(f"edges need columns {sorted(missing)}")


def split_links(links: DataFrame, vertex_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(edges, set_aside)``: links with both ends among ``vertex_ids`` and the rest.

    Each link is tagged once by two left joins against the distinct ids (a
    broadcast when the id set is small enough) and then split by the tag, so
    the two outputs always add up to the input.
    """
    ids = vertex_ids.select(F.col("id").alias("_vid")).distinct()
    s = ids.select(F.col("_vid").alias("_src_ok"))
    d = ids.select(F.col("_vid").alias("_dst_ok"))
    tagged = (
        links.join(s, links["src"] == s["_src_ok"], "left")
        .join(d, F.col("dst") == d["_dst_ok"], "left")
        .withColumn("_known", F.col("_src_ok").isNotNull() & F.col("_dst_ok").isNotNull())
        .drop("_src_ok", "_dst_ok")
    )
    cols = links.columns
    return tagged.filter("_known").select(*cols), tagged.filter(~F.col("_known")).select(*cols)


def three_edge_walks(edges: DataFrame, rel: str = "relationship") -> DataFrame:
    """All walks a -> b -> c -> d over three edges; vertices and edges may repeat.

    Two equi-joins on the middle vertices. Parallel edges give separate rows.
    Skewed hub vertices are split by adaptive execution's skew-join handling.
    """
    e = edges.select("src", "dst", F.col(rel).alias("_rel"))
    e1 = e.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("_rel").alias("ab_rel"))
    e2 = e.select(F.col("src").alias("_b"), F.col("dst").alias("c"), F.col("_rel").alias("bc_rel"))
    e3 = e.select(F.col("src").alias("_c"), F.col("dst").alias("d"), F.col("_rel").alias("cd_rel"))
    return (
        e1.join(e2, F.col("b") == F.col("_b"))
        .join(e3, F.col("c") == F.col("_c"))
        .select("a", "b", "c", "d", "ab_rel", "bc_rel", "cd_rel")
    )


def walks_with(edges: DataFrame, value: str = "friend", rel: str = "relationship") -> DataFrame:
    """Three-edge walks with at least two edges whose relationship equals ``value`` exactly.

    After two edges a walk without such an edge is given up, and one with a
    single one is only continued by another.
    """
    e = edges.select("src", "dst", F.col(rel).alias("_rel"))
    same = F.coalesce(F.col("_rel") == value, F.lit(False)).cast("int").alias("_same")
    first = e.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("_rel").alias("ab_rel"), same.alias("_ab"))
    second = e.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("_rel").alias("bc_rel"), same.alias("_bc"))
    third = e.select(F.col("src").alias("_c"), F.col("dst").alias("d"), F.col("_rel").alias("cd_rel"), same.alias("_cd"))
    pairs = first.join(second, "b").where(F.col("_ab") + F.col("_bc") >= 1)
    walks = pairs.join(third, (F.col("c") == F.col("_c")) & (F.col("_ab") + F.col("_bc") + F.col("_cd") >= 2))
    return walks.select("a", "b", "c", "d", "ab_rel", "bc_rel", "cd_rel")


def in_degrees(g: Graph) -> DataFrame:
    """``(id, in_degree)`` for vertices with at least one incoming edge."""
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def count_edges(g: Graph, relationship: str, rel: str = "relationship") -> DataFrame:
    """One row: edges whose relationship equals ``relationship`` exactly."""
    return g.edges.agg(F.count_if(F.col(rel) == relationship).alias("n_edges"))


def pagerank(
    g: Graph,
    reset_probability: float = 0.01,
    max_iter: int = 20,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Static PageRank: exactly ``max_iter`` rounds, then one rescaling.

    Ranks start at 1.0; each round ``r(v) = reset + (1 - reset) * sum r(u) *
    (1 / outdeg(u))`` over edges ``u -> v``, simultaneously for all vertices.
    Rank held by vertices without outgoing edges is not passed on. Finally all
    ranks are multiplied by ``n / sum(ranks)`` so they sum to the vertex count.

    Edge weights and vertex ids are hash-partitioned once and persisted; each
    round then shuffles only the partially aggregated contributions by
    destination. Ranks are checkpointed into the shared checkpoint folder
    every ``checkpoint_every`` rounds to cut the growing lineage, which also
    makes a lost executor cost at most that many rounds.
    """
    spark = g.vertices.sparkSession
    shared_folder(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vertices = (
        g.vertices.select("id").distinct().repartition(n_parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    )
    out_deg = g.edges.groupBy("src").agg(F.count(F.lit(1)).alias("_outdeg"))
    weights = (
        g.edges.select("src", "dst")
        .join(out_deg, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("_outdeg")).alias("_w"))
        .repartition(n_parts, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ranks = vertices.select("id", F.lit(1.0).alias("_rank"))
    for i in range(max_iter):
        contrib = (
            weights.join(ranks, weights["src"] == ranks["id"])
            .groupBy("dst")
            .agg(F.sum(F.col("_rank") * F.col("_w")).alias("_msg"))
        )
        ranks = vertices.join(contrib, vertices["id"] == contrib["dst"], "left").select(
            "id",
            (F.lit(reset_probability) + F.lit(1.0 - reset_probability) * F.coalesce("_msg", F.lit(0.0))).alias(
                "_rank"
            ),
        )
        if (i + 1) % checkpoint_every == 0 and i + 1 < max_iter:
            ranks = ranks.checkpoint()
    ranks = ranks.checkpoint()
    total = ranks.agg(F.sum("_rank")).first()[0]
    n = vertices.count()
    factor = n / total if total else 1.0
    result = g.vertices.join(ranks.select("id", (F.col("_rank") * F.lit(factor)).alias("pagerank")), "id")
    weights.unpersist()
    vertices.unpersist()
    return result


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 40) -> DataFrame:
    """Smallest node id reachable from each node, over undirected ``edges``.

    Returns ``node, component`` for every node that has an edge to another
    node; nodes with only self-links or none are not listed. Rows with a NULL
    end are ignored, repeated edges and their direction do not matter.

    Each round hangs every node's larger neighbours, then the node with its
    smaller neighbours, under the smallest neighbour, so chains shorten by a
    constant factor per round. Neighbour minima are combined before the
    shuffle and joined back, never gathered in one row. Each round ends in a
    checkpoint, which cuts the lineage and survives lost executors.
    """
    shared_folder(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links = links.checkpoint()
    before = None
    for _ in range(max_rounds):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        links = small.where(F.col("u") != F.col("v")).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
