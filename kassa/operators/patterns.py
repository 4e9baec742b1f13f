"""Search of a graph for a pattern of edges: chains of any length, triangles, or any other shape.

A pattern is a list of directed edges between named vertices, such as
``[("a", "b"), ("b", "c"), ("a", "c")]`` for a triangle. It is matched name by
name with joins that Spark partitions by vertex. Two things keep vertices with
very many edges from deciding the cost: where a new name hangs on several known
ones, each row goes on from the one with the fewest edges, so a triangle is never
looked for through its busiest corner; and a busy vertex is dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.operators.graph import Graph
from kassa.sources.workspace import shared_folder

Pattern = Sequence[tuple[str, str]]
TRIANGLE: Pattern = (("a", "b"), ("b", "c"), ("a", "c"))

#: Edges of one vertex that one task joins; a vertex with more is dealt to several.
EDGES_TOGETHER = 10_000


def chain(hops: int) -> Pattern:
    """The pattern of ``hops`` successive edges: ``a -> b -> c ...``."""
    if not 1 <= hops < len(ascii_lowercase):
        raise ValueError(f"a chain has 1 to {len(ascii_lowercase) - 1} edges, not {hops}")
    return tuple(zip(ascii_lowercase[:hops], ascii_lowercase[1 : hops + 1]))


def edge_columns(pattern: Pattern, suffix: str = "rel") -> list[str]:
    """One column name per edge of ``pattern``, such as ``ab_rel``; a repeated edge is numbered."""
    names = []
    for a, b in pattern:
        before = sum(n.startswith(f"{a}{b}_") for n in names)
        names.append(f"{a}{b}_{before + 1}_{suffix}" if before else f"{a}{b}_{suffix}")
    return names


def _weighted(edges: DataFrame, rel: str, wanted: Column) -> DataFrame:
    """``src, dst, rel``, whether the edge is wanted, and how many edges each end has."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    kept = edges.select("src", "dst", F.col(rel).alias("rel"), F.coalesce(wanted, F.lit(False)).cast("int").alias("hit"))
    for end in ("src", "dst"):
        kept = kept.join(ends.select(F.col("id").alias(end), F.col("n").alias(f"{end}_n")), end)
    return kept


def find_pattern(
    edges: DataFrame, pattern: Pattern = TRIANGLE, wanted: Column | None = None, at_least: int = 0, rel: str = "relationship"
) -> DataFrame:
    """Every choice of one edge for each edge of ``pattern`` in which equal names are the same vertex.

    ``wanted`` is a condition on ``edges``, and ``at_least`` so many of the chosen
    edges must meet it; matches that can no longer do so are given up early.
    Different names may be the same vertex and an edge may be chosen twice.
    Parallel edges give separate rows, and edges with a NULL end none. Returns one
    column per name, in the order of their first use, and the edges' ``rel``
    (``ab_rel, ...``). Parts of a pattern that share no name are combined freely.
    """
    names, columns = list(dict.fromkeys(n for edge in pattern for n in edge)), edge_columns(pattern)
    if not pattern or len({*names, *columns}) < len(names) + len(columns) or any(n.startswith("_") for n in names):
        raise ValueError(f"pattern {pattern!r} needs edges and names that give distinct columns")
    shared_folder(edges.sparkSession)
    # All steps read the weighted edges, so they are written once.
    e = _weighted(edges, rel, F.lit(True) if wanted is None else wanted).checkpoint()

    def given_up(rows: DataFrame, left: int) -> DataFrame:
        return rows.where(F.col("_hits") + left >= at_least) if at_least > left else rows

    def begin(i: int) -> DataFrame:
        a, b = pattern[i]
        rows = e.where("src = dst") if a == b else e
        ends = [F.col("src").alias(a), F.col("src_n").alias(f"_{a}")]
        ends += [] if a == b else [F.col("dst").alias(b), F.col("dst_n").alias(f"_{b}")]
        return rows.select(*ends, F.col("rel").alias(columns[i]), F.col("hit").alias("_hits"))

    def chosen(rows: DataFrame, i: int) -> DataFrame:
        return rows.withColumn("_hits", F.col("_hits") + F.col("_hit")).withColumnRenamed("_rel", columns[i]).drop("_hit")

    def close(rows: DataFrame, i: int) -> DataFrame:
        """Both ends are known."""
        a, b = pattern[i]
        other = e.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"), F.col("rel").alias("_rel"), F.col("hit").alias("_hit"))
        return chosen(rows.join(other, (F.col(a) == F.col("_src")) & (F.col(b) == F.col("_dst"))).drop("_src", "_dst"), i)

    def extend(rows: DataFrame, i: int, known: str) -> DataFrame:
        """One end is known; the other gets its name."""
        a, b = pattern[i]
        near, far, new = ("src", "dst", b) if known == a else ("dst", "src", a)
        parts = F.ceil(F.col(f"{near}_n") / EDGES_TOGETHER)
        other = e.select(
            F.col(near).alias("_near"), F.col(far).alias(new), F.col(f"{far}_n").alias(f"_{new}"), F.col("rel").alias("_rel"),
            F.col("hit").alias("_hit"), F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("_part"),
        )
        part = F.pmod(F.xxhash64(*rows.columns), F.ceil(F.col(f"_{known}") / EDGES_TOGETHER))
        dealt = rows.withColumn("_dealt", part)
        joined = dealt.join(other, (F.col(known) == F.col("_near")) & (F.col("_dealt") == F.col("_part")))
        return chosen(joined.drop("_near", "_dealt", "_part"), i)

    rows, bound, left, joined = begin(0), set(pattern[0]), list(range(1, len(pattern))), False
    rows = given_up(rows, len(left))
    while left:
        closing = [i for i in left if set(pattern[i]) <= bound]
        hanging: dict[str, list[int]] = {}
        for i in left:
            for new in set(pattern[i]) - bound:
                if len(set(pattern[i]) & bound) == 1:
                    hanging.setdefault(new, []).append(i)
        if closing:
            done, rows = closing[:1], close(rows, closing[0])
        elif hanging:
            new = max(hanging, key=lambda name: (len(hanging[name]), -hanging[name][0]))
            done, (first, *others) = hanging[new], hanging[new]
            known = {i: next(n for n in pattern[i] if n != new) for i in done}
            if not others:
                rows = extend(rows, first, known[first])
            else:
                if joined:
                    rows = rows.checkpoint()
                fewest = F.least(*[F.col(f"_{known[i]}") for i in done]) if len(set(known.values())) > 1 else F.col(f"_{known[first]}")
                ways, before = [], F.lit(False)
                for i in done:
                    here = F.col(f"_{known[i]}") == fewest
                    way = extend(rows.where(here & ~before), i, known[i])
                    for other in done:
                        way = way if other == i else close(way, other)
                    ways.append(way)
                    before = before | here
                rows = ways[0]
                for way in ways[1:]:
                    rows = rows.unionByName(way)
            bound.add(new)
        else:
            done = left[:1]
            other = begin(done[0]).withColumnRenamed("_hits", "_hit")
            rows = rows.crossJoin(other).withColumn("_hits", F.col("_hits") + F.col("_hit")).drop("_hit")
            bound |= set(pattern[done[0]])
        left, joined = [i for i in left if i not in done], True
        rows = given_up(rows, len(left))
    return rows.select(*names, *columns)


def with_vertices(g: Graph, found: DataFrame, names: Sequence[str]) -> DataFrame:
    """``found`` with whole vertices (all their columns) in place of the ids in ``names``."""
    for name in names:
        vertex = g.vertices.select(F.col("id").alias("_id"), F.struct(*g.vertices.columns).alias("_vertex"))
        joined = found.join(vertex, F.col(name) == F.col("_id"))
        found = joined.select(*[F.col("_vertex").alias(name) if c == name else F.col(c) for c in found.columns])
    return found
