"""Merkle manifest of a dataset, kept as an append log in postorder.

Every row is a leaf; up to three neighbours become one node, up to a subroot per
source, and the subroots likewise up to one root. Builders take blocks of
``3 ** LEVELS`` leaves that are aligned with whole subtrees, and append each node
when it is complete. Where a node stands in such a segment follows from subtree
sizes alone, so a proof reads its siblings by position, without an index. The
roots of blocks are the leaves of the next tier of segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kassa.sources.workspace import job_folder

ARITY, LEVELS = 3, 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Sequence[F.Column]) -> F.Column:
    """SHA-256 (hex) of the values, each with its byte count before it, NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(children: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def position(level: int, index: int, leaves: int, top: int) -> int:
    """Place of a node in the postorder of a tree of ``leaves`` leaves and ``top`` levels.

    Before it stand all nodes below it and to its left, and of each level above
    those that ended before the node began.
    """
    end = min((index + 1) * ARITY**level, leaves)
    within = sum(-(-end // ARITY**k) for k in range(level + 1))
    return within + sum(index // ARITY ** (k - level) for k in range(level + 1, top + 1)) - 1


def completed(leaves: list[bytes], top: int) -> list[bytes]:
    """All nodes of a tree in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(top + 1)]

    def add(node: bytes, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < top and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        add(parent(children), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(top):
        if waiting[level]:
            close(level)
    return log


def block_proofs(log: bytes, leaves: int, top: int, above: bytes) -> list[bytes]:
    """Proof of each leaf of a segment; ``above`` proves the segment's own root.

    A proof holds, level by level, the node's place among its siblings, their
    number, and their digests from left to right.
    """
    proofs = [above]
    for level in range(top - 1, -1, -1):
        count = -(-leaves // ARITY**level)
        at = [32 * position(level, i, leaves, top) for i in range(count)]
        nodes = [log[i : i + 32] for i in at]
        proofs = [
            bytes([i % ARITY, len(run) - 1]) + b"".join(run[: i % ARITY] + run[i % ARITY + 1 :]) + proofs[i // ARITY]
            for i in range(count)
            for run in [nodes[i // ARITY * ARITY : i // ARITY * ARITY + ARITY]]
        ]
    return proofs


def fold(leaf: bytes, proof: bytes) -> tuple[bytes, str]:
    """The root that ``leaf`` leads to with the siblings of ``proof``, and the digest of these siblings."""
    at, siblings = 0, []
    while at < len(proof):
        place, n = proof[at], proof[at + 1]
        run = [proof[at + 2 + 32 * i : at + 34 + 32 * i] for i in range(n)]
        siblings += run
        leaf = parent([*run[:place], leaf, *run[place:]])
        at += 2 + 32 * n
    return leaf, parent(siblings).hex()


def numbered(rows: DataFrame, tree: str, order: Sequence[str], folder: str) -> DataFrame:
    """``rows`` with their ``ordinal`` within each tree and the tree's number of ``leaves``.

    Rows are sorted over all tasks, so a large tree lies in many of them, and
    each task's share of a tree is counted; NULLs come first.
    """
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed.select("*", F.monotonically_increasing_id().alias("row")).withColumn("part", F.shiftright("row", 33)).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder)
    shares = placed.groupBy(tree, "part").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(tree)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    shares = shares.select(tree, "part", F.sum("n").over(whole).alias("leaves"), (F.col("first_row") - before).alias("shift"))
    return placed.join(shares, [tree, "part"]).withColumn("ordinal", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def write_log(leaves: DataFrame, folder: str, levels: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Write the segments of all trees; returns them tier by tier, and each tree's ``digest``.

    ``leaves``: ``tree, ordinal, leaves, digest``. One segment is one row:
    ``tree, block, leaves`` (of the whole tier), ``digest`` (its root), ``nodes``.
    """
    size, spark, tiers = ARITY**levels, leaves.sparkSession, []

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ordinal")
        total = rows["leaves"][0].as_py()
        log = completed(rows["digest"].to_pylist(), min(levels, height(total)))
        columns = [[key[0].as_py()], [key[1].as_py()], [total], [log[-1]], [b"".join(log)]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["tree", "block", "leaves", "digest", "nodes"])

    types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    most = 2
    while most > 1:
        block = F.floor(F.col("ordinal") / size).cast("bigint").alias("block")
        built = leaves.select("tree", "ordinal", "leaves", "digest").groupBy("tree", block)
        built.applyInArrow(build, "tree string, block bigint, leaves bigint, digest binary, nodes binary").write.parquet(f"{folder}/{len(tiers)}")
        tiers.append(spark.read.parquet(f"{folder}/{len(tiers)}"))
        blocks = F.ceil(F.col("leaves") / size).cast("bigint")
        leaves = tiers[-1].select("tree", F.col("block").alias("ordinal"), blocks.alias("leaves"), "digest")
        most = leaves.agg(F.max("leaves")).first()[0] or 0
        # Trees that are complete take no part in the next tier.
        done = leaves.where("leaves = 1").select("tree", "digest")
        roots = done if len(tiers) == 1 else roots.union(done)
        leaves = leaves.where("leaves > 1")
    return tiers, roots


def with_proofs(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``proof`` (up to the root over all trees), read from the segments of their trees.

    ``above``: ``tree, proof, subroot`` of the trees' own roots; ``subroot`` is added too.
    """
    size = ARITY**levels

    def read(rows: pa.Table, segments: pa.Table) -> pa.Table:
        segment = segments.to_pylist()[0]
        count = min(size, segment["leaves"] - segment["block"] * size)
        proofs = block_proofs(segment["nodes"], count, min(levels, height(segment["leaves"])), segment["proof"])
        places = rows["ordinal"].to_pylist()
        proofs = pa.array([proofs[i % size] for i in places], pa.binary())
        subroot = pa.array([segment["subroot"]] * len(rows), pa.binary())
        return rows.drop_columns(["block"]).append_column("proof", proofs).append_column("subroot", subroot)

    block = F.floor(F.col("ordinal") / size).cast("bigint")
    upper = None
    for tier in reversed(range(len(tiers))):
        # Whole trees hang from above, blocks of larger ones from the tier over them.
        segments = tiers[tier].select("tree", "block", "leaves", "nodes")
        known = above.withColumn("block", F.lit(0).cast("bigint"))
        whole = segments.where(F.col("leaves") <= size).join(known, ["tree", "block"])
        if upper is not None:
            whole = whole.unionByName(segments.where(F.col("leaves") > size).join(upper, ["tree", "block"]))
        rows = leaves if tier == 0 else tiers[tier - 1].where(F.col("leaves") > size).select("tree", F.col("block").alias("ordinal"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", proof binary, subroot binary"
        proven = rows.withColumn("block", block).groupBy("tree", "block").cogroup(whole.groupBy("tree", "block")).applyInArrow(read, schema)
        upper = proven.select("tree", F.col("ordinal").alias("block"), "proof", "subroot") if tier else proven
    return upper


def folded(rows: DataFrame, leaf: str) -> DataFrame:
    """``rows`` with ``folded_root`` (hex) of the digests in column ``leaf``, and ``proof_sha256`` in place of ``proof``."""

    def run(batches):
        for batch in batches:
            held = pa.Table.from_batches([batch])
            ends = [fold(a, b) for a, b in zip(held[leaf].to_pylist(), held["proof"].to_pylist())]
            held = held.drop_columns(["proof"]).append_column("folded_root", pa.array([e[0].hex() for e in ends], pa.string()))
            yield from held.append_column("proof_sha256", pa.array([e[1] for e in ends], pa.string())).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("proof").schema)
    return rows.mapInArrow(run, f"{schema}, folded_root string, proof_sha256 string")


def check_received(docs: DataFrame, received: str = "text", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts in column ``received`` against it.

    Returns per row ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified``: the digests of the row, its source and the dataset, that of its
    proof's siblings, and the root that the received text leads to. Any column may
    be NULL, which differs from an empty text; a NULL source comes first, and so
    does a NULL ``doc_id``. Rows with equal ``source`` and ``doc_id`` are ordered
    by digest. Other columns are left out, and an empty table gives no rows.
    """
    folder = job_folder(docs.sparkSession, "manifest")
    arrived = [F.col(received if c == "text" else c) for c in COLUMNS]
    rows = docs.select(
        # The order of these names is that of the sources, NULL first.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(row_digest([F.col(c) for c in COLUMNS])).alias("digest"),
        F.unhex(row_digest(arrived)).alias("arrived"),
    )
    rows = numbered(rows, "tree", ["doc_id", "digest", "arrived"], f"{folder}/rows")
    tiers, subroots = write_log(rows, f"{folder}/log", levels)
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = numbered(sources, "tree", ["name"], f"{folder}/sources")
    over, roots = write_log(sources, f"{folder}/top", levels)
    root = (roots.first() or {"digest": b""})["digest"].hex()
    start = roots.select("tree", F.lit(b"").alias("proof"), F.col("digest").alias("subroot"))
    above = with_proofs(sources.select("tree", "ordinal", "name", "digest"), over, start, levels)
    above = above.select(F.col("name").alias("tree"), "proof", F.col("digest").alias("subroot"))
    proven = with_proofs(rows.select("tree", "ordinal", "doc_id", "digest", "arrived"), tiers, above, levels)
    return folded(proven, "arrived").select(
        "doc_id",
        F.lower(F.hex("digest")).alias("leaf"),
        F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(root).alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
