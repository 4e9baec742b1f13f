"""Frequent itemsets, association rules, predictions and sequential patterns.

Mining runs on Spark ML's parallel FP-growth and PrefixSpan. Everything
around them is plain DataFrame work: predictions are a join of basket items
with rule antecedents, so neither baskets nor rules are gathered on the
driver.

Semantics inherited from Spark ML: an itemset is frequent when its basket
count is at least ``ceil(min_support * n)`` computed in double precision,
where ``n`` counts every basket (empty ones included); a rule has one
consequent item and ``confidence = freq(I) / freq(antecedent)``, kept when at
least ``min_confidence``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth, FPGrowthModel, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def fit(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float = 0.8,
    items: str = "items",
    num_partitions: int | None = None,
) -> FPGrowthModel:
    """Fit FP-growth on ``baskets`` (an array column of distinct items).

    The work is spread over ``num_partitions`` (by default the input's own
    partitioning). FP-growth reads its input more than once: callers that
    build ``baskets`` by an aggregation should persist them first.
    """
    data = baskets.select(F.col(items).alias("items"))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(data)


def itemsets(model: FPGrowthModel) -> DataFrame:
    """``(items, freq)``: every non-empty frequent itemset, items sorted by code point."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def rules(model: FPGrowthModel) -> DataFrame:
    """``(antecedent, consequent, confidence, lift, support)``, antecedent sorted."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        "consequent",
        "confidence",
        "lift",
        "support",
    )


def predict(
    baskets: DataFrame,
    rule_table: DataFrame,
    keys: Sequence[str],
    items: str = "items",
) -> DataFrame:
    """Suggested items per basket: consequents of rules whose antecedent it contains.

    Each basket item is joined to the rules whose smallest antecedent item it
    is; a candidate rule applies when its whole antecedent is in the basket.
    Adaptive execution picks the join by the rules' size and splits a hot item. Items already in the basket
    are not suggested; a basket with no applicable rule gets an empty array.
    """
    r = rule_table.select(
        F.array_sort("antecedent").alias("_ante"), F.col("consequent")[0].alias("_cons")
    ).withColumn("_first", F.col("_ante")[0])
    keys = list(keys)
    b = baskets.select(*keys, F.col(items).alias("_items"))
    exploded = b.select(*keys, "_items", F.explode_outer("_items").alias("_item"))
    joined = exploded.join(r, exploded["_item"] == r["_first"], "left")
    hit = F.when(F.size(F.array_except("_ante", "_items")) == 0, F.col("_cons"))
    return joined.groupBy(*keys, "_items").agg(F.collect_set(hit).alias("_cand")).select(
        *keys,
        F.col("_items").alias(items),
        F.array_sort(F.array_except("_cand", "_items")).alias("prediction"),
    )


def flatten_rules(rule_table: DataFrame, n_lhs: int = 2, n_rhs: int = 1) -> DataFrame:
    """Rules as fixed columns: the first ``n_lhs`` antecedent items in code-point
    order, the first ``n_rhs`` consequent items, and the confidence.

    Longer antecedents are cut, so rows can repeat; missing items are NULL.
    """
    ante = F.array_sort("antecedent")
    cols = [F.get(ante, i).cast("string").alias(f"lhs_item{i}") for i in range(n_lhs)]
    cols += [F.get(F.col("consequent"), i).cast("string").alias(f"rhs_item{i}") for i in range(n_rhs)]
    return rule_table.select(*cols, "confidence")


def rule_network(flat: DataFrame, cf: float = 0.02) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the product rule network.

    Edges are the flattened rules with confidence strictly above ``cf``, one
    per rule (repeats kept), from the first antecedent item to the consequent.
    Nodes are the distinct products on either end, with ``label`` and
    ``title`` equal to the code, sorted by ``id``.
    """
    edges = flat.filter(F.col("confidence") > cf).select(
        F.col("lhs_item0").alias("src"), F.col("rhs_item0").alias("dst"), "confidence"
    )
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).filter(F.col("id").isNotNull())
    nodes = (
        ids.distinct()
        .select("id", F.col("id").alias("label"), F.col("id").alias("title"))
        .orderBy("id")
    )
    return nodes, edges


def sequential_patterns(
    sequences: DataFrame,
    min_support: float = 0.2,
    max_pattern_length: int = 5,
    sequence: str = "sequence",
    max_local_proj_db_size: int = 32_000_000,
) -> DataFrame:
    """``(sequence, freq)``: frequent sequential patterns (Spark ML PrefixSpan).

    A pattern is contained in a sequence when its itemsets are subsets of
    steps at strictly increasing positions, gaps allowed; ``freq`` counts
    sequences, each once; ``max_pattern_length`` counts items. Itemsets are
    returned sorted by code point.
    """
    ps = PrefixSpan(
        minSupport=min_support,
        maxPatternLength=max_pattern_length,
        maxLocalProjDBSize=max_local_proj_db_size,
        sequenceCol="sequence",
    )
    found = ps.findFrequentSequentialPatterns(sequences.select(F.col(sequence).alias("sequence")))
    return found.select(
        F.transform("sequence", lambda s: F.array_sort(s)).alias("sequence"),
        F.col("freq").cast("bigint"),
    )


def count_itemsets(baskets: DataFrame, wanted: DataFrame, items: str = "items") -> DataFrame:
    """``items, n``: how many ``baskets`` hold each itemset of ``wanted`` (distinct sorted arrays, not empty).

    A basket is only compared with the itemsets whose rarest item it holds, so an
    item that nearly every basket has brings no candidates.
    """
    held = baskets.select(F.col(items).alias("_basket"))
    each = held.select("_basket", F.explode("_basket").alias("_item"))
    often = each.groupBy("_item").agg(F.count(F.lit(1)).alias("_n"))
    wanted = wanted.select(F.col(items).alias("items"))
    rarest = wanted.select("items", F.explode("items").alias("_item")).join(often, "_item", "left")
    rarest = rarest.groupBy("items").agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), F.col("_item").alias("item"))).alias("_r"))
    rarest = rarest.select("items", F.col("_r.item").alias("_item"))
    hits = each.join(rarest, "_item").where(F.size(F.array_except("items", "_basket")) == 0)
    counts = hits.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    return wanted.join(counts, "items", "left").select("items", F.coalesce("n", F.lit(0)).alias("n"))


def check_rules(rule_table: DataFrame, baskets: DataFrame) -> DataFrame:
    """``rule_table`` with ``n_test`` and ``test_confidence`` of each rule among other ``baskets``.

    ``n_test`` counts the baskets with the antecedent; the confidence is NULL
    when there are none.
    """
    both = F.array_sort(F.concat("antecedent", "consequent"))
    rule_table = rule_table.withColumn("_both", both)
    wanted = rule_table.select(F.explode(F.array("antecedent", "_both")).alias("items")).distinct()
    counts = count_itemsets(baskets, wanted)
    with_antecedent = counts.select(F.col("items").alias("antecedent"), F.col("n").alias("n_test"))
    with_both = counts.select(F.col("items").alias("_both"), F.col("n").alias("_n_both"))
    share = F.when(F.col("n_test") > 0, F.col("_n_both") / F.col("n_test"))
    return rule_table.join(with_antecedent, "antecedent").join(with_both, "_both").withColumn("test_confidence", share).drop("_both", "_n_both")


def _without_one(itemsets: DataFrame) -> DataFrame:
    """The itemsets that lack one item of those given, with their ``freq``."""
    parts = F.transform("items", lambda i: F.array_remove("items", i))
    return itemsets.where(F.size("items") > 1).select(F.explode(parts).alias("items"), "freq")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The frequent itemsets that no larger one with the same ``freq`` contains.

    The others say nothing new. It is enough to look at sets with one item
    more, since every subset of a frequent itemset is frequent too.
    """
    return itemsets.join(_without_one(itemsets).distinct(), ["items", "freq"], "left_anti")


def all_itemsets(closed: DataFrame) -> DataFrame:
    """All frequent itemsets and their counts, from the closed ones."""
    largest = closed.agg(F.max(F.size("items"))).first()[0] or 0
    found = closed.select("items", "freq")
    for size in range(largest, 1, -1):
        smaller = _without_one(found.where(F.size("items") == size))
        found = found.union(smaller).groupBy("items").agg(F.max("freq").alias("freq"))
    return found
