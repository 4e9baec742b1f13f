"""What customers buy within some days after another purchase.

A purchase row is ``customer, product, time``. Time is cut into spans as long as the
allowed gap. Then two purchases can only belong together when they lie in the same
span or in neighbouring ones, which is a join on equal keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.sources.workspace import shared_folder


def _span(time: str, max_days: int) -> Column:
    return F.floor(F.unix_date(F.col(time).cast("date")) / max_days)


def bought_by_many(purchases: DataFrame, least: int) -> DataFrame:
    """``product, n_buyers``: products with at least ``least`` different customers."""
    buyers = purchases.select("customer", "product").distinct()
    return buyers.groupBy("product").agg(F.count(F.lit(1)).alias("n_buyers")).where(F.col("n_buyers") >= least)


def follow_ups(purchases: DataFrame, max_days: int = 90, min_share: float = 0.005) -> DataFrame:
    """Pairs of products that many customers buy one after the other.

    A customer follows a product with the next when some purchase of the next is
    later than some purchase of the first, by ``max_days`` times 24 hours at most.
    Kept are pairs that ``min_share`` of all customers follow. Rows with a NULL are
    left out, and repeated ones change nothing. Of a customer's purchases of a
    product only the first and last of each time span count for this, so a
    customer with very many purchases is brought to a few rows before the join.
    """
    purchases = purchases.dropna(subset=["customer", "product", "time"])
    least = max(math.ceil(min_share * purchases.select("customer").distinct().count()), 1)
    common = bought_by_many(purchases, least)
    cells = purchases.groupBy("customer", "product", _span("time", max_days).alias("span"))
    cells = cells.agg(F.min("time").alias("first"), F.max("time").alias("last")).join(common.select("product"), "product", "left_semi")
    # Each purchase meets those of its own span and of the next one.
    earlier = cells.select("customer", "product", F.col("last").alias("_last"), F.col("first").alias("_first"), F.posexplode(F.array("span", F.col("span") + 1)).alias("_next", "span"))
    later = cells.select("customer", "span", F.col("product").alias("next_product"), "first", "last")
    within = F.col("first") <= F.col("_last") + F.expr(f"INTERVAL '{int(max_days)}' DAY")
    meets = F.when(F.col("_next") == 0, F.col("_first") < F.col("last")).otherwise(within)
    followed = earlier.join(later, ["customer", "span"]).where(meets).select("customer", "product", "next_product").distinct()
    pairs = followed.groupBy("product", "next_product").agg(F.count(F.lit(1)).alias("n_followers"))
    pairs = pairs.where(F.col("n_followers") >= least).join(common, "product")
    return pairs.select("product", "next_product", "n_buyers", "n_followers", (F.col("n_followers") / F.col("n_buyers")).alias("share"))


def _itemsets(steps: DataFrame, least: int, max_items: int) -> tuple[DataFrame, DataFrame]:
    """Products that ``least`` customers buy together: ``id, items, size, freq``, and where: ``customer, time, id``.

    ``steps`` has no product with fewer customers. Where itemsets of ``max_items`` are bought is left out.
    """
    held, found, places = steps.select("customer", "time", F.array("product").alias("items")), None, None
    for size in range(1, max_items + 1):
        counts = held.select("items", "customer").distinct().groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
        counts = counts.where(F.col("freq") >= least)
        # The checkpoint fixes the numbers.
        counts = counts.select((F.monotonically_increasing_id() * max_items + size - 1).alias("id"), "items", F.lit(size).alias("size"), "freq").checkpoint()
        found = counts if found is None else found.union(counts)
        if size == max_items or counts.isEmpty():
            break
        held = held.join(counts.select("items", "id"), "items").checkpoint()
        here = held.select("customer", "time", "id")
        places = here if places is None else places.union(here)
        wider = held.drop("id").join(steps, ["customer", "time"]).where(F.col("product") > F.element_at("items", -1))
        held = wider.select("customer", "time", F.concat("items", F.array("product")).alias("items"))
    return found, places


def timed_patterns(purchases: DataFrame, max_days: int = 60, min_support: float = 0.02, max_items: int = 3) -> DataFrame:
    """``sequence, freq``: products bought step by step, each step at most ``max_days`` after the last.

    Purchases of a customer at one time are a step. A customer has a pattern when
    its itemsets lie in successive, not necessarily neighbouring steps that keep
    the time limit; ``freq`` counts such customers, of whom there must be
    ``ceil(min_support * n)``. First come itemsets, then patterns grow by one
    itemset a round. Of the places where a customer's pattern can end only the first
    and last of each time span are kept: what follows in the same span must be later
    than the first, what follows in the next must be near enough to the last. So
    customers with very many purchases cost no more than their purchases.
    Every round ends in a checkpoint.
    """
    shared_folder(purchases.sparkSession)
    purchases = purchases.dropna(subset=["customer", "product", "time"]).select("customer", "product", "time").distinct()
    least = max(math.ceil(min_support * purchases.select("customer").distinct().count()), 1)
    steps = purchases.join(bought_by_many(purchases, least).select("product"), "product", "left_semi").checkpoint()
    itemsets, places = _itemsets(steps, least, max_items)
    found = itemsets.select(F.array("items").alias("sequence"), "freq")
    if max_items == 1:
        return found
    places = places.withColumn("span", _span("time", max_days))
    ends = [F.min("time").alias("first"), F.max("time").alias("last")]
    cells = places.groupBy("customer", "id", "span").agg(*ends).join(itemsets.select("id", "size"), "id").checkpoint()
    patterns = itemsets.select(F.col("id").alias("pattern"), F.array("items").alias("sequence"), F.col("size").alias("length"))
    states = cells.withColumnsRenamed({"id": "pattern", "size": "length"})
    gap = F.expr(f"INTERVAL '{int(max_days)}' DAY")
    while True:
        # What comes after ``after`` in a span, or until ``until`` in the next one, can follow.
        same = F.struct("span", F.col("first").alias("after"), F.lit(None).cast(states.schema["first"].dataType).alias("until"))
        next_ = F.struct((F.col("span") + 1).alias("span"), F.lit(None).cast(states.schema["first"].dataType).alias("after"), (F.col("last") + gap).alias("until"))
        open_ = states.where(F.col("length") < max_items).select("customer", "pattern", "length", F.inline(F.array(same, next_)))
        meets = (F.col("last") > F.col("after")) | (F.col("first") <= F.col("until"))
        followed = open_.join(cells, ["customer", "span"]).where((F.col("length") + F.col("size") <= max_items) & meets)
        counts = followed.select("pattern", "id", "customer").distinct().groupBy("pattern", "id").agg(F.count(F.lit(1)).alias("freq"))
        counts = counts.where(F.col("freq") >= least).join(patterns, "pattern").join(itemsets.drop("freq"), "id")
        counts = counts.select(
            "pattern", "id", "freq", F.monotonically_increasing_id().alias("longer"),
            F.concat("sequence", F.array("items")).alias("sequence"), (F.col("length") + F.col("size")).alias("length"),
        ).checkpoint()
        found = found.union(counts.select("sequence", "freq"))
        growing = counts.where(F.col("length") < max_items)
        if growing.isEmpty():
            return found
        here = open_.drop("length").join(growing.select("pattern", "id", "longer", "length"), "pattern").join(places, ["customer", "span", "id"])
        here = here.where((F.col("time") > F.col("after")) | (F.col("time") <= F.col("until")))
        states = here.groupBy("customer", F.col("longer").alias("pattern"), "span", "length").agg(*ends).checkpoint()
        patterns = growing.select(F.col("longer").alias("pattern"), "sequence", "length")
