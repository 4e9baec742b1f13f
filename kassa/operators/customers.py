"""What the purchases of web customers say about each of them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kassa.functions.dates import calendar_day
from kassa.operators.timed import bought_by_many, follow_ups

#: A customer's orders with one product are told apart up to this number.
MOST_ORDERS = 8
#: A share of few buyers says little: so many more are taken not to have followed.
OTHER_BUYERS = 30


def repurchase_rates(purchases: DataFrame, days: int = 180) -> DataFrame:
    """``n_orders, rate``: how often a product ordered so many times is ordered again in the next ``days``.

    Learned from all customers: the last ``days`` of ``purchases`` show which of
    the products bought until then were bought again.
    """
    split = purchases.agg(F.max("time")).first()[0]
    recent = F.col("time") > F.lit(split) - F.expr(f"INTERVAL '{int(days)}' DAY")
    each = purchases.groupBy("customer", "product").agg(F.count_if(~recent).alias("n"), F.max(recent).cast("int").alias("again"))
    n_orders = F.least("n", F.lit(MOST_ORDERS)).cast("int").alias("n_orders")
    return each.where("n > 0").groupBy(n_orders).agg(F.avg("again").alias("rate"))


def recommend(purchases: DataFrame, n: int = 10) -> DataFrame:
    """``customer, rank, product``: the ``n`` products that each customer will most likely buy next.

    ``purchases`` are ``customer, product, time``. Three chances are learned from
    all customers and combined: that an own product is bought again, by the number
    of orders with it; that a product follows one of the customer's products within
    90 days; and that anybody buys it. Products already bought are among those
    recommended. Every customer gets ``n`` products, or all there are; ties go by
    product id. Rows with a NULL are left out.
    """
    purchases = purchases.dropna(subset=["customer", "product", "time"]).distinct()
    own = purchases.groupBy("customer", "product").agg(F.least(F.count(F.lit(1)), F.lit(MOST_ORDERS)).cast("int").alias("n_orders"))
    customers = own.select("customer").distinct()
    total = customers.count()
    # Only as many popular products as one customer can be shown.
    popular = bought_by_many(purchases, 1).orderBy(F.desc("n_buyers"), "product").limit(n).collect()
    if not popular:
        return purchases.select("customer", F.lit(1).alias("rank"), "product")
    offers = F.array(*[F.struct(F.lit(r["product"]).alias("product"), F.lit(r["n_buyers"] / total).alias("chance")) for r in popular])
    again = own.join(F.broadcast(repurchase_rates(purchases)), "n_orders", "left")
    again = again.select("customer", "product", F.coalesce("rate", F.lit(0.0)).alias("chance"))
    next_ = follow_ups(purchases).where("product != next_product").select(
        "product", "next_product", (F.col("n_followers") / (F.col("n_buyers") + OTHER_BUYERS)).alias("share")
    )
    related = own.join(next_, "product").groupBy("customer", "next_product").agg(F.max("share").alias("chance"))
    chances = again.union(related).union(customers.select("customer", F.inline(offers)))
    # The chance that at least one of the reasons holds, but for very sure ones.
    missed = F.sum(F.log(1 - F.least("chance", F.lit(0.999))))
    scores = chances.groupBy("customer", "product").agg(F.round(missed, 9).alias("missed"))
    rank = F.row_number().over(Window.partitionBy("customer").orderBy("missed", "product"))
    return scores.select("customer", rank.alias("rank"), "product").where(F.col("rank") <= n)


def recommendation_hits(recommended: DataFrame, later: DataFrame, top: int = 3) -> DataFrame:
    """``n_scored, n_hits``: customers with ``later`` purchases, and those who bought one of their ``top`` products."""
    bought = later.select("customer", "product").distinct()
    first = recommended.where(F.col("rank") <= top).join(bought.withColumn("_hit", F.lit(1)), ["customer", "product"], "left")
    scored = first.join(bought.select("customer").distinct(), "customer", "left_semi")
    hits = scored.groupBy("customer").agg(F.max("_hit").alias("_hit"))
    return hits.agg(F.count(F.lit(1)).alias("n_scored"), F.count("_hit").alias("n_hits"))


def customer_measures(lines: DataFrame) -> DataFrame:
    """``customer_id, recency_days, n_orders, revenue`` of each customer, from current web order lines.

    Recency is counted up to the latest order of anybody. Orders are added up
    first, so a customer with very many lines is spread over tasks.
    """
    last = lines.agg(F.max(calendar_day("order_date"))).first()[0]
    orders = lines.where("customer_id IS NOT NULL").groupBy("customer_id", "order_id")
    orders = orders.agg(F.max(calendar_day("order_date")).alias("_day"), F.sum("line_revenue").alias("_revenue"))
    return orders.groupBy("customer_id").agg(
        F.date_diff(F.lit(last).cast("date"), F.max("_day")).alias("recency_days"),
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def segment_customers(measures: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """``measures`` with ``segment``, 1 to ``k``: customers who are alike in all three.

    Each measure is taken as its logarithm and in units of its spread, so that a
    few very large customers do not decide the groups. A measure that never varies
    is left out; if none varies, all customers are one segment.
    """
    names = ["recency_days", "n_orders", "revenue"]
    logs = measures.select("*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}") for c in names])
    spread = logs.agg(*[F.stddev_pop(f"_{c}").alias(c) for c in names]).first().asDict()
    used = [c for c in names if spread[c]]
    if not used:
        return measures.withColumn("segment", F.lit(1))
    scaled = logs.select(*measures.columns, *[(F.col(f"_{c}") / spread[c]).alias(f"_{c}") for c in used])
    points = VectorAssembler(inputCols=[f"_{c}" for c in used], outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, maxIter=50).fit(points)
    return model.transform(points).select(*measures.columns, (F.col("prediction") + 1).cast("int").alias("segment"))
