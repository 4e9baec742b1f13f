"""Products as the sales lines describe them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.codes import plain_number


def most_frequent(rows: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """For each key the most frequent value of every column in ``values``, NULLs aside.

    Among equally frequent values it is the smallest; without any it is NULL.
    Equal rows are counted first, before anything is shuffled, so a key with very
    many rows costs no more than its different values.
    """
    names = list(values)
    counted = rows.select(*keys, *[v.alias(f"_{n}") for n, v in values.items()]).groupBy(*keys, *[f"_{n}" for n in names])
    counted = counted.agg(F.count(F.lit(1)).alias("_n"))
    votes = F.array(*[F.struct(F.lit(n).alias("column"), F.col(f"_{n}").cast("string").alias("value")) for n in names])
    votes = counted.select(*keys, "_n", F.inline(votes)).groupBy(*keys, "column", "value").agg(F.sum("_n").alias("_n"))
    ranked = F.struct((-F.col("_n")).alias("n"), F.col("value").alias("value"))
    return votes.groupBy(*keys).agg(
        *[F.min(F.when((F.col("column") == n) & F.col("value").isNotNull(), ranked))["value"].alias(n) for n in names]
    )


def product_master(store: DataFrame, web: DataFrame) -> DataFrame:
    """One row per product code of the store lines: how it is usually labelled, and whether the web shop sells it."""
    products = most_frequent(
        store,
        ["product_id"],
        {"product_name": F.col("product_name"), "unit": F.col("unit"), "product_key": plain_number("supplier_product_no")},
    )
    online = web.where("product_id IS NOT NULL").select(plain_number("product_id").alias("product_key"), F.lit(True).alias("_online"))
    return products.join(online.distinct(), "product_key", "left").select(
        "product_id",
        F.regexp_extract("product_id", "^[A-Za-z]*", 0).alias("business_line"),
        "product_name",
        "unit",
        "product_key",
        F.coalesce("_online", F.lit(False)).alias("sold_online"),
    )


#: Width of a price class in logarithms: prices of the same article differ by a few percent between the channels.
PRICE_STEP = 0.2


def _labels_and_price(lines: DataFrame, key: Column, price: Column) -> DataFrame:
    """``key, label, price``: each label of a product, without case and outer blanks, and the product's median unit price."""
    lines = lines.select(key.alias("key"), F.trim(F.lower("product_name")).alias("label"), price.cast("double").alias("_price"))
    lines = lines.where("key IS NOT NULL")
    prices = lines.where("_price > 0").groupBy("key").agg(F.median("_price").alias("price"))
    return lines.where("label IS NOT NULL").select("key", "label").distinct().join(prices, "key")


def match_products(store: DataFrame, web: DataFrame) -> DataFrame:
    """``product_id, matched_number``: the web product that a store product most likely is.

    The supplier's number is not looked at. Products are compared when they share a
    label and their unit prices are close; the closest price decides, then the
    smallest number. Only neighbouring price classes of a label meet, so a label of
    very many products does not pair them all. Products without a match are left out.
    """
    unit_price = F.when(F.col("quantity") > 0, F.col("gross_price") / F.col("quantity"))
    shop = _labels_and_price(store, F.col("product_id"), unit_price)
    online = _labels_and_price(web, plain_number("product_id"), F.col("unit_price"))
    step = F.floor(F.log("price") / PRICE_STEP)
    shop = shop.select(F.col("key").alias("product_id"), "label", F.log("price").alias("_log"), F.explode(F.array(step - 1, step, step + 1)).alias("_step"))
    online = online.select(F.col("key").alias("number"), "label", F.log("price").alias("_other"), step.alias("_step"))
    pairs = shop.join(online, ["label", "_step"]).withColumn("far", F.round(F.abs(F.col("_log") - F.col("_other")), 9)).where(F.col("far") <= PRICE_STEP)
    return pairs.groupBy("product_id").agg(F.min(F.struct("far", "number"))["number"].alias("matched_number"))
