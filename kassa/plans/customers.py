"""Web customers: what they buy next, which products to offer, and who is alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.codes import plain_number
from kassa.operators import customers, timed
from kassa.plans.channels import CURRENT_WEB_SQL, current_web_lines, plain_number_sql
from kassa.sources.catalog import save_table
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_database, job_folder


def web_purchases(spark: SparkSession, data_dir: str, plain: bool = True) -> DataFrame:
    """``customer, product, time`` of the web order lines; ``plain`` product numbers have no leading zeros."""
    product = plain_number("product_id") if plain else F.col("product_id")
    web = read_table(spark, data_dir, "web_lines").where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    return web.select(F.col("customer_id").alias("customer"), product.alias("product"), F.col("order_date").alias("time"))


def follow_up_purchases(spark: SparkSession, data_dir: str, max_days: int = 90) -> DataFrame:
    """What web customers order within ``max_days`` after buying a product."""
    found = timed.follow_ups(web_purchases(spark, data_dir), max_days)
    return found.select(F.col("product").alias("product_id"), F.col("next_product").alias("next_product_id"), "n_buyers", "n_followers", "share")


FOLLOW_UP_PURCHASES_SQL = f"""
WITH p AS (
  SELECT DISTINCT customer_id, {plain_number_sql('product_id')} AS product, order_date
  FROM web_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT greatest(ceil(0.005::DOUBLE * count(DISTINCT customer_id)), 1) AS least FROM p),
b AS (SELECT product, count(DISTINCT customer_id) AS n_buyers FROM p GROUP BY product),
f AS (
  SELECT a.product AS product_id, b.product AS next_product_id, count(DISTINCT a.customer_id)::BIGINT AS n_followers
  FROM p a JOIN p b ON a.customer_id = b.customer_id AND b.order_date > a.order_date AND b.order_date <= a.order_date + INTERVAL 2160 HOUR
  GROUP BY ALL)
SELECT product_id, next_product_id, n_buyers::BIGINT AS n_buyers, n_followers, n_followers / n_buyers AS share
FROM f JOIN b ON b.product = f.product_id, n WHERE n_followers >= n.least
"""


def timed_purchase_patterns(spark: SparkSession, data_dir: str, max_days: int = 60) -> DataFrame:
    """Products that web customers buy one after the other, each at most ``max_days`` after the last."""
    return timed.timed_patterns(web_purchases(spark, data_dir), max_days)


def customer_recommendations(spark: SparkSession, data_dir: str, cutoff: str = "2018-07-01") -> DataFrame:
    """Ten products for each web customer, learned from the purchases before ``cutoff``.

    Saves the lists as ``recommendations``, and as ``recommendation_hits`` how many
    customers with later purchases bought one of their first three products.
    """
    database = job_database(spark, "recommendations", job_folder(spark, "customer_recommendations"))
    purchases = web_purchases(spark, data_dir, plain=False)
    day = F.lit(cutoff).cast("timestamp_ntz")
    lists = spark.table(save_table(customers.recommend(purchases.where(F.col("time") < day)), f"{database}.recommendations"))
    save_table(customers.recommendation_hits(lists, purchases.where(F.col("time") >= day)), f"{database}.recommendation_hits")
    return lists.select(F.col("customer").alias("customer_id"), "rank", F.col("product").alias("product_id"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of web customers by how recently, how often and for how much they buy."""
    measures = customers.customer_measures(current_web_lines(read_table(spark, data_dir, "web_lines")))
    return customers.segment_customers(measures)


# The measures behind the segments.
CUSTOMER_MEASURES_SQL = f"""
WITH l AS ({CURRENT_WEB_SQL})
SELECT customer_id, date_diff('day', max(order_date)::DATE, (SELECT max(order_date)::DATE FROM l))::INT AS recency_days,
       count(DISTINCT order_id)::BIGINT AS n_orders, coalesce(sum(line_revenue), 0)::DECIMAL(28,2) AS revenue
FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
