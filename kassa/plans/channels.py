"""Tables and reports that bring the stores and the web shop together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.codes import plain_number
from kassa.functions.dates import calendar_day, parse_day_first
from kassa.operators import cleaning, products, reports, versions
from kassa.plans.store_reports import CLEAN_STORE_SQL, SALE_DATE_SQL, clean_store_lines
from kassa.sources.catalog import save_table
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_database, job_folder

# Current web order lines in SQL: the version of each line that arrived last.
CURRENT_WEB_SQL = """
SELECT * FROM web_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY received_at DESC) = 1
"""


def plain_number_sql(column: str) -> str:
    """A number of digits only without its leading zeros; other text as it is."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN regexp_replace({column}, '^0+([0-9])', '\\1') ELSE {column} END"


def current_web_lines(web: DataFrame) -> DataFrame:
    """The version of each web order line that arrived last."""
    return versions.latest(web, ["order_id", "line_no"], "received_at")


def save_sales_facts(spark: SparkSession, store: DataFrame, web: DataFrame, database: str) -> DataFrame:
    """Save ``sales_facts``: the sales of both channels with common columns.

    Store lines without a real date go to ``sales_facts_undated`` instead. Both
    tables are replaced, so a rerun adds nothing.
    """
    dated, undated = cleaning.split_by_date(cleaning.exclude_prefixes(store))
    save_table(undated, f"{database}.sales_facts_undated")
    stores = dated.select(
        F.lit("store").alias("channel"),
        F.col("receipt_id").alias("document_id"),
        parse_day_first("delivery_date").alias("sale_date"),
        "product_id",
        plain_number("supplier_product_no").alias("product_key"),
        "quantity",
        F.col("gross_price").alias("revenue"),
    )
    online = current_web_lines(web).select(
        F.lit("web").alias("channel"),
        F.col("order_id").alias("document_id"),
        calendar_day("order_date").alias("sale_date"),
        "product_id",
        plain_number("product_id").alias("product_key"),
        "quantity",
        F.col("line_revenue").alias("revenue"),
    )
    return spark.table(save_table(stores.unionByName(online), f"{database}.sales_facts"))


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring cleaned store lines and current web order lines into one saved table."""
    database = job_database(spark, "sales_facts", job_folder(spark, "sales_fact_build"))
    return save_sales_facts(spark, read_table(spark, data_dir, "store_lines"), read_table(spark, data_dir, "web_lines"), database)


SALES_FACT_BUILD_SQL = f"""
SELECT 'store' AS channel, receipt_id AS document_id, {SALE_DATE_SQL} AS sale_date, product_id,
       {plain_number_sql('supplier_product_no')} AS product_key, quantity, gross_price AS revenue
FROM ({CLEAN_STORE_SQL}) WHERE ({SALE_DATE_SQL}) IS NOT NULL
UNION ALL
SELECT 'web', order_id, order_date::DATE, product_id, {plain_number_sql('product_id')}, quantity, line_revenue
FROM ({CURRENT_WEB_SQL})
"""


def product_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the product master: label, unit, supplier number and web sale of every product of the stores."""
    database = job_database(spark, "product_master", job_folder(spark, "product_master_build"))
    master = products.product_master(clean_store_lines(spark, data_dir), read_table(spark, data_dir, "web_lines"))
    return spark.table(save_table(master, f"{database}.product_master"))


def _most_frequent_sql(name: str, value: str) -> str:
    return f"""SELECT product_id, v AS {name} FROM (
      SELECT product_id, {value} AS v, count(*) AS n FROM ({CLEAN_STORE_SQL}) GROUP BY ALL)
    WHERE v IS NOT NULL QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, v) = 1"""


PRODUCT_MASTER_BUILD_SQL = f"""
WITH p AS (SELECT DISTINCT product_id FROM ({CLEAN_STORE_SQL})),
l AS ({_most_frequent_sql('product_name', 'product_name')}),
u AS ({_most_frequent_sql('unit', 'unit')}),
k AS ({_most_frequent_sql('product_key', plain_number_sql('supplier_product_no'))}),
o AS (SELECT DISTINCT {plain_number_sql('product_id')} AS product_key FROM web_lines)
SELECT product_id, regexp_extract(product_id, '^[A-Za-z]*') AS business_line, product_name, unit, product_key,
       product_key IS NOT NULL AND product_key IN (SELECT product_key FROM o WHERE product_key IS NOT NULL) AS sold_online
FROM p LEFT JOIN l USING (product_id) LEFT JOIN u USING (product_id) LEFT JOIN k USING (product_id)
"""


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of each store, the web shop and the whole chain, against the same month a year earlier."""
    web = current_web_lines(read_table(spark, data_dir, "web_lines"))
    return reports.monthly_sales(clean_store_lines(spark, data_dir), web)


MONTHLY_SALES_REPORT_SQL = f"""
WITH m AS (
  SELECT 'store' AS channel, store_id, date_trunc('month', {SALE_DATE_SQL})::DATE AS month,
         coalesce(sum(gross_price), 0)::DECIMAL(28,2) AS revenue, count(DISTINCT receipt_id)::BIGINT AS n_sales
  FROM ({CLEAN_STORE_SQL}) WHERE ({SALE_DATE_SQL}) IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'web', NULL, date_trunc('month', order_date)::DATE, coalesce(sum(line_revenue), 0)::DECIMAL(28,2), count(DISTINCT order_id)::BIGINT
  FROM ({CURRENT_WEB_SQL}) GROUP BY ALL),
a AS (
  SELECT * FROM m
  UNION ALL SELECT 'all', NULL, month, sum(revenue)::DECIMAL(28,2), sum(n_sales)::BIGINT FROM m GROUP BY month)
SELECT a.*, b.revenue AS previous_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue::DOUBLE / b.revenue::DOUBLE - 1 END AS growth
FROM a LEFT JOIN a b ON a.channel = b.channel AND a.store_id IS NOT DISTINCT FROM b.store_id
  AND b.month = (a.month - INTERVAL 1 YEAR)::DATE
"""


def channel_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web product each store product is, judged by labels and prices alone.

    ``known_number`` is what the lines' supplier numbers say. Saves the
    ``product_matches`` and, as ``match_quality``, how many products with a known
    web number got it, and how many of the matches that can be checked are right.
    """
    store, web = clean_store_lines(spark, data_dir), read_table(spark, data_dir, "web_lines")
    known = products.most_frequent(store, ["product_id"], {"known_number": plain_number("supplier_product_no")})
    matches = known.join(products.match_products(store, web), "product_id", "left").select("product_id", "matched_number", "known_number")
    database = job_database(spark, "product_matches", job_folder(spark, "channel_product_matches"))
    matches = spark.table(save_table(matches, f"{database}.product_matches"))
    online = web.select(plain_number("product_id").alias("known_number"), F.lit(1).alias("_online")).distinct()
    right = (F.col("matched_number") == F.col("known_number")).cast("int")
    quality = matches.where("known_number IS NOT NULL").join(online, "known_number", "left").agg(
        F.avg(F.when(F.col("_online") == 1, F.coalesce(right, F.lit(0)))).alias("share_found"), F.avg(right).alias("share_right")
    )
    save_table(quality, f"{database}.match_quality")
    return matches
