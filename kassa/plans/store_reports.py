"""Store sales jobs: cleaning, audits and reports over ``store_lines``.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import cleaning, reports
from kassa.sources.catalog import save_table
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_database, job_folder

# Cleaned store lines in SQL: a code, and none of the out-of-scope prefixes.
CLEAN_STORE_SQL = """
SELECT * FROM store_lines
WHERE product_id IS NOT NULL
  AND NOT (starts_with(product_id, 'BT') OR starts_with(product_id, 'AEC')
        OR starts_with(product_id, 'BET') OR starts_with(product_id, 'VOLG')
        OR starts_with(product_id, 'QSC') OR starts_with(product_id, 'MAT'))
"""

# Strict day-first date: exact dd.MM.yyyy shape naming a real day.
SALE_DATE_SQL = (
    "CASE WHEN regexp_full_match(delivery_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') "
    "THEN try_strptime(delivery_date, '%d.%m.%Y')::DATE END"
)


def clean_store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned store lines: in-scope product codes only."""
    return cleaning.exclude_prefixes(read_table(spark, data_dir, "store_lines"))


def store_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the merged store table, the reconciliation total."""
    return read_table(spark, data_dir, "store_lines").selectExpr("count(1) AS n_rows")


STORE_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM store_lines"


def prefix_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lines of out-of-scope business lines, for inspection."""
    return cleaning.keep_prefixes(read_table(spark, data_dir, "store_lines"))


PREFIX_KEEP_SQL = """
SELECT * FROM store_lines
WHERE starts_with(product_id, 'BT') OR starts_with(product_id, 'AEC')
   OR starts_with(product_id, 'BET') OR starts_with(product_id, 'VOLG')
   OR starts_with(product_id, 'QSC') OR starts_with(product_id, 'MAT')
"""


def prefix_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean store sales: drop out-of-scope business lines and lines without a code."""
    return clean_store_lines(spark, data_dir)


PREFIX_EXCLUDE_SQL = CLEAN_STORE_SQL


def prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per excluded prefix, for missing codes and for kept lines, in one pass."""
    return cleaning.prefix_audit(read_table(spark, data_dir, "store_lines"))


PREFIX_AUDIT_SQL = """
WITH b AS (
  SELECT CASE
    WHEN product_id IS NULL THEN 'NULL'
    WHEN starts_with(product_id, 'BT') THEN 'BT'
    WHEN starts_with(product_id, 'AEC') THEN 'AEC'
    WHEN starts_with(product_id, 'BET') THEN 'BET'
    WHEN starts_with(product_id, 'VOLG') THEN 'VOLG'
    WHEN starts_with(product_id, 'QSC') THEN 'QSC'
    WHEN starts_with(product_id, 'MAT') THEN 'MAT'
    ELSE 'kept' END AS bucket
  FROM store_lines),
names(bucket) AS (VALUES ('BT'), ('AEC'), ('BET'), ('VOLG'), ('QSC'), ('MAT'), ('NULL'), ('kept'))
SELECT names.bucket, count(b.bucket)::BIGINT AS n_rows
FROM names LEFT JOIN b ON b.bucket = names.bucket
GROUP BY names.bucket
"""


def clean_leftover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned store lines; fails when an excluded line is left."""
    return cleaning.assert_clean(clean_store_lines(spark, data_dir))


CLEAN_LEFTOVER_CHECK_SQL = f"""
SELECT count(*)::BIGINT AS n_clean,
       count(*) FILTER (WHERE product_id IS NULL OR starts_with(product_id, 'BT')
         OR starts_with(product_id, 'AEC') OR starts_with(product_id, 'BET')
         OR starts_with(product_id, 'VOLG') OR starts_with(product_id, 'QSC')
         OR starts_with(product_id, 'MAT'))::BIGINT AS n_leftover
FROM ({CLEAN_STORE_SQL})
"""


def sales_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` cleaned store lines in ascending order of all columns."""
    return cleaning.preview(clean_store_lines(spark, data_dir), n)


SALES_PREVIEW_SQL = f"""
SELECT * FROM ({CLEAN_STORE_SQL})
ORDER BY receipt_id, delivery_date, product_id, product_name, store_id, store_name,
         quantity, gross_price, supplier_product_no, unit, source_file NULLS FIRST
LIMIT 20
"""


def receipt_reuse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt numbers used by more than one store."""
    return cleaning.receipt_reuse(read_table(spark, data_dir, "store_lines"))


RECEIPT_REUSE_CHECK_SQL = """
SELECT receipt_id, count(DISTINCT store_id)::BIGINT AS n_stores, count(*)::BIGINT AS n_lines
FROM store_lines GROUP BY receipt_id HAVING count(DISTINCT store_id) >= 2
"""


def store_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines per store export file."""
    return cleaning.repeat_audit(read_table(spark, data_dir, "store_lines"))


_TEN = (
    "receipt_id, delivery_date, product_id, product_name, store_id, store_name, "
    "quantity, gross_price, supplier_product_no, unit"
)

STORE_REPEAT_AUDIT_SQL = f"""
WITH d AS (SELECT {_TEN}, source_file, count(*) AS n FROM store_lines GROUP BY ALL),
k AS (SELECT {_TEN}, count(*) AS n_files FROM d GROUP BY ALL)
SELECT d.source_file, sum(d.n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       count(*) FILTER (WHERE k.n_files > 1)::BIGINT AS n_shared
FROM d JOIN k ON
  d.receipt_id IS NOT DISTINCT FROM k.receipt_id AND d.delivery_date IS NOT DISTINCT FROM k.delivery_date
  AND d.product_id IS NOT DISTINCT FROM k.product_id AND d.product_name IS NOT DISTINCT FROM k.product_name
  AND d.store_id IS NOT DISTINCT FROM k.store_id AND d.store_name IS NOT DISTINCT FROM k.store_name
  AND d.quantity IS NOT DISTINCT FROM k.quantity AND d.gross_price IS NOT DISTINCT FROM k.gross_price
  AND d.supplier_product_no IS NOT DISTINCT FROM k.supplier_product_no AND d.unit IS NOT DISTINCT FROM k.unit
GROUP BY d.source_file
"""


def store_shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type of every data column and the row count, per export file."""
    from kassa.sources import schemas

    return cleaning.profile(read_table(spark, data_dir, "store_lines"), "source_file", schemas.STORE_LINES)


# Declared type of every data column of a store export file.
STORE_SHARD_PROFILE_SQL = """
WITH c AS (SELECT source_file AS source, count(*)::BIGINT AS n_rows FROM store_lines GROUP BY source_file),
cols(column_name, data_type) AS (VALUES
  ('receipt_id', 'bigint'), ('delivery_date', 'string'), ('product_id', 'string'), ('product_name', 'string'),
  ('store_id', 'string'), ('store_name', 'string'), ('quantity', 'decimal(18,3)'),
  ('gross_price', 'decimal(18,2)'), ('supplier_product_no', 'string'), ('unit', 'string'))
SELECT c.source, cols.column_name, cols.data_type, c.n_rows FROM c CROSS JOIN cols
"""


def store_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lines whose delivery date is missing or not a real dd.MM.yyyy day."""
    valid, quarantined = cleaning.split_by_date(read_table(spark, data_dir, "store_lines"))
    database = job_database(spark, "store_dates", job_folder(spark, "store_date_quarantine"))
    save_table(valid, f"{database}.store_lines_dated")
    save_table(quarantined, f"{database}.store_lines_quarantine")
    return spark.table(f"{database}.store_lines_quarantine")


STORE_DATE_QUARANTINE_SQL = f"SELECT * FROM store_lines WHERE ({SALE_DATE_SQL}) IS NULL"


def store_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-only store revenue per product, 2 places, highest first."""
    return reports.store_product_revenue(clean_store_lines(spark, data_dir), scale=2)


STORE_PRODUCT_REVENUE_SQL = f"""
SELECT product_id, min(product_name) AS product_name,
       round(sum(gross_price), 2)::DECIMAL(28,2) AS revenue
FROM ({CLEAN_STORE_SQL}) GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id
"""


def store_product_revenue_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-only store revenue per product in whole units, highest unrounded sum first."""
    return reports.store_product_revenue(clean_store_lines(spark, data_dir), scale=0)


STORE_PRODUCT_REVENUE_WHOLE_SQL = f"""
SELECT product_id, min(product_name) AS product_name,
       round(sum(gross_price), 0)::DECIMAL(28,0) AS revenue
FROM ({CLEAN_STORE_SQL}) GROUP BY product_id
ORDER BY sum(gross_price) DESC NULLS LAST, product_id
"""


def store_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` in-scope products with the highest store revenue."""
    return reports.top_products(clean_store_lines(spark, data_dir), n)


STORE_TOP_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT product_id, min(product_name) AS product_name,
         round(sum(gross_price), 2)::DECIMAL(28,2) AS revenue
  FROM ({CLEAN_STORE_SQL}) GROUP BY product_id HAVING sum(gross_price) IS NOT NULL)
SELECT (row_number() OVER (ORDER BY revenue DESC, product_id))::INTEGER AS rank,
       product_id, product_name, revenue
FROM r ORDER BY revenue DESC, product_id LIMIT 10
"""


def store_product_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue per product as quantity times price."""
    return reports.product_line_revenue(clean_store_lines(spark, data_dir))


STORE_PRODUCT_LINE_REVENUE_SQL = f"""
SELECT product_id, min(product_name) AS product_name,
       round(sum(quantity * gross_price), 2)::DECIMAL(38,2) AS revenue
FROM ({CLEAN_STORE_SQL}) GROUP BY product_id
"""


def store_revenue_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue per store location name, whole units, highest first."""
    return reports.store_revenue_by_name(clean_store_lines(spark, data_dir))


STORE_REVENUE_BY_NAME_SQL = f"""
SELECT store_name, round(sum(gross_price), 0)::DECIMAL(18,0) AS revenue
FROM ({CLEAN_STORE_SQL}) GROUP BY store_name
ORDER BY revenue DESC NULLS LAST, store_name
"""


def store_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per day and product, newest day first."""
    return reports.daily_units(clean_store_lines(spark, data_dir))


STORE_DAILY_UNITS_SQL = f"""
SELECT {SALE_DATE_SQL} AS sale_date, product_id,
       sum(quantity)::DECIMAL(28,3) AS units, min(product_name) AS product_name
FROM ({CLEAN_STORE_SQL}) GROUP BY ALL
ORDER BY sale_date DESC NULLS LAST, product_id
"""


def store_daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per day and product, highest revenue first."""
    return reports.daily_product_sales(clean_store_lines(spark, data_dir))


STORE_DAILY_PRODUCT_SALES_SQL = f"""
SELECT {SALE_DATE_SQL} AS sale_date, product_id,
       sum(gross_price)::DECIMAL(28,2) AS revenue, sum(quantity)::DECIMAL(28,3) AS units,
       min(product_name) AS product_name
FROM ({CLEAN_STORE_SQL}) GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, sale_date, product_id
"""


def store_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total, distinct products and store names, and line count of cleaned sales."""
    return reports.revenue_audit(clean_store_lines(spark, data_dir))


STORE_REVENUE_AUDIT_SQL = f"""
SELECT sum(gross_price)::DECIMAL(28,2) AS total_revenue,
       count(DISTINCT product_id)::BIGINT AS n_products,
       count(DISTINCT store_name)::BIGINT AS n_stores, count(*)::BIGINT AS n_lines
FROM ({CLEAN_STORE_SQL})
"""


def store_daily_receipts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct receipts per store and day, with a fixed-size sketch per group."""
    return reports.daily_receipts_estimate(clean_store_lines(spark, data_dir))


def unit_base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per base unit for each product and unit label."""
    return reports.unit_base_prices(
        clean_store_lines(spark, data_dir), read_table(spark, data_dir, "unit_factors")
    )


UNIT_BASE_PRICES_SQL = f"""
SELECT s.product_id, s.unit, max(u.factor) AS factor,
       sum(s.quantity * u.factor)::DECIMAL(38,3) AS base_units,
       sum(s.gross_price)::DECIMAL(28,2) AS revenue,
       CASE WHEN sum(s.quantity * u.factor) <> 0
            THEN sum(s.gross_price)::DOUBLE / sum(s.quantity * u.factor)::DOUBLE END AS price_per_base_unit
FROM ({CLEAN_STORE_SQL}) s LEFT JOIN unit_factors u ON s.unit = u.unit
GROUP BY s.product_id, s.unit
"""


def daily_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product for the seven days after the last sale day (weekday profile)."""
    from kassa.operators import forecast

    return forecast.weekday_profile_forecast(reports.daily_units(clean_store_lines(spark, data_dir)))


def store_price_outliers(spark: SparkSession, data_dir: str, factor: int = 50) -> DataFrame:
    """Store lines priced at ``factor`` times their product's median price or more.

    The export sometimes books a price 1000 times too high. Of two middle
    prices the lower one is the median; it is added as ``typical_price``.
    """
    lines = read_table(spark, data_dir, "store_lines")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gross_price)").cast("decimal(18,2)")
    typical = lines.where("gross_price IS NOT NULL").groupBy("product_id").agg(median.alias("typical_price"))
    typical = typical.where("typical_price > 0")
    flagged = lines.join(typical, "product_id").where(F.col("gross_price") >= factor * F.col("typical_price"))
    return flagged.select(*lines.columns, "typical_price")


STORE_PRICE_OUTLIERS_SQL = """
SELECT s.*, t.typical_price FROM store_lines s JOIN (
  SELECT product_id, quantile_disc(gross_price, 0.5) AS typical_price
  FROM store_lines WHERE gross_price IS NOT NULL GROUP BY product_id) t USING (product_id)
WHERE t.typical_price > 0 AND s.gross_price >= 50 * t.typical_price
"""


def unusual_bookings(spark: SparkSession, data_dir: str, factor: int = 10, min_days: int = 10) -> DataFrame:
    """Days on which a product earned ``factor`` times its usual revenue for that weekday, or more.

    The usual revenue is the median over all such weekdays with sales, of which
    there must be ``min_days``.
    """
    return reports.unusual_days(clean_store_lines(spark, data_dir), factor, min_days)


UNUSUAL_BOOKINGS_SQL = f"""
WITH d AS (
  SELECT product_id, {SALE_DATE_SQL} AS sale_date, sum(gross_price)::DECIMAL(28,2) AS revenue
  FROM ({CLEAN_STORE_SQL}) WHERE gross_price IS NOT NULL AND ({SALE_DATE_SQL}) IS NOT NULL GROUP BY ALL),
u AS (
  SELECT product_id, dayofweek(sale_date) AS weekday, quantile_disc(revenue, 0.5) AS usual_revenue, count(*) AS n_days
  FROM d GROUP BY ALL)
SELECT product_id, sale_date, revenue, usual_revenue, n_days::BIGINT AS n_days
FROM d JOIN u USING (product_id)
WHERE weekday = dayofweek(sale_date) AND usual_revenue > 0 AND n_days >= 10 AND revenue >= 10 * usual_revenue
"""
