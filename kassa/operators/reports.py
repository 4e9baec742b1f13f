"""Sales reports of the store and web channels.

Money and quantities stay decimal from the scan to the result: sums are
exact, and rounding is half up on the final decimal. Product labels are the
smallest label a group holds, so reruns give the same label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kassa.functions.dates import calendar_day, parse_day_first


#: Lines of one product, of each channel, that :func:`channel_join` pairs in one block, about.
LINES_TOGETHER = 500


def _round(c: Column, scale: int, precision: int = 28) -> Column:
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def sums_with_label(
    df: DataFrame,
    keys: list[str],
    label: str,
    sums: dict[str, Column],
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Exact sums per group plus the group's smallest non-NULL label.

    Spark aggregates ``min`` of a string by sorting every input row. Summing
    per (group, label) first keeps the pass over the raw rows in hash
    aggregation with map-side combining; the smallest label is then taken
    over that much smaller result. ``types`` casts the merged sums back to
    the precision a single sum would have.
    """
    types = types or {}
    first = df.groupBy(*keys, label).agg(*[F.sum(e).alias(n) for n, e in sums.items()])
    out = first.groupBy(*keys).agg(
        F.min(label).alias(label), *[F.sum(n).alias(n) for n in sums]
    )
    for n, t in types.items():
        out = out.withColumn(n, F.col(n).cast(t))
    return out


def product_revenue(
    lines: DataFrame,
    revenue: Column | None = None,
    scale: int = 2,
    product: str = "product_id",
    label: str = "product_name",
) -> DataFrame:
    """Revenue per product, rounded half up to ``scale`` places, with a label.

    ``revenue`` defaults to the price column alone (the store reports book the
    price of a line as its revenue); pass ``quantity * gross_price`` for line
    revenue. ``revenue_exact`` keeps the unrounded sum for ordering.
    """
    rev = F.col("gross_price") if revenue is None else revenue
    return sums_with_label(lines, [product], label, {"revenue_exact": rev}).withColumn(
        "revenue", _round(F.col("revenue_exact"), scale)
    )


def store_product_revenue(lines: DataFrame, scale: int = 2) -> DataFrame:
    """Price-only store revenue per product, highest first, ties by code.

    With ``scale=2`` the rounded revenue orders the rows; with ``scale=0`` the
    unrounded sum does, as whole-unit reports round only for display.
    """
    r = product_revenue(lines, scale=scale)
    key = F.col("revenue") if scale > 0 else F.col("revenue_exact")
    return r.orderBy(key.desc(), F.col("product_id")).select("product_id", "product_name", "revenue")


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest price-only revenue, ranked 1 to ``n``.

    Products without any price are left out. Sort plus limit runs as a
    per-partition top-``n`` followed by one small merge, never a full sort.
    """
    r = product_revenue(lines).filter(F.col("revenue").isNotNull())
    top = r.orderBy(F.col("revenue").desc(), F.col("product_id")).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "product_name", "revenue"
    )


def product_line_revenue(lines: DataFrame) -> DataFrame:
    """Store revenue per product as the exact sum of quantity times price, 2 places."""
    rev = F.col("quantity") * F.col("gross_price")
    r = product_revenue(lines, revenue=rev, scale=2)
    return r.select("product_id", "product_name", _round(F.col("revenue_exact"), 2, 38).alias("revenue"))


def store_revenue_by_name(lines: DataFrame) -> DataFrame:
    """Price-only revenue per store name as stored, whole units, highest first."""
    return (
        lines.groupBy("store_name")
        .agg(F.sum("gross_price").alias("exact"))
        .select("store_name", _round(F.col("exact"), 0, 18).alias("revenue"))
        .orderBy(F.col("revenue").desc(), "store_name")
    )


def daily_units(lines: DataFrame) -> DataFrame:
    """Units per sale day and product, newest day first; invalid dates form a NULL day."""
    dated = lines.withColumn("sale_date", parse_day_first("delivery_date"))
    return (
        sums_with_label(
            dated, ["sale_date", "product_id"], "product_name", {"units": F.col("quantity")}, {"units": "decimal(28,3)"}
        )
        .select("sale_date", "product_id", "units", "product_name")
        .orderBy(F.col("sale_date").desc(), "product_id")
    )


def daily_product_sales(lines: DataFrame) -> DataFrame:
    """Price-only revenue and units per sale day and product, highest revenue first."""
    dated = lines.withColumn("sale_date", parse_day_first("delivery_date"))
    return (
        sums_with_label(
            dated,
            ["sale_date", "product_id"],
            "product_name",
            {"revenue": F.col("gross_price"), "units": F.col("quantity")},
            {"revenue": "decimal(28,2)", "units": "decimal(28,3)"},
        )
        .select("sale_date", "product_id", "revenue", "units", "product_name")
        .orderBy(F.col("revenue").desc(), "sale_date", "product_id")
    )


def unusual_days(lines: DataFrame, factor: int = 10, min_days: int = 10) -> DataFrame:
    """Days whose revenue of a product is at least ``factor`` times the median of that weekday.

    The lines are summed to one row per product and day first. A weekday's days
    are few however many lines there are, so their median is taken exactly; of
    two middle ones it is the lower. Lines without a price or a real date are left
    out, and so are medians of zero or less or of fewer than ``min_days`` days.
    """
    days = lines.where("gross_price IS NOT NULL").groupBy("product_id", parse_day_first("delivery_date").alias("sale_date"))
    days = days.agg(F.sum("gross_price").cast("decimal(28,2)").alias("revenue")).where("sale_date IS NOT NULL")
    days = days.withColumn("_weekday", F.dayofweek("sale_date"))
    usual = days.groupBy("product_id", "_weekday").agg(F.array_sort(F.collect_list("revenue")).alias("_all"))
    usual = usual.select("product_id", "_weekday", F.size("_all").cast("bigint").alias("n_days"), F.expr("_all[(size(_all) - 1) div 2]").alias("usual_revenue"))
    found = days.join(usual.where((F.col("n_days") >= min_days) & (F.col("usual_revenue") > 0)), ["product_id", "_weekday"])
    found = found.where(F.col("revenue") >= factor * F.col("usual_revenue"))
    return found.select("product_id", "sale_date", "revenue", "usual_revenue", "n_days")


def revenue_audit(lines: DataFrame) -> DataFrame:
    """One row: grand total of prices, distinct products and store names, line count."""
    return lines.agg(
        F.sum("gross_price").alias("total_revenue"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("store_name").alias("n_stores"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def daily_receipts_estimate(lines: DataFrame, log2_cells: int = 14) -> DataFrame:
    """Estimated distinct receipts per store and day.

    One sketch per group, merged across tasks; small groups are counted
    exactly, and the error of large ones is about 1 % with 2^14 cells.
    """
    return lines.groupBy("store_id", parse_day_first("delivery_date").alias("sale_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("receipt_id", F.lit(log2_cells))).cast("double").alias("n_receipts_est")
    )


def unit_base_prices(lines: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Revenue per base unit for each product and unit label.

    A line's quantity is scaled by the pack factor of its unit label (exact
    match, case and blanks included).
    """
    factors = unit_factors.select("unit", "factor")
    joined = lines.join(factors, "unit", "left")
    return (
        joined.groupBy("product_id", "unit")
        .agg(
            F.max("factor").alias("factor"),
            F.sum(F.col("quantity") * F.col("factor")).alias("base_units"),
            F.sum("gross_price").alias("revenue"),
        )
        .withColumn(
            "price_per_base_unit",
            F.when(
                F.col("base_units") != 0,
                F.col("revenue").cast("double") / F.col("base_units").cast("double"),
            ),
        )
        .select(
            "product_id",
            "unit",
            "factor",
            F.col("base_units").cast("decimal(38,3)").alias("base_units"),
            "revenue",
            "price_per_base_unit",
        )
    )


# Web channel ---------------------------------------------------------------


def delivery_counts(web: DataFrame) -> DataFrame:
    """Lines per delivery method as stored, most used first."""
    return (
        web.groupBy("delivery_method")
        .agg(F.count(F.lit(1)).alias("n_deliveries"))
        .orderBy(F.col("n_deliveries").desc(), "delivery_method")
    )


def total_revenue(web: DataFrame) -> DataFrame:
    """Total line revenue, rounded half up to 2 places."""
    return web.agg(_round(F.sum("line_revenue"), 2).alias("revenue"))


def web_product_sales(web: DataFrame, with_name: bool = False) -> DataFrame:
    """Revenue (2 places), units and record count (or label) per web product id."""
    if with_name:
        grouped = sums_with_label(
            web, ["product_id"], "product_name", {"revenue": F.col("line_revenue"), "units": F.col("quantity")},
            {"units": "decimal(28,3)"},
        ).select("product_id", _round(F.col("revenue"), 2).alias("revenue"), "units", "product_name")
    else:
        grouped = web.groupBy("product_id").agg(
            _round(F.sum("line_revenue"), 2).alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count("product_id").alias("n_records"),
        )
    return grouped.orderBy(F.col("revenue").desc(), "product_id")


def web_daily_sales(web: DataFrame) -> DataFrame:
    """Revenue (2 places), units and record count per order day; no gap filling."""
    return (
        web.groupBy(calendar_day("order_date").alias("order_day"))
        .agg(
            _round(F.sum("line_revenue"), 2).alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count("product_id").alias("n_records"),
        )
        .orderBy(F.col("revenue").desc(), "order_day")
    )


def web_daily_product_sales(web: DataFrame) -> DataFrame:
    """Unrounded revenue and units per order day and product, highest revenue first."""
    dated = web.withColumn("order_day", calendar_day("order_date"))
    return (
        sums_with_label(
            dated,
            ["order_day", "product_id"],
            "product_name",
            {"revenue": F.col("line_revenue"), "units": F.col("quantity")},
            {"revenue": "decimal(28,2)", "units": "decimal(28,3)"},
        )
        .select("order_day", "product_id", "revenue", "units", "product_name")
        .orderBy(F.col("revenue").desc(), "order_day", "product_id")
    )


def revenue_by_region(web: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per region of the delivery postal code.

    A code listed for several places is first reduced to one region (the
    smallest), so each line is counted once. 
    """
    regions = postal_codes.groupBy("postal_code").agg(F.min("region").alias("region"))
    return (
        web.join(regions, "postal_code", "left")
        .groupBy("region")
        .agg(
            F.sum("line_revenue").alias("revenue"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )


# Both channels -------------------------------------------------------------


def channel_join(store: DataFrame, web: DataFrame) -> DataFrame:
    """Every store line paired with every web line of the same product.

    The key is the store's supplier product number against the web product
    id, compared as text. There is no date condition and no aggregation, so a
    product's output is its store lines times its web lines; summing it
    overcounts (see :func:`channel_daily_comparison`). Both sides are
    narrowed to the needed columns before the shuffle join.
    """
    s = store.filter(F.col("supplier_product_no").isNotNull()).select(
        parse_day_first("delivery_date").alias("delivery_date"),
        "product_id",
        F.col("supplier_product_no").alias("_key"),
        (F.col("quantity") * F.col("gross_price")).alias("store_revenue"),
        F.xxhash64(*store.columns).alias("_hash"),
    )
    w = web.filter(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("_key"),
        calendar_day("order_date").alias("order_date"),
        (F.col("quantity") * F.col("unit_price")).alias("web_revenue"),
        F.xxhash64(*web.columns).alias("_hash"),
    )
    # The pairs of a product form a grid of store and web lines, which is cut into blocks. A line goes to all blocks of its row or column.
    blocks = [F.ceil(F.count(F.lit(1)) / LINES_TOGETHER).cast("int").alias(c) for c in ("_rows", "_columns")]
    grid = s.groupBy("_key").agg(blocks[0]).join(w.groupBy("_key").agg(blocks[1]), "_key")
    every = {c: F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("_rows", "_columns")}
    s = s.join(grid, "_key").withColumn("_row", F.pmod("_hash", "_rows").cast("int")).withColumn("_column", every["_columns"])
    w = w.join(grid, "_key").withColumn("_column", F.pmod("_hash", "_columns").cast("int")).withColumn("_row", every["_rows"])
    # Neither side is small once its lines are in many blocks, though the tables may look so: they must not be broadcast.
    return s.join(w.hint("merge"), ["_key", "_row", "_column"]).select("delivery_date", "product_id", "order_date", "store_revenue", "web_revenue")


def channel_daily_comparison(store: DataFrame, web: DataFrame) -> DataFrame:
    """Store and web revenue per product key and day, each side summed first.

    Aggregating each channel to one row per (product, day) before the full
    outer join keeps the join linear and avoids the line-level overcount.
    """
    s = (
        store.filter(F.col("supplier_product_no").isNotNull())
        .withColumn("sale_date", parse_day_first("delivery_date"))
        .filter(F.col("sale_date").isNotNull())
        .groupBy(F.col("supplier_product_no").alias("product_key"), "sale_date")
        .agg(F.sum(F.col("quantity") * F.col("gross_price")).alias("store_revenue"))
    )
    w = (
        web.filter(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("product_key"), calendar_day("order_date").alias("sale_date"))
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("web_revenue"))
    )
    zero = F.lit(0).cast("decimal(38,5)")
    return s.join(w, ["product_key", "sale_date"], "full").select(
        "product_key",
        "sale_date",
        F.coalesce(F.col("store_revenue").cast("decimal(38,5)"), zero).alias("store_revenue"),
        F.coalesce(F.col("web_revenue").cast("decimal(38,5)"), zero).alias("web_revenue"),
    )


def monthly_sales(store: DataFrame, web: DataFrame) -> DataFrame:
    """Revenue and number of sales per month: of each store, the web shop and both together.

    Each comes with the revenue of the same month a year earlier. Receipts and
    orders are brought to one row each before months are summed, so a busy store
    is added up in many tasks. Store lines without a real date are left out.
    """
    store = store.select(
        F.lit("store").alias("channel"), "store_id", F.trunc(parse_day_first("delivery_date"), "month").alias("month"),
        F.col("receipt_id").alias("_sale"), F.col("gross_price").alias("_revenue"),
    ).where("month IS NOT NULL")
    web = web.select(
        F.lit("web").alias("channel"), F.lit(None).cast("string").alias("store_id"), F.trunc(calendar_day("order_date"), "month").alias("month"),
        F.col("order_id").alias("_sale"), F.col("line_revenue").alias("_revenue"),
    )
    sales = store.unionByName(web).groupBy("channel", "store_id", "month", "_sale").agg(F.sum("_revenue").alias("_revenue"))
    revenue = F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    months = sales.groupBy("channel", "store_id", "month").agg(revenue, F.count(F.lit(1)).alias("n_sales"))
    whole = months.groupBy("month").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("n_sales").alias("n_sales"))
    months = months.unionByName(whole.withColumn("channel", F.lit("all")).withColumn("store_id", F.lit(None).cast("string")))
    earlier = months.select(
        F.col("channel").alias("_channel"), F.col("store_id").alias("_store"), F.add_months("month", 12).alias("_month"),
        F.col("revenue").alias("previous_revenue"),
    )
    same = (F.col("channel") == F.col("_channel")) & F.col("store_id").eqNullSafe(F.col("_store")) & (F.col("month") == F.col("_month"))
    growth = F.when(F.col("previous_revenue") != 0, F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1)
    joined = months.join(earlier, same, "left").withColumn("growth", growth)
    return joined.select("channel", "store_id", "month", "revenue", "n_sales", "previous_revenue", "growth")
