"""Basket and sequence jobs: store receipts, the online basket export and
web customers' purchase sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.dates import parse_day_first
from kassa.functions.text import format_itemset, format_rule, format_sequence
from kassa.operators import baskets, mining
from kassa.plans.store_reports import CLEAN_STORE_SQL, clean_store_lines
from kassa.sources import files
from kassa.sources.catalog import save_table
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_database, job_folder

# Parameters of the store basket analysis.
STORE_MIN_SUPPORT = 0.02
STORE_MIN_CONFIDENCE = 0.4
# Parameters of the online basket analysis.
ONLINE_MIN_SUPPORT = 0.005
ONLINE_MIN_CONFIDENCE = 0.4
# Low-support rules behind the product rule network, and its confidence cut.
NETWORK_MIN_SUPPORT = 0.003
NETWORK_MIN_CONFIDENCE = 0.01
NETWORK_CF = 0.02
# Sequential patterns of web customers.
SEQUENCE_MIN_SUPPORT = 0.2
SEQUENCE_MAX_LENGTH = 5


# Store baskets ---------------------------------------------------------------


def store_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product codes per receipt of the cleaned store sales."""
    return baskets.basket_sets(clean_store_lines(spark, data_dir), "receipt_id", "product_id")


def basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store baskets: the distinct product codes of each receipt."""
    return store_baskets(spark, data_dir)


BASKET_SETS_SQL = f"""
SELECT receipt_id, list_sort(list_distinct(list(product_id))) AS items
FROM ({CLEAN_STORE_SQL}) GROUP BY receipt_id
"""


def basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store baskets keeping every line's code, repeats included."""
    return baskets.basket_lists(clean_store_lines(spark, data_dir), "receipt_id", "product_id")


BASKET_LISTS_SQL = f"""
SELECT receipt_id, list_sort(list(product_id)) AS items
FROM ({CLEAN_STORE_SQL}) GROUP BY receipt_id
"""


def basket_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store basket as one line of space-separated product codes."""
    return baskets.basket_text(clean_store_lines(spark, data_dir), "receipt_id", "product_id")


BASKET_TEXT_SQL = f"""
SELECT receipt_id, array_to_string(list_sort(list_distinct(list(product_id))), ' ') AS products
FROM ({CLEAN_STORE_SQL}) GROUP BY receipt_id
"""


def basket_first_item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product code per receipt (the smallest), as text."""
    return baskets.basket_text(clean_store_lines(spark, data_dir), "receipt_id", "product_id", first_only=True)


BASKET_FIRST_ITEM_TEXT_SQL = f"""
SELECT receipt_id, min(product_id) AS products FROM ({CLEAN_STORE_SQL}) GROUP BY receipt_id
"""


def basket_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and tail quantiles of store basket size.

    Sizes come from one aggregation per receipt; the quantiles from one
    fixed-size sketch (rank error about ``1 / accuracy``), merged across tasks.
    """
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    sizes = baskets.basket_sets(clean_store_lines(spark, data_dir)).select(F.size("items").alias("size"))
    approx = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("v"))
    return approx.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("size")))
    ).select(F.col("q").cast("double"), F.col("size").cast("bigint"))


def store_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of the cleaned store baskets at support 0.02."""
    model = mining.fit(store_baskets(spark, data_dir), STORE_MIN_SUPPORT, STORE_MIN_CONFIDENCE)
    return mining.itemsets(model)


def store_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules of the cleaned store baskets, with lift and support."""
    model = mining.fit(store_baskets(spark, data_dir), STORE_MIN_SUPPORT, STORE_MIN_CONFIDENCE)
    return mining.rules(model)


def basket_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested products per store basket from the mined rules."""
    b = store_baskets(spark, data_dir)
    model = mining.fit(b, STORE_MIN_SUPPORT, STORE_MIN_CONFIDENCE)
    return mining.predict(b, mining.rules(model), ["receipt_id"])


def rules_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-support store rules as two antecedent columns, one consequent and confidence."""
    model = mining.fit(store_baskets(spark, data_dir), NETWORK_MIN_SUPPORT, NETWORK_MIN_CONFIDENCE)
    return mining.flatten_rules(mining.rules(model), 2, 1)


def rule_network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at either end of a confident rule, as network nodes."""
    nodes, _ = mining.rule_network(rules_flat(spark, data_dir), NETWORK_CF)
    return nodes


def rule_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per confident rule, first antecedent item to consequent."""
    _, edges = mining.rule_network(rules_flat(spark, data_dir), NETWORK_CF)
    return edges.select("src", "dst")


def basket_sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential patterns over store baskets read as one-step sequences."""
    seqs = baskets.single_step_sequences(store_baskets(spark, data_dir))
    return mining.sequential_patterns(seqs, SEQUENCE_MIN_SUPPORT, SEQUENCE_MAX_LENGTH)


# Online baskets -----------------------------------------------------------------


def online_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online basket export parsed into item arrays, one basket per line."""
    return baskets.parse_text_baskets(read_table(spark, data_dir, "online_baskets"))


def text_basket_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online basket lines as sorted arrays of distinct items."""
    return online_baskets(spark, data_dir)


TEXT_BASKET_PARSE_SQL = """
SELECT line_id, list_sort(list_distinct(list_filter(string_split(line, ' '), lambda x: x <> ''))) AS items
FROM online_baskets
"""


def _online_model(spark: SparkSession, data_dir: str):
    return mining.fit(online_baskets(spark, data_dir), ONLINE_MIN_SUPPORT, ONLINE_MIN_CONFIDENCE)


def text_basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of the online baskets at support 0.005."""
    return mining.itemsets(_online_model(spark, data_dir))


def text_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules of the online baskets at support 0.005, confidence 0.4."""
    return mining.rules(_online_model(spark, data_dir)).select("antecedent", "consequent", "confidence")


def text_basket_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested products per online basket from rules mined on those baskets."""
    b = online_baskets(spark, data_dir)
    model = mining.fit(b, ONLINE_MIN_SUPPORT, ONLINE_MIN_CONFIDENCE)
    return mining.predict(b, mining.rules(model), ["line_id"])


def pattern_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online frequent itemsets as report lines, e.g. ``[000412,083311], 57``."""
    return text_basket_itemsets(spark, data_dir).select(format_itemset("items", "freq").alias("line"))


def rule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online association rules as report lines, e.g. ``[000412]=> [120044],0.4375``."""
    return text_basket_rules(spark, data_dir).select(
        format_rule("antecedent", "consequent", "confidence").alias("line")
    )


# Whole jobs that save their tables ----------------------------------------------


def _saved(spark: SparkSession, database: str, **tables: DataFrame) -> list[DataFrame]:
    return [spark.table(save_table(df, f"{database}.{name}")) for name, df in tables.items()]


def store_basket_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the store baskets: saves ``baskets``, ``itemsets``, ``rules`` and ``predictions``; returns the rules."""
    database = job_database(spark, "store_mining", job_folder(spark, "store_basket_mining"))
    (found,) = _saved(spark, database, baskets=store_baskets(spark, data_dir))
    model = mining.fit(found, STORE_MIN_SUPPORT, STORE_MIN_CONFIDENCE)
    _, rules = _saved(spark, database, itemsets=mining.itemsets(model), rules=mining.rules(model))
    _saved(spark, database, predictions=mining.predict(found, rules, ["receipt_id"]))
    return rules


def mine_text_baskets(spark: SparkSession, path: str, database: str) -> DataFrame:
    """Mine a basket text file: saves ``baskets``, ``itemsets``, with the number of baskets on each row, and ``rules``; returns the itemsets."""
    (found,) = _saved(spark, database, baskets=baskets.parse_text_baskets(files.read_text_baskets(spark, path), keep=()))
    model = mining.fit(found, ONLINE_MIN_SUPPORT, ONLINE_MIN_CONFIDENCE)
    itemsets = mining.itemsets(model).withColumn("n_baskets", F.lit(found.count()).cast("bigint"))
    rules = mining.rules(model).select("antecedent", "consequent", "confidence")
    return _saved(spark, database, itemsets=itemsets, rules=rules)[0]


def rule_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product rule network: saves ``rules_flat``, ``nodes`` and ``edges``; returns the edges with their confidence."""
    database = job_database(spark, "rule_network", job_folder(spark, "rule_network_job"))
    (flat,) = _saved(spark, database, rules_flat=rules_flat(spark, data_dir))
    nodes, edges = mining.rule_network(flat, NETWORK_CF)
    return _saved(spark, database, nodes=nodes, edges=edges)[1]


# How rules hold up, and itemsets without the implied ones -------------------------


def dated_baskets(lines: DataFrame) -> DataFrame:
    """``receipt_id, items, day``: store baskets with the latest real date on their lines."""
    baskets_ = baskets.basket_sets(lines, "receipt_id", "product_id")
    days = lines.groupBy("receipt_id").agg(F.max(parse_day_first("delivery_date")).alias("day"))
    return baskets_.join(days, "receipt_id").where("day IS NOT NULL")


def rule_stability_check(spark: SparkSession, data_dir: str, cutoff: str = "2018-01-01") -> DataFrame:
    """Rules mined on the receipts before ``cutoff``, and how often they hold on the later ones.

    Saves the dated ``baskets`` and the ``checked_rules``, which it returns.
    """
    database = job_database(spark, "rule_stability", job_folder(spark, "rule_stability_check"))
    (found,) = _saved(spark, database, baskets=dated_baskets(clean_store_lines(spark, data_dir)))
    day = F.lit(cutoff).cast("date")
    model = mining.fit(found.where(F.col("day") < day), NETWORK_MIN_SUPPORT, NETWORK_MIN_CONFIDENCE)
    rules = mining.rules(model).select("antecedent", "consequent", "confidence")
    return _saved(spark, database, checked_rules=mining.check_rules(rules, found.where(F.col("day") >= day)))[0].select(
        "antecedent", "consequent", "confidence", "n_test", "test_confidence"
    )


def store_closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of the store baskets at support 0.003, without those that larger ones imply."""
    database = job_database(spark, "closed_itemsets", job_folder(spark, "store_closed_itemsets"))
    (found,) = _saved(spark, database, baskets=store_baskets(spark, data_dir))
    model = mining.fit(found, NETWORK_MIN_SUPPORT, NETWORK_MIN_CONFIDENCE)
    (itemsets,) = _saved(spark, database, itemsets=mining.itemsets(model))
    return mining.closed_itemsets(itemsets)


# Web customers ----------------------------------------------------------------


def customer_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web customer's purchase sequence: one step per order, in order time."""
    return baskets.customer_sequences(read_table(spark, data_dir, "web_lines"))


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sequential purchase patterns of web customers."""
    return mining.sequential_patterns(customer_sequences(spark, data_dir), SEQUENCE_MIN_SUPPORT, SEQUENCE_MAX_LENGTH)


def sequence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential patterns as report lines, e.g. ``[[000412], [000412, 083311]], 9``."""
    return sequential_patterns(spark, data_dir).select(format_sequence("sequence", "freq").alias("line"))
