"""Rules, networks, patterns and text lines against values computed without Spark."""

import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kassa.plans import ingest, mining, store_reports
from tests import bruteforce
from tests.sqlcheck import duck, norm

SEQUENCES_SQL = """
WITH o AS (
  SELECT customer_id, order_id, min(order_date) AS placed, list_sort(list(DISTINCT product_id)) AS items
  FROM web_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT list(items ORDER BY placed, order_id) FROM o GROUP BY customer_id
"""


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def receipts(con):
    return [list(r[1]) for r in con.execute(mining.BASKET_SETS_SQL).fetchall()]


@pytest.fixture(scope="module")
def orders(con):
    return [list(r[1]) for r in con.execute(mining.TEXT_BASKET_PARSE_SQL).fetchall()]


@pytest.fixture(scope="module")
def flat(receipts):
    """Rules at low support: the first two items of the antecedent, the consequent and the confidence."""
    sets = bruteforce.frequent_itemsets(receipts, mining.NETWORK_MIN_SUPPORT)
    rules = bruteforce.association_rules(sets, mining.NETWORK_MIN_CONFIDENCE, len(receipts))
    return Counter(((*a, None)[0], (*a, None)[1], c[0], norm(x)) for a, c, x, _, _ in rules)


def values(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_rules_and_their_network(spark, sf001, flat):
    assert flat and values(mining.rules_flat(spark, sf001)) == flat
    edges = Counter()
    for (first, _, consequent, confidence), n in flat.items():
        if confidence > mining.NETWORK_CF:
            edges[first, consequent, confidence] += n
    assert values(mining.rule_network_job(spark, sf001)) == edges
    ends = Counter()
    for (src, dst, _), n in edges.items():
        ends[src, dst] += n
    assert values(mining.rule_network_edges(spark, sf001)) == ends
    nodes = sorted({x for pair in ends for x in pair})
    assert [tuple(r) for r in mining.rule_network_nodes(spark, sf001).collect()] == [(x, x, x) for x in nodes]


def test_saved_store_mining(spark, sf001, receipts):
    sets = bruteforce.frequent_itemsets(receipts, mining.STORE_MIN_SUPPORT)
    want = bruteforce.association_rules(sets, mining.STORE_MIN_CONFIDENCE, len(receipts))
    assert values(mining.store_basket_mining(spark, sf001)) == Counter((a, c, norm(x), norm(y), norm(z)) for a, c, x, y, z in want)


def test_itemset_and_rule_lines(spark, sf001, orders):
    sets = bruteforce.frequent_itemsets(orders, mining.ONLINE_MIN_SUPPORT)
    lines = Counter(f"[{','.join(items)}], {n}" for items, n in sets.items())
    assert Counter(r["line"] for r in mining.pattern_lines(spark, sf001).collect()) == lines
    rules = bruteforce.association_rules(sets, mining.ONLINE_MIN_CONFIDENCE, len(orders))
    places = Decimal("0.0001")
    lines = Counter(f"[{','.join(a)}]=> [{c[0]}],{Decimal(repr(x)).quantize(places, ROUND_HALF_UP)}" for a, c, x, _, _ in rules)
    assert lines and Counter(r["line"] for r in mining.rule_lines(spark, sf001).collect()) == lines


def test_customer_sequences_and_their_lines(spark, sf001, con):
    sequences = [r[0] for r in con.execute(SEQUENCES_SQL).fetchall()]
    assert values(mining.customer_sequences(spark, sf001).select("sequence")) == Counter((norm(s),) for s in sequences)
    patterns = bruteforce.sequential_patterns(sequences, mining.SEQUENCE_MIN_SUPPORT, mining.SEQUENCE_MAX_LENGTH)
    lines = Counter("[" + ", ".join(f"[{', '.join(step)}]" for step in p) + f"], {n}" for p, n in patterns.items())
    assert lines and Counter(r["line"] for r in mining.sequence_lines(spark, sf001).collect()) == lines


def test_patterns_of_single_baskets_are_itemsets(spark, sf001, receipts):
    sets = bruteforce.frequent_itemsets(receipts, mining.SEQUENCE_MIN_SUPPORT)
    want = Counter(((items,), n) for items, n in sets.items() if len(items) <= mining.SEQUENCE_MAX_LENGTH)
    assert want and values(mining.basket_sequential_patterns(spark, sf001)) == want


def test_basket_size_quantiles(spark, sf001, receipts):
    sizes = sorted(map(len, receipts))
    for r in mining.basket_size_quantiles(spark, sf001).collect():
        at = r["q"] * len(sizes)
        # The rank may be off by one basket in 10,000.
        slack = 1 + len(sizes) / 10_000
        assert sizes[max(int(at - slack), 0)] <= r["size"] <= sizes[min(int(at + slack), len(sizes) - 1)]


def test_receipts_are_estimated_within_five_percent(spark, sf001, con):
    sql = f"SELECT store_id, {store_reports.SALE_DATE_SQL}, count(DISTINCT receipt_id) FROM ({store_reports.CLEAN_STORE_SQL}) GROUP BY ALL"
    exact = {(r[0], r[1]): r[2] for r in con.execute(sql).fetchall()}
    found = {(r[0], r[1]): r[2] for r in store_reports.store_daily_receipts_approx(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
