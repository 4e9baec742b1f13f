"""Follow-up purchases, patterns with time limits, recommendations and segments."""

import datetime
import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kassa.operators import customers, timed
from kassa.plans import customers as jobs
from tests.sqlcheck import assert_same, duck

DAY = datetime.datetime(2018, 1, 1)


def made_up_purchases(seed, n_customers=8):
    """Made up for the test: a few products at times that often lie just within or beyond a gap of 30 days."""
    r, rows = random.Random(seed), []
    for customer in range(n_customers):
        at = DAY + datetime.timedelta(days=r.randint(0, 40))
        for _ in range(r.randint(1, 6)):
            rows += [(customer, product, at) for product in r.choices("abcd", k=r.randint(1, 3))]
            at += r.choice([datetime.timedelta(days=30), datetime.timedelta(days=30, seconds=1), datetime.timedelta(days=9), datetime.timedelta(0)])
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "customer long, product string, time timestamp_ntz")


def timed_patterns(rows, max_days, support, max_items):
    steps = defaultdict(lambda: defaultdict(set))
    for customer, product, time in rows:
        steps[customer][time].add(product)
    gap, held = datetime.timedelta(days=max_days), Counter()
    for times in steps.values():
        found = set()

        def grow(pattern, end, size):
            for time in times:
                if end is None or end < time <= end + gap:
                    for k in range(1, max_items - size + 1):
                        for items in combinations(sorted(times[time]), k):
                            found.add((*pattern, items))
                            grow((*pattern, items), time, size + k)

        grow((), None, 0)
        held.update(found)
    return {p: n for p, n in held.items() if n >= math.ceil(support * len(steps))}


@pytest.mark.parametrize("seed", range(3))
def test_timed_patterns_equal_brute_force(spark, seed):
    rows = made_up_purchases(seed)
    found = timed.timed_patterns(frame(spark, [*rows, (1, None, DAY), (None, "a", DAY)]), 30, 0.3, 3).collect()
    got = {tuple(tuple(step) for step in r["sequence"]): r["freq"] for r in found}
    assert got == timed_patterns(rows, 30, 0.3, 3) and len(found) == len(got) > 4


def test_timed_patterns_of_a_customer_with_very_many_purchases(spark):
    # Made up for the test: a purchase every minute, so there are billions of pairs within the time limit.
    many = spark.range(60_000).selectExpr("0L AS customer", "concat('p', id % 3) AS product", "timestamp_ntz'2018-01-01' + make_dt_interval(0, 0, int(id)) AS time")
    found = {str(r["sequence"]): r["freq"] for r in timed.timed_patterns(many, 30, 1.0, 3).collect()}
    assert len(found) == 3 + 9 + 27 and set(found.values()) == {1}


def test_follow_ups_equal_brute_force(spark):
    rows = [(c + 100 * seed, p, t) for seed in range(4) for c, p, t in made_up_purchases(seed)]
    gap, followed, buyers = datetime.timedelta(days=30), defaultdict(set), defaultdict(set)
    for customer, product, time in rows:
        buyers[product].add(customer)
        for other, next_, later in rows:
            if other == customer and time < later <= time + gap:
                followed[product, next_].add(customer)
    want = {(*pair, len(buyers[pair[0]]), len(c)) for pair, c in followed.items() if len(c) >= math.ceil(0.3 * 32)}
    assert {tuple(r)[:4] for r in timed.follow_ups(frame(spark, rows * 2), 30, 0.3).collect()} == want and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(jobs.follow_up_purchases(spark, path), duck(path), jobs.FOLLOW_UP_PURCHASES_SQL) > 0
    assert assert_same(jobs.customer_segments(spark, path).drop("segment"), duck(path), jobs.CUSTOMER_MEASURES_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_beat_the_most_popular_products(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lists = defaultdict(list)
    for r in sorted(jobs.customer_recommendations(spark, path).collect(), key=lambda r: (r["customer_id"], r["rank"])):
        assert r["rank"] == len(lists[r["customer_id"]]) + 1
        lists[r["customer_id"]].append(r["product_id"])
    con = duck(path)
    known = "customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date"
    before = con.execute(f"SELECT DISTINCT customer_id, product_id FROM web_lines WHERE {known} < '2018-07-01'").fetchall()
    later = con.execute(f"SELECT DISTINCT customer_id, product_id FROM web_lines WHERE {known} >= '2018-07-01'").fetchall()
    assert set(lists) == {c for c, _ in before} and all(len(x) == len(set(x)) == 10 for x in lists.values())
    assert {p for x in lists.values() for p in x} <= {p for _, p in before}
    often = Counter(p for _, p in before)
    popular = sorted(often, key=lambda p: (-often[p], p))[:3]

    def hits(top):
        return len({c for c, p in later if c in lists and p in top(c)})

    assert hits(lambda c: lists[c][:3]) > hits(lambda c: popular)
    assert len({tuple(x) for x in lists.values()}) > len(lists) / 2


def test_recommendations_for_few_products(spark):
    rows = [(1, "a", DAY), (1, "a", DAY + datetime.timedelta(days=300)), (2, "b", DAY)]
    found = customers.recommend(frame(spark, rows)).collect()
    assert Counter(r["customer"] for r in found) == {1: 2, 2: 2}
    assert customers.recommend(frame(spark, rows).where("customer > 5")).count() == 0


def test_segments_are_tight(spark, sf001):
    rows = [(math.log1p(r["recency_days"]), math.log1p(r["n_orders"]), math.log1p(max(r["revenue"], 0)), r["segment"]) for r in jobs.customer_segments(spark, sf001).collect()]

    def mean(values):
        return sum(values) / len(values)

    def squares(group):
        return [sum((v - mean([g[i] for g in group])) ** 2 for v in [g[i] for g in group]) for i in range(3)]

    whole = squares(rows)
    within = sum(s / w for k in range(1, 6) for s, w in zip(squares([r for r in rows if r[3] == k]), whole))
    assert {r[3] for r in rows} == {1, 2, 3, 4, 5} and within / 3 <= 0.45
    same = spark.range(4).select(F.col("id").alias("customer_id"), F.lit(3).alias("recency_days"), F.lit(2).alias("n_orders"), F.lit(1).alias("revenue"))
    assert {r["segment"] for r in customers.segment_customers(same).collect()} == {1}
    assert customers.segment_customers(same.where("customer_id > 9")).count() == 0
