import datetime
from collections import Counter

from kassa.operators import baskets, mining
from kassa.plans import mining as jobs
from kassa.plans.store_reports import CLEAN_STORE_SQL, SALE_DATE_SQL
from tests import bruteforce
from tests.sqlcheck import duck, norm


def _itemset_rows(df):
    return Counter((tuple(r["items"]), r["freq"]) for r in df.collect())


def test_small_baskets_match_brute_force(spark):
    # Made up for the test: shopping lists of a farm shop.
    lines = ["hay salt oats", "salt oats twine", "hay oats", "", "twine  salt oats hay", "rope", "oats salt salt"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    found = baskets.parse_text_baskets(df)
    model = mining.fit(found, 0.25, 0.5)
    plain = [sorted(set(line.split())) for line in lines]
    sets = bruteforce.frequent_itemsets(plain, 0.25)
    rules = bruteforce.association_rules(sets, 0.5, len(lines))
    assert _itemset_rows(mining.itemsets(model)) == Counter(sets.items()) and len(sets) > 6
    preds = {r["line_id"]: tuple(r["prediction"]) for r in mining.predict(found, mining.rules(model), ["line_id"]).collect()}
    assert [preds[i] for i in range(len(lines))] == bruteforce.predictions(plain, rules)


def test_small_sequences_match_brute_force(spark):
    # Made up for the test: orders of four customers.
    seqs = [[["hay"], ["oats", "salt"]], [["hay", "salt"], ["oats"]], [["rope"]], [["hay"], ["salt"], ["oats"], ["hay"]]]
    df = spark.createDataFrame([(s,) for s in seqs], "sequence array<array<string>>")
    got = {tuple(tuple(x) for x in r["sequence"]): r["freq"] for r in mining.sequential_patterns(df, 0.5, 5).collect()}
    assert got == dict(bruteforce.sequential_patterns(seqs, 0.5, 5)) and len(got) > 3


def test_saved_rule_network_equals_its_parts(spark, sf001):
    edges = jobs.rule_network_job(spark, sf001)
    flat = jobs.rules_flat(spark, sf001).where("confidence > 0.02").select("lhs_item0", "rhs_item0", "confidence")
    assert Counter(map(tuple, edges.collect())) == Counter(map(tuple, flat.collect()))


def _store_baskets(con):
    sql = jobs.BASKET_SETS_SQL
    return [list(r[1]) for r in con.execute(sql).fetchall()]


def test_store_itemsets_rules_and_predictions_match_brute_force(spark, sf001):
    con = duck(sf001)
    bs = _store_baskets(con)
    want = bruteforce.frequent_itemsets(bs, jobs.STORE_MIN_SUPPORT)
    got = _itemset_rows(jobs.store_frequent_itemsets(spark, sf001))
    assert got == Counter(want.items())
    want_rules = bruteforce.association_rules(want, jobs.STORE_MIN_CONFIDENCE, len(bs))
    got_rules = jobs.store_association_rules(spark, sf001).collect()
    assert Counter((tuple(r[0]), tuple(r[1]), norm(r[2]), norm(r[3]), norm(r[4])) for r in got_rules) == Counter(
        (a, c, norm(x), norm(y), norm(z)) for a, c, x, y, z in want_rules
    )
    preds = jobs.basket_predictions(spark, sf001).collect()
    assert len(preds) == len(bs)
    by_items = Counter((tuple(r["items"]), tuple(r["prediction"])) for r in preds)
    assert by_items == Counter(zip((tuple(b) for b in bs), bruteforce.predictions(bs, want_rules)))


def test_online_itemsets_rules_match_brute_force(spark, sf001):
    con = duck(sf001)
    bs = [list(r[1]) for r in con.execute(jobs.TEXT_BASKET_PARSE_SQL).fetchall()]
    want = bruteforce.frequent_itemsets(bs, jobs.ONLINE_MIN_SUPPORT)
    assert _itemset_rows(jobs.text_basket_itemsets(spark, sf001)) == Counter(want.items())
    want_rules = bruteforce.association_rules(want, jobs.ONLINE_MIN_CONFIDENCE, len(bs))
    got = jobs.text_basket_rules(spark, sf001).collect()
    assert Counter((tuple(r[0]), tuple(r[1]), norm(r[2])) for r in got) == Counter(
        (a, c, norm(x)) for a, c, x, _, _ in want_rules
    )
    preds = jobs.text_basket_predictions(spark, sf001).collect()
    want_p = bruteforce.predictions(bs, want_rules)
    assert Counter((tuple(r["items"]), tuple(r["prediction"])) for r in preds) == Counter(
        zip((tuple(b) for b in bs), want_p)
    )


def test_rule_lines_format(spark, sf001):
    lines = [r["line"] for r in jobs.rule_lines(spark, sf001).collect()]
    assert lines and all("=> [" in x and x.rsplit(",", 1)[1].count(".") == 1 for x in lines)
    assert all(len(x.rsplit(",", 1)[1].split(".")[1]) == 4 for x in lines)


def test_sequential_patterns_match_brute_force(spark, sf001):
    rows = jobs.customer_sequences(spark, sf001).collect()
    seqs = [r["sequence"] for r in rows]
    want = bruteforce.sequential_patterns(seqs, jobs.SEQUENCE_MIN_SUPPORT, jobs.SEQUENCE_MAX_LENGTH)
    got = {tuple(tuple(s) for s in r["sequence"]): r["freq"] for r in jobs.sequential_patterns(spark, sf001).collect()}
    assert got == want


def test_rule_network_is_consistent(spark, sf001):
    flat = jobs.rules_flat(spark, sf001)
    nodes, edges = mining.rule_network(flat, jobs.NETWORK_CF)
    e = edges.collect()
    ids = [r["id"] for r in nodes.collect()]
    assert ids == sorted(set(ids))
    assert set(ids) == {x for r in e for x in (r["src"], r["dst"])}
    assert all(r["confidence"] > jobs.NETWORK_CF for r in e)


def test_rules_hold_on_later_baskets_as_counted_by_hand(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duck(folder)
        days = con.execute(
            f"SELECT list(DISTINCT product_id), max({SALE_DATE_SQL}) FROM ({CLEAN_STORE_SQL}) GROUP BY receipt_id HAVING max({SALE_DATE_SQL}) IS NOT NULL"
        ).fetchall()
        cutoff = datetime.date(2018, 1, 1)
        earlier, later = [set(b) for b, d in days if d < cutoff], [set(b) for b, d in days if d >= cutoff]
        sets = bruteforce.frequent_itemsets(earlier, jobs.NETWORK_MIN_SUPPORT)
        want = Counter()
        for ante, cons, confidence, _, _ in bruteforce.association_rules(sets, jobs.NETWORK_MIN_CONFIDENCE, len(earlier)):
            n = sum(set(ante) <= b for b in later)
            both = sum({*ante, *cons} <= b for b in later)
            want[ante, cons, norm(confidence), n, norm(both / n) if n else None] += 1
        got = jobs.rule_stability_check(spark, folder).collect()
        assert want and Counter((tuple(r[0]), tuple(r[1]), norm(r[2]), r[3], norm(r[4])) for r in got) == want


def test_itemsets_are_counted_by_their_rarest_item(spark):
    # Made up for the test: an item that no basket holds, an empty basket and a set that never occurs whole.
    found = spark.createDataFrame([(x,) for x in (["a", "b", "c"], ["a", "b"], ["a"], [], ["a", "c"])], "items array<string>")
    wanted = spark.createDataFrame([(x,) for x in (["a"], ["a", "b"], ["b", "c"], ["a", "z"], ["b", "c", "d"])], "items array<string>")
    counts = {tuple(r["items"]): r["n"] for r in mining.count_itemsets(found, wanted).collect()}
    assert counts == {("a",): 4, ("a", "b"): 2, ("b", "c"): 1, ("a", "z"): 0, ("b", "c", "d"): 0}


def test_closed_itemsets_hold_all_others(spark, sf001):
    closed = jobs.store_closed_itemsets(spark, sf001)
    want = bruteforce.frequent_itemsets(_store_baskets(duck(sf001)), jobs.NETWORK_MIN_SUPPORT)
    assert _itemset_rows(mining.all_itemsets(closed)) == Counter(want.items())
    implied = {(items, n) for items, n in want.items() if any(n == m and set(items) < set(other) for other, m in want.items())}
    assert _itemset_rows(closed) == Counter(set(want.items()) - implied)
    # Made up for the test: bread is only ever bought with butter.
    df = spark.createDataFrame([(["bread"], 2), (["butter"], 3), (["bread", "butter"], 2)], "items array<string>, freq long")
    assert _itemset_rows(mining.closed_itemsets(df)) == {(("butter",), 3): 1, (("bread", "butter"), 2): 1}
    assert mining.all_itemsets(mining.closed_itemsets(df.where("freq > 9"))).count() == 0
