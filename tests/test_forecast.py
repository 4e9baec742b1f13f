import datetime
from collections import defaultdict
from decimal import Decimal

from kassa.operators import forecast


def test_weekday_profile_matches_brute_force(spark):
    base = datetime.date(2018, 12, 31)
    rows = []
    for i in range(40):
        d = base - datetime.timedelta(days=i)
        if i % 3 == 0:
            rows.append((d, "A", Decimal(i % 5 + 1)))
        if d.weekday() == 4:
            rows.append((d, "B", Decimal("2.5")))
    rows.append((None, "A", Decimal(100)))
    df = spark.createDataFrame(rows, "sale_date date, product_id string, units decimal(28,3)")
    got = {(r[0], r[1]): r[2] for r in forecast.weekday_profile_forecast(df, 7, 4).collect()}
    sums = defaultdict(Decimal)
    for d, p, u in rows:
        if d is not None and base - datetime.timedelta(days=27) <= d <= base:
            sums[(p, d.weekday())] += u
    want = {}
    for p in ("A", "B"):
        for k in range(1, 8):
            f = base + datetime.timedelta(days=k)
            want[(p, f)] = (sums[(p, f.weekday())] / 4).quantize(Decimal("0.001"))
    assert got == want
