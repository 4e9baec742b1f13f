"""Tables and reports over both channels."""

import datetime
import os
from decimal import Decimal

import pytest

from kassa.operators import reports
from kassa.plans import channels, store_reports
from tests.sqlcheck import assert_same, duck

# Made up for the test: labels that tie, numbers with and without zeros, and a product without any.
LINES = [
    ("HAU1", "Rechen", "Stk", "007"), ("HAU1", "Rechen", "Stk", "7"), ("HAU1", "Besen", None, "8"), ("HAU1", "Besen", "STK", "8"),
    ("HAU1", None, "STK", "07"), ("12", "b ", None, "000"), ("12", "b", None, None), ("gar-9", None, None, None), ("TIE1", "Heu", "kg", "A-07"),
]
DAY = datetime.datetime(2018, 3, 1)


@pytest.mark.parametrize("module, name", [
    (channels, "sales_fact_build"), (channels, "product_master_build"), (channels, "monthly_sales_report"), (store_reports, "unusual_bookings"),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, module, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = assert_same(getattr(module, name)(spark, path), duck(path), getattr(module, name.upper() + "_SQL"))
    assert rows or name == "unusual_bookings"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_are_matched_without_their_numbers(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(path)
    rows = channels.channel_product_matches(spark, path).collect()
    known = dict(con.execute(channels._most_frequent_sql("k", channels.plain_number_sql("supplier_product_no"))).fetchall())
    everything = con.execute(f"SELECT DISTINCT product_id FROM ({store_reports.CLEAN_STORE_SQL})").fetchall()
    assert {r["product_id"]: r["known_number"] for r in rows} == {p: known.get(p) for p, in everything} and len(rows) == len(everything)
    online = {n for n, in con.execute(f"SELECT {channels.plain_number_sql('product_id')} FROM web_lines").fetchall()}
    can = [r for r in rows if r["known_number"] in online and r["known_number"]]
    both = [r for r in rows if r["known_number"] and r["matched_number"]]
    assert len(can) > 100 and sum(r["matched_number"] == r["known_number"] for r in can) >= 0.85 * len(can)
    assert sum(r["matched_number"] == r["known_number"] for r in both) >= 0.9 * len(both)
