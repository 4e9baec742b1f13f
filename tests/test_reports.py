import datetime
from decimal import Decimal

import pytest

from kassa.operators import  reports
from kassa.plans import store_reports
from tests.sqlcheck import assert_same, duck

# Small store and web fixtures with the documented faults: a lower-case
# out-of-scope code, a missing code, an impossible date, a return.
STORE = [
    (1, "31.01.2018", "GAR1", "Rechen", "1", "Zürich", "2", "10.25", "007"),
    (1, "31.01.2018", "GAR1", "Laubrechen", "1", "Zürich", "1", "10.25", "007"),
    (1, "31.01.2018", "TIE2", "Heu", "1", "Zürich", "1.5", "4.00", "A-9"),
    (2, "01.02.2018", "TIE2", "Heu", "2", "Bern", "-1", "4.00", "A-9"),
    (2, "01.02.2018", "BT5", "Diesel", "2", "Bern", "1", "50.00", None),
    (3, "01.02.2018", "QSC1", "Futter", "2", "Bern", "1", "7.00", None),
    (3, "31.02.2018", "bt6", "Besen", "2", "Bern", "1", "3.00", "7"),
    (4, "01.02.2018", None, None, "2", "Bern", "1", "1.00", None),
]
WEB = [
    (datetime.datetime(2018, 1, 31, 10), "007", "Rechen", "1", "11.00", "11.00", "post"),
    (datetime.datetime(2018, 2, 1, 9), "007", "Rechen", "2", "11.00", "22.00", "pickup"),
    (datetime.datetime(2018, 2, 1, 12), None, None, "1", "5.50", "5.50", "post"),
]


SQL_JOBS = [(m, n[:-4].lower(), getattr(m, n)) for m in (store_reports,) for n in dir(m)
            if n.endswith("_SQL") and hasattr(m, n[:-4].lower())]


@pytest.mark.parametrize("module,name,sql", SQL_JOBS, ids=[j[1] for j in SQL_JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, module, name, sql, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(module, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("module, name", [(store_reports, "store_price_outliers")])
def test_retention_and_outliers_match_sql(spark, sf001, odd, module, name):
    for folder in (sf001, odd):
        assert_same(getattr(module, name)(spark, folder), duck(folder), getattr(module, name.upper() + "_SQL"))


def test_channel_join_of_a_very_common_product_is_not_broadcast(spark):
    # Made up for the test: one product with many lines in both channels, and one that only stores sell.
    store = spark.range(1201).selectExpr(
        "'31.01.2018' delivery_date", "'P' product_id", "if(id = 1200, '8', '7') supplier_product_no", "id quantity", "1 gross_price"
    )
    web = spark.range(1100).selectExpr("'7' product_id", "timestamp_ntz '2018-01-31 10:00:00' order_date", "id quantity", "1 unit_price")
    joined = reports.channel_join(store, web)
    pairs = {(r["store_revenue"], r["web_revenue"]) for r in joined.collect()}
    assert len(pairs) == joined.count() == 1200 * 1100
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("Join ")].endswith("SortMerge")
