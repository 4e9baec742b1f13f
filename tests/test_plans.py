"""Plan checks: filters reach the scan, no Python in the hot path, no Cartesian products."""

import contextlib
import io

import pytest

from kassa.plans import graph, mining, store_reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_prefix_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(store_reports.store_product_revenue(spark, sf001))
    assert "PushedFilters: [IsNotNull(product_id), Not(StringStartsWith(product_id,BT))" in plan
    assert "ReadSchema: struct<product_id:string,product_name:string,gross_price:decimal(18,2)>" in plan
    assert "HashAggregate" in plan


@pytest.mark.parametrize(
    "job",
    [
        store_reports.store_product_revenue,
        store_reports.store_daily_product_sales,
        store_reports.unit_base_prices,
        mining.basket_sets,
        graph.graph_paths,
    ],
)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
