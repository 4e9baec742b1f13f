import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from kassa.plans import ingest
from kassa.sources import catalog
from kassa.sources.catalog import replace_table, save_table
from kassa.sources.workspace import job_database, job_folder

# Made-up rows: umlauts, blanks at the ends, commas, quotes, leading zeros.
ROWS = [
    (1, "31.01.2018", "GAR1", 'Rechen, "gross"', "0012", "Zürich ", Decimal("1.500"), Decimal("10.25"), "007", "Stk", "store_A-F.csv"),
    (2, "", " TIE2", "Heu für Kühe", "0007", "Bern", None, None, None, None, "store_A-F.csv"),
]


def test_replace_table_swaps_content(spark):
    folder = job_folder(spark, "test_replace")
    db = job_database(spark, "test_replace", folder)
    name = f"{db}.t"
    save_table(spark.range(10), name)
    replace_table(spark, spark.table(name).filter("id % 2 = 0"), name)
    assert sorted(r["id"] for r in spark.table(name).collect()) == [0, 2, 4, 6, 8]
    replace_table(spark, spark.table(name).filter("id % 2 = 0"), name)
    assert spark.table(name).count() == 5
    assert [t.name for t in spark.catalog.listTables(db)] == ["t"]
    save_table(spark.table(name).filter("id > 4"), name)
    assert sorted(r["id"] for r in spark.table(name).collect()) == [6, 8]
    save_table(spark.createDataFrame([("x",)], "other string"), name)
    assert spark.table(name).first()["other"] == "x"


class Stopped(Exception):
    pass


CATALOG_STEPS = ("_write", "_create", "_location", "_point")


def test_a_failed_check_leaves_the_table(spark):
    name = job_database(spark, "test_check", job_folder(spark, "test_check")) + ".t"
    save_table(spark.range(4), name)

    def refuse(df):
        raise Stopped

    with pytest.raises(Stopped):
        replace_table(spark, spark.range(1), name, refuse)
    with pytest.raises(ValueError, match="columns"):
        replace_table(spark, spark.range(1).toDF("other"), name)
    assert spark.table(name).count() == 4
