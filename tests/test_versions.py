import datetime

import pytest
from pyspark.errors import AnalysisException

from kassa.operators import versions
from kassa.plans import ingest
from kassa.sources.workspace import discard, job_folder
from tests.sqlcheck import assert_same, duck


def test_only_folders_of_this_run_are_removed(spark):
    folder = job_folder(spark, "test_discard")
    spark.range(3).write.parquet(folder)
    discard(spark, folder)
    with pytest.raises(AnalysisException):
        spark.read.parquet(folder)
    with pytest.raises(ValueError, match="not made in this run"):
        discard(spark, folder)


def test_latest_keeps_newest_version(spark):
    t0 = datetime.datetime(2018, 1, 1)
    rows = [(1, 1, t0, 5), (1, 1, t0 + datetime.timedelta(days=1), 7), (1, 2, t0, 3), (1, 2, t0, 3)]
    df = spark.createDataFrame(rows, "order_id long, line_no int, received_at timestamp_ntz, q int")
    got = sorted((r["line_no"], r["q"]) for r in versions.latest(df, ["order_id", "line_no"], "received_at").collect())
    assert got == [(1, 7), (2, 3)]
