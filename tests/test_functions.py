import datetime

from pyspark.sql import functions as F

from kassa.functions import format_itemset, format_rule, format_sequence, has_prefix, in_scope


def test_prefixes_are_case_sensitive_and_drop_null(spark):
    codes = ["BT5", "bt6", "VOLG1", " VOLG1", "QSC1", "GAR1", None, "MATX", "AE"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    kept = [r["c"] for r in df.filter(in_scope("c")).collect()]
    assert sorted(kept) == sorted(["bt6", " VOLG1", "GAR1", "AE"])
    flagged = [r["c"] for r in df.filter(has_prefix("c")).collect()]
    assert sorted(flagged) == sorted(["BT5", "VOLG1", "QSC1", "MATX"])


def test_text_lines(spark):
    df = spark.createDataFrame(
        [(["083311", "000412"], ["120044"], 0.4375, 57, [["b", "a"], ["c"]])],
        "a array<string>, c array<string>, conf double, freq long, seq array<array<string>>",
    )
    r = df.select(
        format_itemset("a", "freq").alias("i"),
        format_rule("a", "c", "conf").alias("r"),
        format_rule("a", "c", F.lit(1.0)).alias("one"),
        format_rule("a", "c", F.lit(1 / 32)).alias("half_up"),
        format_sequence("seq", "freq").alias("s"),
    ).first()
    assert r["i"] == "[000412,083311], 57"
    assert r["r"] == "[000412,083311]=> [120044],0.4375"
    assert r["one"] == "[000412,083311]=> [120044],1.0000"
    assert r["half_up"] == "[000412,083311]=> [120044],0.0313"
    assert r["s"] == "[[a, b], [c]], 57"
