"""Streams of web order lines landing as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.dates import calendar_day
from kassa.operators import mining
from kassa.plans import ingest as loading
from kassa.sources import schemas


def read_web_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Web order lines arriving as Parquet files in ``landing``, with the declared schema."""
    reader = spark.readStream.schema(schemas.WEB_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Append every line ---------------------------------------------------------------


def ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving line to the Parquet table at ``table_path``.

    The file sink commits each micro-batch in its own log next to the
    checkpointed source offsets, so a restart neither loses nor repeats a
    line; readers of ``table_path`` see committed batches only.
    """
    return _start(stream.writeStream.format("parquet").option("path", table_path), checkpoint, available_now)


# Running counts ------------------------------------------------------------------


def delivery_counts(stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running line counts per delivery method, kept in restartable state.

    After each micro-batch the complete count table (one row per method) is
    written over ``result_path``; rewriting the whole small table makes a
    replayed batch harmless.
    """
    counts = stream.groupBy("delivery_method").agg(F.count(F.lit(1)).alias("n_deliveries"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


# Daily revenue with corrections and lateness ---------------------------------------


def daily_revenue(
    stream: DataFrame,
    result_path: str,
    late_path: str,
    checkpoint: str,
    lateness_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily web revenue per order day: resent lines dropped, corrections applied,
    lines later than ``lateness_days`` after their order time set aside.

    Event time is ``order_date``. A line counts when it arrives at most
    ``lateness_days`` after it; the others go to ``late_path``. The counted lines
    are kept beside the result, by order day, each in its newest version (all
    versions of a line have the same order time). A micro-batch is merged into the
    days it touches, which the lateness bounds, and these days are summed anew. So
    a replayed batch changes nothing, and no total depends on an earlier one.
    """
    spark = stream.sparkSession
    lines_path = result_path.rstrip("/") + "_lines"
    columns = ["order_id", "line_no", "received_at", "order_day", "line_revenue"]
    on_time = F.col("received_at") <= F.col("order_date") + F.expr(f"INTERVAL {lateness_days} DAYS")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(~on_time).write.mode("overwrite").parquet(f"{late_path}/batch={batch_id}")
        counted = batch.where(on_time).withColumn("order_day", calendar_day("order_date")).select(*columns)
        counted = counted.withColumn("day_number", F.unix_date("order_day"))
        days = loading.upsert_keyed(spark, counted, lines_path, loading.WEB_KEYS, "received_at", "day_number", 1)
        if days:
            sums = loading.read_keyed(spark, lines_path, [*columns, "day_number"], days).groupBy("day_number", "order_day")
            sums = sums.agg(F.sum("line_revenue").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
            writer = sums.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("day_number").parquet(result_path)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_daily_revenue(spark: SparkSession, result_path: str) -> DataFrame:
    """The streamed daily revenue table."""
    return spark.read.parquet(result_path).select("order_day", "revenue", "n_lines")


# Current version of each line ---------------------------------------------------------


def upsert_current(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the current-lines table at ``table_path``.

    A line replaces the stored one only with a later ``received_at``; the
    merge rewrites just the order-number ranges the batch touches and is a
    no-op when a batch is replayed after a restart.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        loading.upsert_web_lines(spark, batch, table_path)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


# Suggestions for incoming orders -----------------------------------------------------------


def order_predictions(
    stream: DataFrame,
    rules: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Suggested products per web order, refreshed as the order's lines arrive.

    ``rules`` are mined before the stream starts and persisted. The products
    of every order are kept in a table beside ``table_path``, which each
    micro-batch is merged into, so a line counts however late it arrives. The
    orders that a batch touches are scored anew; a replayed batch changes nothing.
    """
    spark = stream.sparkSession
    items_path = table_path.rstrip("/") + "_items"

    def write(batch: DataFrame, batch_id: int) -> None:
        items = batch.where("product_id IS NOT NULL").select("order_id", "product_id", F.lit(0).alias("_version")).distinct()
        items = items.persist()
        touched = loading.upsert_keyed(spark, items, items_path, ["order_id", "product_id"], "_version", "order_id")
        if touched:
            stored = loading.read_keyed(spark, items_path, ["order_id", "product_id"], touched)
            orders = stored.join(items.select("order_id").distinct(), "order_id", "left_semi")
            orders = orders.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
            scored = mining.predict(orders, rules, ["order_id"]).withColumn("_batch", F.lit(batch_id))
            loading.upsert_keyed(spark, scored, table_path, ["order_id"], "_batch", "order_id")
        items.unpersist()

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)
