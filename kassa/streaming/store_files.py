"""Store export files landing in a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.sources import files, schemas


def read_store_file_stream(spark: SparkSession, landing: str, encoding: str = files.LATIN_1) -> DataFrame:
    """Store export CSV files as they land, read with the declared store schema.

    ``source_file`` is the name of the landed file. Each file is picked up
    once: the source records the files it has read in its checkpoint.
    """
    lines = (
        spark.readStream.schema(schemas.STORE_FILE)
        .options(**files.csv_options(encoding))
        .csv(landing)
    )
    return lines.withColumn("source_file", F.col("_metadata.file_name")).select(*schemas.STORE_COLUMNS)


def ingest_store_files(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each landed file's lines to the Parquet table at ``table_path`` exactly once."""
    writer = stream.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
