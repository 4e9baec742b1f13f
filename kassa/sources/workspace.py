"""Where jobs put what they write.

Jobs that save tables, exports or checkpoints need a folder every executor can
reach. The cluster names one in ``spark.checkpoint.dir``; it is read from the
session. Only when a session has none does the job derive one beside the SQL
warehouse, which is shared storage as well.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set beside the warehouse if unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    folder = f"{shared_folder(spark)}/kassa/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
    _made.add(folder)
    return folder


#: Folders that this process named, and so may remove.
_made: set[str] = set()


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`job_folder` made in this process; any other path is an error."""
    if folder not in _made:
        raise ValueError(f"{folder} was not made in this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _made.remove(folder)


def job_database(spark: SparkSession, job: str, folder: str) -> str:
    """A new catalog database for one run of ``job``, stored under ``folder``."""
    name = "kassa_" + re.sub(r"[^0-9a-z_]", "_", job.lower()) + "_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}/warehouse'")
    return name
