"""Incremental ingest of the access log into the parsed request table.

Each run reads only log files not read by earlier runs (the checkpoint of a
``trigger(availableNow=True)`` stream is the record of progress), parses them,
and merges by ``log_id``: unseen ids are inserted, stored ids skipped, so a
copy delivered in a later run is never stored twice.  Invalid lines go to a
quarantine table.  Every micro-batch writes its own partition
``batch=<id>`` with overwrite, so a batch re-run after a stop replaces its own
partial output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.logs import PARSED_COLUMNS, parse_lines
from millrace.streaming.runner import read_stream, run_available, work_dirs


def _stored_ids(spark: SparkSession, table: str, before: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return spark.read.parquet(table).filter(F.col("batch") < before).select("log_id")


def ingest_runs(spark: SparkSession, base_dir: str, root: str, files_per_batch: int | None = None) -> None:
    """One run: merge all unread log files into ``root/requests`` and ``root/quarantine``."""
    requests = os.path.join(root, "requests")
    quarantine = os.path.join(root, "quarantine")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        valid = parsed.filter(F.col("valid")).select(*PARSED_COLUMNS).distinct()
        stored = _stored_ids(spark, requests, batch_id)
        if stored is not None:
            valid = valid.join(stored, "log_id", "left_anti")
        valid.write.mode("overwrite").parquet(os.path.join(requests, f"batch={batch_id}"))
        bad = parsed.filter(~F.col("valid")).select("log_id", "server", "line").distinct()
        bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))

    writer = read_stream(spark, base_dir, "access_log", files_per_batch).writeStream.foreachBatch(merge_batch)
    run_available(writer, os.path.join(root, "_progress"))


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "requests")).select(*PARSED_COLUMNS)


def access_log_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    dirs = work_dirs(spark, "access_log_incremental_ingest")
    ingest_runs(spark, base_dir, dirs.root)
    return read_ingested(spark, dirs.root)
