"""Crawl snapshot kept current from the crawl store read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.urls import url_key
from millrace.streaming.runner import read_stream, run_available, work_dirs
from millrace.streaming.tables import read_latest, write_version

SNAPSHOT = T.StructType(
    [
        T.StructField("url_key", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetch_count", T.LongType()),
        T.StructField("html", T.StringType()),
    ]
)


def merge_snapshot(snapshot: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert fetches into a snapshot: a newer fetch replaces the stored row, an older never does.

    ``fetch_count`` adds up.  Both sides are keyed by URL key; merging the
    same fetches into a snapshot that already holds them must be avoided by
    the caller (batches are merged once each, see :mod:`millrace.streaming.tables`).
    """
    new = fetches.select(
        url_key(F.col("url")).alias("url_key"),
        "page_id",
        "url",
        "fetched_at",
        "http_status",
        F.lit(1).cast("bigint").alias("fetch_count"),
        "html",
    )
    both = snapshot.select(*SNAPSHOT.fieldNames()).unionByName(new)
    w = Window.partitionBy("url_key").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    ranked = both.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_count", F.sum("fetch_count").over(Window.partitionBy("url_key"))
    )
    return ranked.filter(F.col("_rn") == 1).select(
        "url_key", "page_id", "url", "fetched_at", "http_status", F.col("_count").alias("fetch_count"), "html"
    )


def maintain_snapshot(spark: SparkSession, base_dir: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Merge every unread file of ``web_pages`` into the versioned snapshot under ``root``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        current = read_latest(spark, root, SNAPSHOT, before=batch_id)
        write_version(merge_snapshot(current, batch), root, batch_id)

    writer = read_stream(spark, base_dir, "web_pages", files_per_batch).writeStream.foreachBatch(merge_batch)
    run_available(writer, checkpoint)


def crawl_snapshot_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url_key, page_id, url, fetched_at, http_status, fetch_count`` of the snapshot after reading everything."""
    dirs = work_dirs(spark, "crawl_snapshot_stream")
    maintain_snapshot(spark, base_dir, dirs.sink("snapshot"), dirs.checkpoint())
    return read_latest(spark, dirs.sink("snapshot"), SNAPSHOT).drop("html")
