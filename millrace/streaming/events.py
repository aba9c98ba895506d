"""Purchases matched with the click that led to them, over events read as a stream.

Events come in order of time, give or take ``disorder_hours``.  A purchase is
final once the newest event is further ahead than that.  Purchases that aren't
final yet, and clicks that may still match one, are kept in a versioned table
between batches.  A batch that runs again after a stop reads the same version
and replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.times import micros, wall_clock
from millrace.sources.tables import EVENTS
from millrace.streaming.runner import StreamDirs, read_stream, run_available, work_dirs
from millrace.streaming.tables import read_latest, write_version

MATCH_HOURS = 24


def _hours_before(hours: int, ts: Column) -> Column:
    return F.timestamp_add("HOUR", F.lit(-hours), ts)


def last_clicks(events: DataFrame, hours: int = MATCH_HOURS) -> DataFrame:
    """``event_id, user_id, purchased_at, click_id, clicked_at`` for every purchase in ``events``.

    Users are split by spans of ``hours``, and each click also counts in the
    next span, so one user's whole history never meets in one task.
    """
    span = F.floor(micros("ts") / (hours * 3_600_000_000))
    is_click = F.col("event_type") == "click"
    dealt = events.withColumn("span", F.explode(F.when(is_click, F.array(span, span + 1)).otherwise(F.array(span))))
    so_far = Window.partitionBy("user_id", "span").orderBy("ts", "event_type", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    click = F.last(F.when(is_click, F.struct("event_id", "ts")), ignorenulls=True).over(so_far)
    bought = dealt.withColumn("click", click).filter("event_type = 'purchase'")
    near = F.col("click.ts") >= _hours_before(hours, F.col("ts"))
    return bought.select(
        "event_id",
        "user_id",
        F.col("ts").alias("purchased_at"),
        F.when(near, F.col("click.event_id")).alias("click_id"),
        F.when(near, F.col("click.ts")).alias("clicked_at"),
    )


def match_purchases(
    spark: SparkSession, base_dir: str, dirs: StreamDirs, files_per_batch: int | None = None, disorder_hours: int = 24
) -> DataFrame:
    """Match the purchases in all unread event files and return all matches up to now.

    Final matches are appended to a table under ``dirs``; a later run with the
    same ``dirs`` goes on from there.  An event that comes later than
    ``disorder_hours`` allows is left out, like a copy of one already counted.
    """
    held, out = dirs.sink("open"), dirs.sink("matches")

    def merge(batch: DataFrame, batch_id: int) -> None:
        waiting = read_latest(spark, held, EVENTS, before=batch_id)
        new = batch.filter(F.col("event_type").isin("click", "purchase")).dropna()
        newest = waiting.agg(F.max("ts")).first()[0]
        if newest is not None:
            new = new.filter(F.col("ts") >= _hours_before(disorder_hours, wall_clock(newest)))
        events = waiting.unionByName(new).distinct()
        newest = wall_clock(events.agg(F.max("ts")).first()[0])
        settled = _hours_before(disorder_hours, newest)
        matches = last_clicks(events).filter(F.col("purchased_at") < settled)
        matches.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
        needed = F.when(F.col("event_type") == "click", _hours_before(MATCH_HOURS, settled)).otherwise(settled)
        write_version(events.filter(F.col("ts") >= needed), held, batch_id)

    run_available(read_stream(spark, base_dir, "events", files_per_batch).writeStream.foreachBatch(merge), dirs.checkpoint())
    open_matches = last_clicks(read_latest(spark, held, EVENTS))
    return spark.read.parquet(out).select(*open_matches.columns).unionByName(open_matches)


def click_to_purchase_stream(spark: SparkSession, base_dir: str, dirs: StreamDirs | None = None) -> DataFrame:
    """Every purchase with the user's last click in the 24 hours before it."""
    return match_purchases(spark, base_dir, dirs or work_dirs(spark, "click_to_purchase"))
