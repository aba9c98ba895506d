"""Sessionization of timestamped events per key that stays parallel under key skew.

A plain ``Window.partitionBy(client).orderBy(time)`` sends every event of a
client to one task, and a crawler that makes a third of all requests would
then be sorted by a single task.  Here events are partitioned by
``(key, hour)`` instead.  Gaps are found inside each hour; what crosses an
hour boundary is resolved from a small per-``(key, hour)`` summary (first and
last event of each hour), whose own window per key holds one row per active
hour, not one per event.  The result equals the sequential definition:
a new session starts at a key's first event and after every gap longer than
``gap``; events with equal times are ordered by ``tie``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import from_micros, micros


def sessionize(
    events: DataFrame,
    key: str,
    time: str,
    tie: str,
    gap_seconds: int = 1800,
    carry: str | None = None,
) -> DataFrame:
    """Add ``session_start`` (time of the session's first event) to each event.

    With ``carry`` set, also add ``prev_<carry>``: the value of that column on
    the previous event of the same session (null on a session's first event).
    """
    gap = gap_seconds * 1_000_000
    e = events.withColumn("_t", micros(time)).withColumn("_b", F.floor(F.col("_t") / F.lit(3_600_000_000)))
    order = [F.col("_t"), F.col(tie)]
    w_in = Window.partitionBy(key, "_b").orderBy(*order)
    e = e.withColumn("_prev_t", F.lag("_t").over(w_in))
    if carry:
        e = e.withColumn("_prev_c", F.lag(carry).over(w_in))
    # Starts decided inside the hour (the hour's first event is settled below).
    e = e.withColumn("_start_in", F.col("_prev_t").isNotNull() & (F.col("_t") - F.col("_prev_t") > gap))

    # One row per (key, hour): its first and last event and its last in-hour start.
    last_struct = F.max(F.struct(*order, *( [F.col(carry).alias("c")] if carry else [] ))).alias("_last")
    summary = e.groupBy(key, "_b").agg(
        F.min("_t").alias("_first_t"),
        last_struct,
        F.max(F.when(F.col("_start_in"), F.col("_t"))).alias("_last_start_in"),
    )
    w_b = Window.partitionBy(key).orderBy("_b")
    summary = (
        summary.withColumn("_prev_last_t", F.lag(F.col("_last._t")).over(w_b))
        .withColumn("_first_is_start", F.col("_prev_last_t").isNull() | (F.col("_first_t") - F.col("_prev_last_t") > gap))
        .withColumn(
            "_hour_last_start",
            F.coalesce(F.col("_last_start_in"), F.when(F.col("_first_is_start"), F.col("_first_t"))),
        )
        .withColumn(
            "_carry_start",
            F.last("_hour_last_start", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    cols = ["_first_t", "_first_is_start", "_carry_start"]
    if carry:
        summary = summary.withColumn("_prev_hour_c", F.lag(F.col("_last.c")).over(w_b))
        cols.append("_prev_hour_c")
    e = e.join(summary.select(key, "_b", *cols), [key, "_b"])
    is_start = F.when(F.col("_prev_t").isNull(), F.col("_first_is_start")).otherwise(F.col("_start_in"))
    e = e.withColumn("_is_start", is_start)
    w_run = w_in.rowsBetween(Window.unboundedPreceding, 0)
    start_t = F.coalesce(F.max(F.when(F.col("_is_start"), F.col("_t"))).over(w_run), F.col("_carry_start"))
    e = e.withColumn("session_start", from_micros(start_t))
    if carry:
        prev = F.when(F.col("_is_start"), F.lit(None)).otherwise(
            F.when(F.col("_prev_t").isNull(), F.col("_prev_hour_c")).otherwise(F.col("_prev_c"))
        )
        e = e.withColumn(f"prev_{carry}", prev)
    return e.drop(*[c for c in e.columns if c.startswith("_")])
