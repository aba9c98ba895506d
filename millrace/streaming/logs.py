"""Streaming reports over the access log.

Reports count requests by request time, but the clock is the time at which
lines reach the collector.  A line is late when it is received at or after its
window's end plus the allowed lateness; late lines count nowhere.  A window is
final once the collector's clock is past that deadline by ``disorder_hours``,
which covers lines stored out of order.  A wrong request time, even one in the
future, so never closes a window.

Lines of windows that are still open are kept in a versioned table, merged with
each micro-batch.  Final windows are appended to the report and leave that
table.  A batch that runs again after a stop reads the same version and
replaces its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.logs import parse_lines
from millrace.functions.times import from_micros, micros, wall_clock
from millrace.streaming.runner import StreamDirs, append_parquet, read_stream, run_available, work_dirs
from millrace.streaming.tables import latest_version, write_version


def instant(ts: Column) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` as the ``TIMESTAMP`` instant watermarks need (no time zone applied)."""
    return F.timestamp_micros(micros(ts))


def window_start(ts: Column, minutes: int, shift_minutes: int = 0) -> Column:
    """Start of the aligned ``minutes``-long window holding ``ts``, moved back by ``shift_minutes``."""
    size = minutes * 60_000_000
    start = F.floor(micros(ts) / F.lit(size)) * F.lit(size) - F.lit(shift_minutes * 60_000_000)
    return from_micros(start.cast("bigint"))


def on_time_windows(
    parsed: DataFrame, minutes: int, slide_minutes: int | None = None, lateness_hours: int = 2
) -> DataFrame:
    """Valid lines with ``window_start, window_end, deadline``; late lines removed.

    With ``slide_minutes`` each line falls in every window of length
    ``minutes`` starting at multiples of ``slide_minutes`` that contains it.
    """
    valid = parsed.filter(F.col("valid"))
    slide = slide_minutes or minutes
    n = minutes // slide
    starts = F.array(*[window_start(F.col("request_time"), slide, k * slide) for k in range(n)])
    w = valid.withColumn("window_start", F.explode(starts))
    w = w.withColumn("window_end", F.timestamp_add("MINUTE", F.lit(minutes), F.col("window_start")))
    w = w.withColumn("deadline", F.timestamp_add("HOUR", F.lit(lateness_hours), F.col("window_end")))
    return w.filter(F.col("received_at") < F.col("deadline"))


def late_lines(parsed: DataFrame, minutes: int, lateness_hours: int = 2) -> DataFrame:
    """Valid lines that reach the collector too late for their (tumbling) window."""
    valid = parsed.filter(F.col("valid"))
    ws = window_start(F.col("request_time"), minutes)
    deadline = F.timestamp_add("HOUR", F.lit(lateness_hours), F.timestamp_add("MINUTE", F.lit(minutes), ws))
    return valid.filter(F.col("received_at") >= deadline).select("log_id", "server", "received_at", "request_time")


LINE_COLUMNS = ["log_id", "server", "client", "path", "status", "request_time", "received_at"]


@dataclass(frozen=True)
class OpenLines:
    """How a report holds lines back until their result is final.

    ``prepare`` turns parsed lines into the on-time lines to hold, ``unique``
    names the columns that copies of a line share, ``final_at`` is the clock
    time at which a held line's result can't change any more, and ``report``
    turns held lines into result rows.
    """

    prepare: Callable[[DataFrame], DataFrame]
    unique: list[str]
    final_at: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]
    late: Callable[[DataFrame], DataFrame] | None = field(default=None)


def windowed(minutes: int, keys: dict[str, str], measures: dict[str, Column], slide: int | None = None, having: str = "true") -> OpenLines:
    """Counts by time window and ``keys`` (result name to line column)."""

    def report(lines: DataFrame) -> DataFrame:
        by = [F.col(c).alias(name) for name, c in keys.items()]
        return lines.groupBy("window_start", "window_end", *by).agg(*[c.alias(n) for n, c in measures.items()]).filter(having)

    return OpenLines(
        lambda parsed: on_time_windows(parsed, minutes, slide).select(*LINE_COLUMNS, "window_start", "window_end", "deadline"),
        ["log_id", "window_start"],
        lambda lines: lines.withColumn("final_at", F.col("deadline")),
        report,
        lambda parsed: late_lines(parsed, minutes),
    )


def request_counts() -> OpenLines:
    """``window_start, window_end, server, requests``: hourly windows."""
    return windowed(60, {"server": "server"}, {"requests": F.count(F.lit(1))})


def path_rates() -> OpenLines:
    """``window_start, window_end, url, requests``: 10-minute windows every 5 minutes."""
    return windowed(10, {"url": "path"}, {"requests": F.count(F.lit(1))}, 5)


def server_error_alerts(min_requests: int = 20, min_share: float = 0.05) -> OpenLines:
    """``window_start, window_end, server, requests, server_errors`` of 5-minute windows with many server errors."""
    errors = F.count(F.when(F.col("status").between(500, 599), 1))
    having = f"requests >= {min_requests} and server_errors >= {min_share} * requests"
    return windowed(5, {"server": "server"}, {"requests": F.count(F.lit(1)), "server_errors": errors}, having=having)


def client_sessions(gap_minutes: int = 30, lateness_hours: int = 2) -> OpenLines:
    """``client, session_start, session_end, requests`` per visit.

    A visit ends with more than ``gap_minutes`` without a request.  A line received
    ``lateness_hours`` or more after its request is late.
    """

    def on_time(parsed: DataFrame) -> DataFrame:
        due = F.timestamp_add("HOUR", F.lit(lateness_hours), F.col("request_time"))
        return parsed.filter(F.col("valid") & (F.col("received_at") < due)).select(*LINE_COLUMNS)

    def visits(lines: DataFrame) -> DataFrame:
        order = Window.partitionBy("client").orderBy("request_time", "log_id")
        gap = micros("request_time") - micros(F.lag("request_time").over(order)) > gap_minutes * 60_000_000
        numbered = lines.withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int"))
        return numbered.withColumn("visit", F.sum("_new").over(order)).drop("_new")

    def final_at(lines: DataFrame) -> DataFrame:
        last = F.max("request_time").over(Window.partitionBy("client", "visit"))
        wait = F.lit(gap_minutes + 60 * lateness_hours)
        return visits(lines).withColumn("final_at", F.timestamp_add("MINUTE", wait, last)).drop("visit")

    def report(lines: DataFrame) -> DataFrame:
        return visits(lines).groupBy("client", "visit").agg(
            F.min("request_time").alias("session_start"), F.max("request_time").alias("session_end"), F.count(F.lit(1)).alias("requests")
        ).drop("visit")

    return OpenLines(on_time, ["log_id"], final_at, report)


def run_report(
    spark: SparkSession,
    base_dir: str,
    dirs: StreamDirs,
    job: OpenLines,
    files_per_batch: int | None = None,
    disorder_hours: int = 1,
) -> DataFrame:
    """Feed all unread log files to ``job`` and return its rows: final ones, and open ones as they stand.

    Only final rows are appended to the report's table.  A later run with the
    same ``dirs`` goes on from there.
    """
    held, clocks, out, late = (dirs.sink(name) for name in ("open", "clock", "out", "late"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        before, past = latest_version(spark, held, batch_id), latest_version(spark, clocks, batch_id)
        clock = spark.read.parquet(past) if past else batch.select("received_at").limit(0)
        was = clock.agg(F.max("received_at")).first()[0]
        now = clock.union(batch.select("received_at")).agg(F.max("received_at").alias("received_at"))
        now = now.first()[0]
        parsed = parse_lines(batch)
        lines = job.prepare(parsed)
        passed = lambda c, t: F.timestamp_add("HOUR", F.lit(disorder_hours), c) <= wall_clock(t)
        if was is not None:
            # What would have been final by the last batch has been reported: it never changes.
            lines = job.final_at(lines).filter(~passed(F.col("final_at"), was)).drop("final_at")
        if before:
            lines = lines.unionByName(spark.read.parquet(before).drop("final"))
        lines = job.final_at(lines.dropDuplicates(job.unique)).withColumn("final", passed(F.col("final_at"), now)).drop("final_at")
        write_version(lines, held + "-all", batch_id)
        lines = spark.read.parquet(os.path.join(held + "-all", f"v={batch_id}"))
        job.report(lines.filter("final")).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
        write_version(lines.filter("not final"), held, batch_id)
        if job.late:
            job.late(parsed).write.mode("overwrite").parquet(os.path.join(late, f"batch={batch_id}"))
        write_version(spark.createDataFrame([(now,)], "received_at timestamp_ntz"), clocks, batch_id)

    stream = read_stream(spark, base_dir, "access_log", files_per_batch)
    run_available(stream.writeStream.foreachBatch(merge), dirs.checkpoint())
    still_open = job.report(spark.read.parquet(latest_version(spark, held)))
    return spark.read.parquet(out).select(*still_open.columns).unionByName(still_open)


def request_counts_stream(spark: SparkSession, base_dir: str, dirs: StreamDirs | None = None) -> DataFrame:
    return run_report(spark, base_dir, dirs or work_dirs(spark, "request_counts_stream"), request_counts())


def path_rate_sliding_stream(spark: SparkSession, base_dir: str, dirs: StreamDirs | None = None) -> DataFrame:
    return run_report(spark, base_dir, dirs or work_dirs(spark, "path_rate_sliding_stream"), path_rates())


def server_error_alert_stream(spark: SparkSession, base_dir: str, dirs: StreamDirs | None = None) -> DataFrame:
    alerts = run_report(spark, base_dir, dirs or work_dirs(spark, "server_error_alert_stream"), server_error_alerts())
    return alerts.select("window_start", "server", "requests", "server_errors")


def client_session_stream(spark: SparkSession, base_dir: str, dirs: StreamDirs | None = None) -> DataFrame:
    return run_report(spark, base_dir, dirs or work_dirs(spark, "client_session_stream"), client_sessions())


def deduplicated_requests(log_stream: DataFrame, hours: int = 24) -> DataFrame:
    """Parsed rows (valid and invalid) with copies of a ``log_id`` arriving within ``hours`` dropped."""
    timed = log_stream.withColumn("_received", instant(F.col("received_at")))
    once = timed.withWatermark("_received", f"{hours} hours").dropDuplicatesWithinWatermark(["log_id"])
    return parse_lines(once.drop("_received"))


def log_dedupe_stream(spark: SparkSession, base_dir: str, dirs: StreamDirs | None = None) -> DataFrame:
    """Each valid request once.

    One stream appends valid and invalid lines, told apart by ``valid``, to a
    single table, so the log is read and deduplicated once.  A later run with
    the same ``dirs`` goes on from the saved progress.
    """
    dirs = dirs or work_dirs(spark, "log_dedupe_stream")
    append_parquet(deduplicated_requests(read_stream(spark, base_dir, "access_log")), dirs)
    cols = ["log_id", "server", "client", "request_time", "method", "path", "status", "bytes"]
    return spark.read.parquet(dirs.sink()).filter("valid").select(*cols)
