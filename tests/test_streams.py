"""Streams give the batch result whatever the batch sizes, and survive restarts.

Each test splits a table into several Parquet files (in a fresh folder),
delivers half of them, runs the stream one file per batch, delivers the
rest and runs again from the saved progress.
"""

import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from millrace.plans import crawl as crawl_plans
from millrace.plans import logs as log_plans
from millrace.plans import text as text_plans
from millrace.sources.tables import SCHEMAS, access_log, read_table
from millrace.streaming import clicks, crawl, ingest, text
from millrace.streaming import logs as log_streams
from millrace.streaming.runner import StreamDirs
from millrace.streaming.tables import read_latest


def _split(spark, base, table, order, parts, dest):
    df = read_table(spark, base, table).orderBy(order)
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    folder = os.path.join(dest, f"{table}.parquet")
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(dest, f"chunk-{i}"))
    return folder, [os.path.join(dest, f"chunk-{i}") for i in range(parts)]


def _deliver(chunks, folder, which):
    os.makedirs(folder, exist_ok=True)
    for i in which:
        for f in os.listdir(chunks[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunks[i], f), os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _on_time(spark, base, hours):
    """Valid lines, each once, received less than ``hours`` after the request (by the parse job)."""
    times = access_log(spark, base).select("log_id", "received_at").distinct()
    return [
        r
        for r in log_plans.access_log_parse(spark, base).join(times, "log_id").collect()
        if r.received_at < r.request_time + timedelta(hours=hours)
    ]


def _future_line(spark, folder):
    """A made-up line whose request time lies a month ahead."""
    line = '10.0.0.9 - - [30/Apr/2026:00:00:00 +0000] "GET /ahead HTTP/1.1" 200 1 "-" "-"'
    row = [(-5, "ahead", datetime(2026, 3, 2), line)]
    spark.createDataFrame(row, SCHEMAS["access_log"]).coalesce(1).write.parquet(folder)


def test_windowed_counts_ignore_batches_and_future_times(spark, sf001):
    dest = tempfile.mkdtemp(prefix="stream-test-")
    folder, chunks = _split(spark, sf001, "access_log", "received_at", 6, dest)
    _future_line(spark, os.path.join(dest, "ahead"))
    dirs = StreamDirs(os.path.join(dest, "work"))
    _deliver(chunks[:1] + [os.path.join(dest, "ahead")] + chunks[1:], folder, range(4))
    log_streams.run_report(spark, dest, dirs, log_streams.request_counts(), 1)
    _deliver(chunks[:1] + [os.path.join(dest, "ahead")] + chunks[1:], folder, range(4, 7))
    got = log_streams.run_report(spark, dest, dirs, log_streams.request_counts(), 1)
    again = log_streams.run_report(spark, dest, dirs, log_streams.request_counts(), 1)
    want, times = Counter(), {r.log_id: r.received_at for r in access_log(spark, sf001).collect()}
    for r in log_plans.access_log_parse(spark, sf001).collect():
        start = r.request_time.replace(minute=0, second=0, microsecond=0)
        if times[r.log_id] < start + timedelta(hours=3):
            want[start, r.server] += 1
    want[datetime(2026, 4, 30), "ahead"] = 1
    assert {(r.window_start, r.server): r.requests for r in got.collect()} == want
    assert _rows(again) == _rows(got)


def test_sessions_hold_all_on_time_lines(spark, sf001):
    dest = tempfile.mkdtemp(prefix="stream-test-")
    folder, chunks = _split(spark, sf001, "access_log", "received_at", 3, dest)
    _deliver(chunks, folder, range(3))
    got = log_streams.run_report(spark, dest, StreamDirs(os.path.join(dest, "work")), log_streams.client_sessions(), 1)
    lines, want = sorted(_on_time(spark, sf001, 2), key=lambda r: (r.client, r.request_time)), []
    for r in lines:
        if want and want[-1][0] == r.client and r.request_time - want[-1][2] <= timedelta(minutes=30):
            want[-1] = (*want[-1][:2], r.request_time, want[-1][3] + 1)
        else:
            want.append((r.client, r.request_time, r.request_time, 1))
    assert _rows(got) == sorted(want)


def test_alert_is_raised(spark):
    """Made-up lines: one server fails three times in twenty-five requests."""
    dest = tempfile.mkdtemp(prefix="stream-test-")
    at = datetime(2026, 3, 2, 10, 1)
    line = '10.0.0.1 - - [02/Mar/2026:10:01:00 +0000] "GET /x HTTP/1.1" {} 1 "-" "-"'
    rows = [(i, s, at, line.format(500 if i < 3 and s == "a" else 200)) for s in "ab" for i in range(25)]
    rows = [(i + 100 * (s == "b"), s, t, x) for i, s, t, x in rows]
    spark.createDataFrame(rows, SCHEMAS["access_log"]).write.parquet(os.path.join(dest, "access_log.parquet"))
    got = log_streams.server_error_alert_stream(spark, dest).collect()
    assert [tuple(r)[1:] for r in got] == [("a", 25, 3)]


def test_word_counts_and_snapshot_survive_restart(spark, sf001):
    dest = tempfile.mkdtemp(prefix="stream-test-")
    folder, chunks = _split(spark, sf001, "text_files", "modified_at", 4, dest)
    root, ckpt = os.path.join(dest, "counts"), os.path.join(dest, "ckpt")
    _deliver(chunks, folder, range(2))
    text.maintain_word_counts(spark, dest, root, ckpt, 1)
    text.maintain_word_counts(spark, dest, root, ckpt, 1)  # a rerun with nothing new changes nothing
    _deliver(chunks, folder, range(2, 4))
    text.maintain_word_counts(spark, dest, root, ckpt, 1)
    assert _rows(read_latest(spark, root, text.COUNTS)) == _rows(text_plans.word_count(spark, sf001))

    folder, chunks = _split(spark, sf001, "web_pages", "page_id", 3, os.path.join(dest, "pages"))
    base = os.path.join(dest, "pages")
    root, ckpt = os.path.join(base, "snap"), os.path.join(base, "ckpt")
    _deliver(chunks, folder, [2])
    crawl.maintain_snapshot(spark, base, root, ckpt, 1)
    _deliver(chunks, folder, [0, 1])
    crawl.maintain_snapshot(spark, base, root, ckpt, 1)
    got = read_latest(spark, root, crawl.SNAPSHOT).drop("html")
    assert _rows(got) == _rows(crawl_plans.latest_page_per_url(spark, sf001))


def test_incremental_ingest_keeps_each_log_id_once(spark, sf001):
    dest = tempfile.mkdtemp(prefix="ingest-test-")
    folder, chunks = _split(spark, sf001, "access_log", "received_at", 5, dest)
    root = os.path.join(dest, "work")
    for upto in (2, 2, 4, 5):
        _deliver(chunks, folder, [i for i in range(upto) if not os.path.exists(os.path.join(folder, f"part-{i:03d}.parquet"))])
        ingest.ingest_runs(spark, dest, root, 1)
    got = ingest.read_ingested(spark, root)
    assert got.count() == got.select("log_id").distinct().count()
    assert _rows(got) == _rows(log_plans.access_log_parse(spark, sf001))
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    assert quarantine.filter(F.col("line").isNull()).count() > 0


def test_unconverted_clicks_ignore_batches_and_restarts(spark):
    """Made-up events at shared instants, on both sides of each limit."""
    dest = tempfile.mkdtemp(prefix="clicks-test-")
    start, us = datetime(2026, 3, 28, 22), timedelta(microseconds=1)
    day = timedelta(hours=24)
    events = [
        (1, start, 7, "click"), (2, start + day, 7, "purchase"),  # converted at the last moment
        (3, start + us, 8, "click"), (4, start + us + day + us, 8, "purchase"),  # a microsecond late
        (5, start + 2 * us, 9, "click"), (6, start + 2 * us, 9, "purchase"),  # at once
        (7, start + 3 * us, 9, "click"), (7, start + 3 * us, 9, "click"), (8, start + 3 * us, 9, "click"),
        (9, start + 4 * us, 7, "click"), (10, start + 4 * us + day, 1, "view"),  # not decided yet
        (None, start + 9 * day, 1, "view"),
    ]
    parts = [[e] for e in sorted(events[:11], key=lambda e: e[1])] + [events[11:]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMAS["events"]).coalesce(1).write.parquet(os.path.join(dest, f"chunk-{i}"))
    chunks, folder = [os.path.join(dest, f"chunk-{i}") for i in range(12)], os.path.join(dest, "events.parquet")
    one = StreamDirs(os.path.join(dest, "one"))
    for upto in ((0, 5), (5, 12)):
        _deliver(chunks, folder, range(*upto))
        got = clicks.report_unconverted(spark, dest, one, 2)
    want = [(3, 8, start + us), (7, 9, start + 3 * us), (8, 9, start + 3 * us)]
    assert _rows(got) == want
    assert _rows(clicks.report_unconverted(spark, dest, one)) == want
    assert _rows(clicks.unconverted_click_stream(spark, dest)) == want


def test_windows_ignore_time_zones(spark, sf001):
    """In batches, the hours of a log do not depend on the session's time zone."""
    dest = tempfile.mkdtemp(prefix="stream-test-")
    folder, chunks = _split(spark, sf001, "access_log", "received_at", 3, dest)
    _deliver(chunks, folder, range(3))
    before, results = spark.conf.get("spark.sql.session.timeZone"), []
    for zone, files in (("UTC", None), ("Asia/Tokyo", 1)):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            dirs = StreamDirs(os.path.join(dest, f"work-{files}"))
            results.append(_rows(log_streams.run_report(spark, dest, dirs, log_streams.request_counts(), files)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
