"""Distinct clients of periods, phrases with repeated words, and log reports on odd referers and outages."""

import os
import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from millrace.operators import logs, phrases, visits
from millrace.plans import logs as log_plans
from millrace.plans import text as text_plans
from millrace.sources.tables import SCHEMAS


def test_clients_of_periods_are_within_two_percent(spark, sf001):
    seen = defaultdict(set)
    for r in log_plans.access_log_parse(spark, sf001).collect():
        seen[r.request_time.date()].add(r.client)
    got = {(r.day, r.days): r.clients for r in log_plans.distinct_clients_by_period(spark, sf001, (1, 3, 30, 3)).collect()}
    first, last = min(seen), max(seen)
    days = [first + timedelta(i) for i in range((last - first).days + 1)]
    assert set(got) == {(d, n) for d in days for n in (1, 3, 30)}
    for (day, n), clients in got.items():
        exact = len(set().union(*(seen[day - timedelta(i)] for i in range(n))))
        assert abs(clients - exact) <= 0.02 * exact


def line(client, day, target="/", referer="-"):
    """A made-up log line."""
    return f'{client} - - [{day:02}/Mar/2026:10:00:00 +0000] "GET {target} HTTP/1.1" 200 1 "{referer}" "-"'


def log_of(spark, lines):
    rows = [(i, "a", datetime(2026, 3, 1), text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["access_log"])


def test_days_without_requests(spark):
    summaries = visits.daily_clients(log_of(spark, [line("x", 1), line("y", 1), line("x", 4)]))
    got = {(r.day, r.days): r.clients for r in visits.clients_by_period(summaries, [1, 4]).collect()}
    at = lambda d: date(2026, 3, d)
    assert [round(got[at(d), 1]) for d in range(1, 5)] == [2, 0, 0, 1]
    assert [round(got[at(d), 4]) for d in range(1, 5)] == [2, 2, 2, 2]
    assert visits.clients_by_period(summaries.limit(0)).collect() == []


def test_phrases_with_repeated_words(spark):
    files = spark.createDataFrame([(1, "A a-a\nA. b"), (2, "a b a"), (3, None), (4, "a b a")], "file_id bigint, body string")
    index = os.path.join(tempfile.mkdtemp(prefix="phrases-"), "index")
    phrases.write_phrase_index(files, index)
    got = phrases.search_phrases(spark, index, ["a a", "a a", "B", "a b a", "...", None, "b b"]).collect()
    want = {("a a", 1, 3, 1), ("B", 1, 1, 5), ("B", 2, 1, 2), ("B", 4, 1, 2), ("a b a", 2, 1, 1), ("a b a", 4, 1, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_terms_of_very_long_referers(spark):
    many = "&".join(f"p{i}=1" for i in range(100_000))
    referers = [f"https://search.example/s?{many}&q=cats&q=dogs", "https://search.example/?q", "https://search.example/?aq=1#?q=2", "-"]
    got = logs.search_term_frequency(log_of(spark, [line("x", 1, referer=r) for r in referers])).collect()
    assert sorted(tuple(r) for r in got) == [("", 1, 1), ("cats", 1, 1)]


def test_hours_without_traffic_are_anomalies(spark):
    hours = [h for h in range(24) for _ in range(50) if h != 12]
    lines = [line("x", 1).replace(":10:00:00", f":{h:02}:00:00") for h in hours]
    got = logs.traffic_anomalies(log_of(spark, lines)).filter("is_anomaly").collect()
    assert [(r.hour_start, r.requests, r.reason) for r in got] == [(datetime(2026, 3, 1, 12), 0, "volume")]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "Europe/Berlin"])
def test_hours_ignore_time_zones(spark, sf001, zone):
    want = sorted(tuple(r) for r in log_plans.concurrent_visits(spark, sf001).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert sorted(tuple(r) for r in log_plans.concurrent_visits(spark, sf001).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_single_files_from_bundles(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="bundles-"), "packed")
    bodies = {r.file_id: r.body for r in text_plans.text_files(spark, sf001).collect()}
    text_plans.small_file_compaction(spark, sf001, 5000, root)
    some = sorted(bodies)[::40]
    for ids in ([*some, some[0], None, -1], [], [None]):
        got = text_plans.bundle_table(spark, sf001, tuple(ids), root).collect()
        want = {i: bodies[i] for i in ids if bodies.get(i) is not None}
        assert {r.file_id: r.body for r in got} == want and len(got) == len(want)
