"""Each job with a reference statement returns exactly the statement's rows."""

import os

import pytest

from millrace.plans import crawl, logs, records, sales, text
from millrace.plans.sql import available, reference_sql
from millrace.sources.tables import SCHEMAS
from millrace.streaming import clicks, events

from compare import diff, duckdb_rows, same, spark_rows

TABLES = list(SCHEMAS)
JOBS = {}
for module in (text, logs, crawl, records, sales, events, clicks):
    for name in available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, dataset):
    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    df = JOBS[name](spark, base)
    got = spark_rows(df)
    want = duckdb_rows(reference_sql(name), base, TABLES, df.columns)
    assert same(got, want), diff(got, want)


TIME_JOBS = ["hourly_traffic", "status_daily_summary", "top_urls_daily", "client_sessions", "late_arrival_report", "access_log_parse"]


@pytest.mark.parametrize("name", TIME_JOBS)
def test_time_jobs_ignore_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = spark_rows(JOBS[name](spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    df = JOBS[name](spark, sf001)
    assert got == duckdb_rows(reference_sql(name), sf001, TABLES, df.columns)
