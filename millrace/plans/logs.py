"""Access-log jobs: each reads ``access_log`` under ``base_dir`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.logs import valid_requests
from millrace.operators import crawl, log_copies, logs, visits
from millrace.sources.storage import new_work_dir
from millrace.sources.tables import access_log, web_pages


def access_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.access_log_parse(access_log(spark, base_dir))


def access_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that do not parse, once per ``log_id``: ``log_id, server, line``."""
    return logs.quarantine(access_log(spark, base_dir))


def url_access_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.url_access_frequency(access_log(spark, base_dir))


def server_request_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.server_request_frequency(access_log(spark, base_dir))


def top_urls_daily(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return logs.top_urls_daily(access_log(spark, base_dir), k)


def status_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.status_daily_summary(access_log(spark, base_dir))


def hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.hourly_traffic(access_log(spark, base_dir))


def top_clients(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return logs.top_clients(access_log(spark, base_dir), k)


def referer_host_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.referer_host_frequency(access_log(spark, base_dir))


def search_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.search_term_frequency(access_log(spark, base_dir))


def user_agent_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.user_agent_frequency(access_log(spark, base_dir))


def path_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.path_error_rate(access_log(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.late_arrival_report(access_log(spark, base_dir))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.redelivery_report(access_log(spark, base_dir))


def normalized_path_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.normalized_path_frequency(access_log(spark, base_dir))


def daily_unique_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.daily_unique_clients(access_log(spark, base_dir))


def bot_traffic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.bot_traffic_share(access_log(spark, base_dir))


def client_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.client_sessions(access_log(spark, base_dir))


def path_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.path_transitions(access_log(spark, base_dir))


def distinct_clients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.distinct_clients_approx(access_log(spark, base_dir))


def bytes_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.bytes_percentiles_approx(access_log(spark, base_dir))


def heavy_hitter_paths_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.heavy_hitter_paths(access_log(spark, base_dir))


def traffic_anomaly_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.traffic_anomalies(access_log(spark, base_dir))


def referer_crawl_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.referer_crawl_join(valid_requests(access_log(spark, base_dir), "referer"), web_pages(spark, base_dir))


def concurrent_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most visits open at once in each hour."""
    return visits.concurrent_visits(access_log(spark, base_dir))


def distinct_clients_by_period(
    spark: SparkSession, base_dir: str, lengths: tuple[int, ...] = (1, 7, 30), summaries: str | None = None
) -> DataFrame:
    """Distinct clients of ranges of days, from the daily summaries at ``summaries``; by default they are written first."""
    if summaries is None:
        summaries = new_work_dir(spark, "daily-clients")
        visits.daily_clients(access_log(spark, base_dir)).write.parquet(summaries)
    return visits.clients_by_period(spark.read.parquet(summaries), lengths)


def frequent_click_paths(spark: SparkSession, base_dir: str, min_share: float = 0.001) -> DataFrame:
    """Sequences of urls that at least ``min_share`` of all visits follow."""
    return visits.frequent_click_paths(access_log(spark, base_dir), min_share)


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the clients first seen in a week come back in each later week."""
    return visits.visitor_retention(access_log(spark, base_dir))


def access_log_anonymize(spark: SparkSession, base_dir: str, secret: str = "open", path: str | None = None) -> DataFrame:
    """A copy of the requests to share, written as a table at ``path`` (a new work folder by default).

    The default secret is public and only fit for trying the job out: pass one of your own before sharing.
    """
    path = path or new_work_dir(spark, "shared-log")
    log_copies.anonymized_requests(access_log(spark, base_dir), secret).write.parquet(path)
    return spark.read.parquet(path)


def server_log_rebuild(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Daily log files of each server, written under ``path`` (a new work folder by default), and the lines they hold."""
    lines = log_copies.server_log_lines(access_log(spark, base_dir))
    log_copies.write_server_logs(lines, path or new_work_dir(spark, "server-logs"))
    return lines
