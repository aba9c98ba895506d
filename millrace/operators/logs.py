"""Batch reports over the web server access log.

Each report starts from :func:`millrace.functions.logs.valid_requests`: lines
parsed map-side, invalid ones dropped, each ``log_id`` once.  That
deduplication is the one shuffle every report shares (keyed by ``log_id``,
which has no hot values); the report's own grouping is a second, map-side
combined aggregation, so hot groups such as ``/index.html`` or a crawler
client are pre-aggregated inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions import pyudf
from millrace.functions.logs import PARSED_COLUMNS, hour_start, invalid_lines, parse_lines, valid_requests
from millrace.functions.times import from_micros, micros
from millrace.operators.sessions import sessionize
from millrace.operators.text import top_k_per_group


def _bytes0() -> Column:
    return F.coalesce(F.col("bytes"), F.lit(0))


def access_log_parse(log: DataFrame) -> DataFrame:
    """Typed request rows, one per valid ``log_id``."""
    return valid_requests(log, *PARSED_COLUMNS).select(*PARSED_COLUMNS)


def quarantine(log: DataFrame) -> DataFrame:
    """Lines that do not parse: ``log_id, server, line``."""
    return invalid_lines(log)


def url_access_frequency(log: DataFrame) -> DataFrame:
    """``url, n``: requests per path (target before ``?``, as written)."""
    return valid_requests(log, "path").groupBy(F.col("path").alias("url")).agg(F.count(F.lit(1)).alias("n"))


def server_request_frequency(log: DataFrame) -> DataFrame:
    """``server, requests, invalid_lines, bytes_sent`` for every server in the log."""
    lines = parse_lines(log).select("log_id", "server", "valid", "bytes").distinct()
    return lines.groupBy("server").agg(
        F.count(F.when(F.col("valid"), 1)).alias("requests"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_lines"),
        F.coalesce(F.sum(F.when(F.col("valid"), _bytes0())), F.lit(0)).cast("bigint").alias("bytes_sent"),
    )


def top_urls_daily(log: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, url, n``: the ``k`` most requested paths of each UTC day."""
    counts = (
        valid_requests(log, "request_time", "path")
        .groupBy(F.to_date("request_time").alias("day"), F.col("path").alias("url"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = top_k_per_group(counts, ["day"], [F.col("n").desc(), F.col("url").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "url", "n")


def status_daily_summary(log: DataFrame) -> DataFrame:
    """``day, status, requests, bytes_sent`` per UTC day and status."""
    return (
        valid_requests(log, "request_time", "status", "bytes")
        .groupBy(F.to_date("request_time").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(_bytes0()).cast("bigint").alias("bytes_sent"))
    )


def hourly_traffic(log: DataFrame) -> DataFrame:
    """``hour_start, requests, bytes_sent, clients`` per UTC hour."""
    return (
        valid_requests(log, "request_time", "bytes", "client")
        .groupBy(hour_start(F.col("request_time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(_bytes0()).cast("bigint").alias("bytes_sent"),
            F.count_distinct("client").alias("clients"),
        )
    )


def top_clients(log: DataFrame, k: int = 20) -> DataFrame:
    """``rank, client, requests, bytes_sent`` for the ``k`` busiest clients."""
    per_client = (
        valid_requests(log, "client", "bytes")
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(_bytes0()).cast("bigint").alias("bytes_sent"))
    )
    w = Window.orderBy(F.col("requests").desc(), F.col("client").asc())
    # The top-k is taken per task first (TakeOrderedAndProject), so the
    # un-partitioned window below only ever numbers k rows.
    top = per_client.orderBy(F.col("requests").desc(), F.col("client").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client", "requests", "bytes_sent")


def referer_host(referer: Column) -> Column:
    """Lower-cased host of an http(s) referer: text after the scheme up to ``/ ? # :``."""
    return F.when(
        referer.rlike(r"^(?i:https?)://"),
        F.lower(F.regexp_extract(referer, r"^(?i:https?)://([^/?#:]*)", 1)),
    )


def referer_host_frequency(log: DataFrame) -> DataFrame:
    """``referer_host, requests``; requests without a referer host form the null row."""
    return (
        valid_requests(log, "referer")
        .groupBy(referer_host(F.col("referer")).alias("referer_host"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# A search-engine referer and its query.
SEARCH_REFERER = r"^https://search\.example/[^?#]*\?([^#]*)"


def search_term_frequency(log: DataFrame) -> DataFrame:
    """``term, requests, clients`` for search terms taken from search-engine referers."""
    r = valid_requests(log, "referer", "client").filter(F.col("referer").rlike(SEARCH_REFERER))
    parameters = F.split(F.regexp_extract("referer", SEARCH_REFERER, 1), "&")
    first = F.get(F.filter(parameters, lambda p: (p == "q") | p.startswith("q=")), F.lit(0))
    r = r.select("client", F.substring(first, F.lit(3), F.length(first)).alias("term")).filter("term is not null")
    return r.groupBy("term").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients")
    )


def user_agent_frequency(log: DataFrame) -> DataFrame:
    """``agent, requests, clients`` per exact agent string (null agent included)."""
    return valid_requests(log, "agent", "client").groupBy("agent").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients")
    )


def path_error_rate(log: DataFrame) -> DataFrame:
    """``url, requests, client_errors, server_errors, error_rate`` per path."""
    agg = valid_requests(log, "path", "status").groupBy(F.col("path").alias("url")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"),
    )
    return agg.withColumn(
        "error_rate", ((F.col("client_errors") + F.col("server_errors")) / F.col("requests")).cast("double")
    )


def late_arrival_report(log: DataFrame, late_seconds: int = 600) -> DataFrame:
    """``server, lines, late_lines, max_delay_seconds, late_fraction`` from receive delays."""
    delay_us = micros("received_at") - micros("request_time")
    delay = F.floor(delay_us / F.lit(1_000_000)).cast("bigint")
    agg = (
        valid_requests(log, "server", "request_time", "received_at")
        .select("server", delay.alias("delay"))
        .groupBy("server")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("delay") >= late_seconds, 1)).alias("late_lines"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return agg.withColumn("late_fraction", (F.col("late_lines") / F.col("lines")).cast("double"))


def redelivery_report(log: DataFrame) -> DataFrame:
    """``server, rows, lines, copies`` over every stored row, valid or not."""
    per_line = log.groupBy("server", "log_id").agg(F.count(F.lit(1)).alias("r"))
    return (
        per_line.groupBy("server")
        .agg(F.sum("r").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("lines"))
        .withColumn("copies", F.col("rows") - F.col("lines"))
    )


# Percent-decode valid UTF-8 sequences, then Unicode NFC.
percent_decode_nfc = F.pandas_udf(pyudf.percent_decode_series, T.StringType())


def normalize_path(path: Column) -> Column:
    """Decoded, NFC, lower-cased path with runs of ``/`` collapsed and one trailing ``/`` dropped."""
    p = F.lower(percent_decode_nfc(path))
    p = F.regexp_replace(p, "/{2,}", "/")
    return F.when((p != "/") & p.endswith("/"), F.substring(p, F.lit(1), F.length(p) - 1)).otherwise(p)


def normalized_path_frequency(log: DataFrame) -> DataFrame:
    """``path, requests, spellings`` after folding spelling variants of a path together.

    Normalization (percent-decoding, NFC) runs once per distinct raw path,
    not once per request: requests are first counted per raw path with a
    map-side combine, then the much smaller set of raw paths is normalized
    and regrouped.
    """
    per_raw = valid_requests(log, "path").groupBy("path").agg(F.count(F.lit(1)).alias("requests"))
    return (
        per_raw.select(normalize_path(F.col("path")).alias("norm"), "path", "requests")
        .groupBy(F.col("norm").alias("path"))
        .agg(F.sum("requests").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("spellings"))
    )


def daily_unique_clients(log: DataFrame) -> DataFrame:
    """``day, clients, requests, new_clients`` per UTC day."""
    r = valid_requests(log, "client", "request_time").select("client", F.to_date("request_time").alias("day"))
    per_day = r.groupBy("day").agg(F.count_distinct("client").alias("clients"), F.count(F.lit(1)).alias("requests"))
    first_day = r.groupBy("client").agg(F.min("day").alias("day"))
    new = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_clients"))
    return per_day.join(new, "day", "left").select(
        "day", "clients", "requests", F.coalesce("new_clients", F.lit(0)).cast("bigint").alias("new_clients")
    )


# Self-declared crawlers: the agent names a bot, crawler or spider (ASCII case-insensitive).
BOT_AGENT = r"(?i)bot|crawler|spider"


def bot_traffic_share(log: DataFrame) -> DataFrame:
    """``day, requests, bot_requests, bot_share`` per UTC day."""
    agg = (
        valid_requests(log, "request_time", "agent")
        .groupBy(F.to_date("request_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.coalesce(F.col("agent").rlike(BOT_AGENT), F.lit(False)), 1)).alias("bot_requests"),
        )
    )
    return agg.withColumn("bot_share", (F.col("bot_requests") / F.col("requests")).cast("double"))


def client_sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``client, session_start, session_end, requests, distinct_urls`` per visit."""
    r = valid_requests(log, "client", "request_time", "path").select("log_id", "client", "request_time", "path")
    s = sessionize(r, "client", "request_time", "log_id", gap_seconds)
    return s.groupBy("client", "session_start").agg(
        F.max("request_time").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_urls"),
    )


def path_transitions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``from_url, to_url, n``: consecutive request pairs within a visit."""
    r = valid_requests(log, "client", "request_time", "path").select("log_id", "client", "request_time", "path")
    s = sessionize(r, "client", "request_time", "log_id", gap_seconds, carry="path")
    return (
        s.filter(F.col("prev_path").isNotNull())
        .groupBy(F.col("prev_path").alias("from_url"), F.col("path").alias("to_url"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_clients_approx(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``url, clients``: HyperLogLog estimate of distinct clients per path.

    Sketches are built per task and merged in the shuffle, so memory per
    path is bounded (2^lg_config_k registers at most) however many clients
    it has; ``lg_config_k = 14`` gives a relative standard error near 0.8%.
    """
    return (
        valid_requests(log, "path", "client")
        .groupBy(F.col("path").alias("url"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_config_k)).cast("double").alias("clients"))
    )


def bytes_percentiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``url, sizes, p50, p90, p99`` from a mergeable quantile summary per path.

    ``percentile_approx`` keeps a bounded summary per path with rank error at
    most ``1 / accuracy`` and always returns one of the observed values.
    """
    r = valid_requests(log, "path", "bytes").filter(F.col("bytes").isNotNull())
    agg = r.groupBy(F.col("path").alias("url")).agg(
        F.count(F.lit(1)).alias("sizes"),
        F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "url",
        "sizes",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_paths(log: DataFrame, share: float = 0.01) -> DataFrame:
    """``url, n_estimate`` for paths with at least ``share`` of all requests.

    Counts per path are combined map-side, so the shuffle carries one row per
    distinct path per task; the total is a one-row aggregate broadcast to the
    filter.  The counts are exact, which meets any error bound.
    """
    counts = url_access_frequency(log)
    total = counts.agg(F.sum("n").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("n") >= F.lit(share) * F.col("total"))
        .select("url", F.col("n").alias("n_estimate"))
    )


def traffic_anomalies(log: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Hours and servers whose volume or server-error share departs from the server's norm.

    For each server the norm is learned from all hours of the log: the
    median and the median absolute deviation (MAD) of hourly request counts
    and of hourly server-error shares.  An hour is scored by the robust z
    score ``0.6745 * (x - median) / MAD`` of each measure and flagged when
    either score exceeds ``threshold`` in absolute value.  Medians are
    ``percentile_approx`` summaries, so no server's history is collected
    into one row.

    Columns: server, hour_start, requests, server_errors, error_share,
    median_requests, volume_score, error_score, is_anomaly, reason.
    """
    hourly = (
        valid_requests(log, "server", "request_time", "status")
        .groupBy("server", hour_start(F.col("request_time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"),
        )
    )
    # Hours without traffic count as well: an outage is the plainest anomaly.
    span = hourly.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b"))
    hours = span.select(F.explode(F.sequence(micros("a"), micros("b"), F.lit(3_600_000_000))).alias("at"))
    hours = hours.select(from_micros("at").alias("hour_start"))
    every = hourly.select("server").distinct().join(F.broadcast(hours))  # one row for each server and hour
    hourly = every.join(hourly, ["server", "hour_start"], "left").fillna(0, ["requests", "server_errors"])
    hourly = hourly.withColumn("error_share", F.coalesce(F.try_divide("server_errors", "requests"), F.lit(0.0)))
    med = hourly.groupBy("server").agg(
        F.percentile_approx("requests", 0.5, 10000).alias("median_requests"),
        F.percentile_approx("error_share", 0.5, 10000).alias("median_share"),
    )
    dev = (
        hourly.join(med, "server")
        .withColumn("dev_r", F.abs(F.col("requests") - F.col("median_requests")))
        .withColumn("dev_e", F.abs(F.col("error_share") - F.col("median_share")))
    )
    mad = dev.groupBy("server").agg(
        F.percentile_approx("dev_r", 0.5, 10000).alias("mad_r"),
        F.percentile_approx("dev_e", 0.5, 10000).alias("mad_e"),
    )
    scored = dev.join(mad, "server").select(
        "server",
        "hour_start",
        "requests",
        "server_errors",
        F.col("error_share").cast("double").alias("error_share"),
        F.col("median_requests").cast("double").alias("median_requests"),
        (F.lit(0.6745) * (F.col("requests") - F.col("median_requests")) / F.greatest(F.col("mad_r"), F.lit(1.0))).alias(
            "volume_score"
        ),
        (
            F.lit(0.6745)
            * (F.col("error_share") - F.col("median_share"))
            / F.greatest(F.col("mad_e"), F.lit(0.01))
        ).alias("error_score"),
    )
    vol = F.abs(F.col("volume_score")) > threshold
    err = F.col("error_score") > threshold
    return scored.withColumn("is_anomaly", vol | err).withColumn(
        "reason",
        F.when(vol & err, "volume,errors").when(vol, "volume").when(err, "errors"),
    )
