"""Copies of the access log: one without personal data to share, and the servers' own files rebuilt."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.logs import valid_requests
from millrace.operators.records import global_positions

_HASH_BLOCK = 64


def token(field: str, value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the field's name and ``value`` under ``secret``, in hex; null stays null.

    The name keeps equal values of different fields apart.  Secrets of more
    than 64 bytes are hashed first, as HMAC requires.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _HASH_BLOCK else key).ljust(_HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(field + "="), value), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def anonymized_requests(log: DataFrame, secret: str) -> DataFrame:
    """Requests with tokens for client and user name, and no query strings.

    Equal values get equal tokens in every run with the same ``secret``, so
    clients can still be counted.  The secret stands in the query plan: keep
    plans and event logs of this job as private as the log itself.
    """
    fields = ["server", "client", "user_name", "request_time", "method", "path", "status", "bytes", "referer", "agent"]
    hidden = {name: token(name, F.col(name), secret) for name in ("client", "user_name")}
    hidden["referer"] = F.regexp_extract("referer", r"(?s)^[^?#]*", 0)
    return valid_requests(log, *fields).select("log_id", *[hidden.get(f, F.col(f)).alias(f) for f in fields])


def server_log_lines(log: DataFrame) -> DataFrame:
    """``server, day, line_no, log_id, line``: each request's place in its server's file of that UTC day.

    All lines are numbered in one total order, and a file's lines begin at its
    smallest number, so a busy server's day is sorted by many tasks.
    """
    order = ["server", "request_time", "log_id"]
    placed = global_positions(valid_requests(log, "server", "request_time", "line"), [F.col(c) for c in order])
    placed = placed.withColumn("day", F.col("request_time").cast("date"))
    starts = placed.groupBy("server", "day").agg(F.min("position").alias("start"))
    return placed.join(starts, ["server", "day"]).select(
        "server", "day", (F.col("position") - F.col("start") + 1).alias("line_no"), "log_id", "line"
    )


def write_server_logs(lines: DataFrame, path: str) -> None:
    """Write one text file per server and day, ``server=.../day=.../part-...``, with its lines in order."""
    # A server that can't be null keeps the writer from sorting again, by server and day alone.
    named = lines.withColumn("server", F.coalesce("server", F.lit("")))
    ordered = named.repartition("server", "day").sortWithinPartitions("server", "day", "line_no")
    ordered.select("server", "day", "line").write.partitionBy("server", "day").text(path)
