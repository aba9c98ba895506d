"""Visitors over time: open visits, common paths, and distinct clients of any range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.logs import hour_start, parse_lines, valid_requests
from millrace.functions.times import from_micros, micros
from millrace.operators.logs import client_sessions
from millrace.operators.sessions import sessionize
from millrace.sources.storage import Materializer

#: Base-2 logarithm of a summary's registers.  It gives a standard error of 0.3%, so 2% is seven of them.
SUMMARY_SIZE = 17


def concurrent_visits(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``hour, visits, peak, peak_at``: how many visits were open in each hour, and the most at one instant.

    Visits are never joined with each other.  Their starts and ends are counted
    by instant, which leaves at most a row for each second, and summed up
    within each hour.  Visits open when an hour begins come from the totals of
    the hours before it.
    """
    visits = client_sessions(log, gap_seconds).select("session_start", "session_end")
    ends = F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("session_end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    instants = visits.select(F.inline(ends)).groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    instants = instants.withColumn("hour", hour_start(F.col("at")))

    # One row for each hour, those in which no visit starts or ends included.
    hours = instants.groupBy("hour").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    span = hours.agg(micros(F.min("hour")).alias("a"), micros(F.max("hour")).alias("b"))
    every = span.select(F.explode(F.sequence("a", "b", F.lit(3_600_000_000))).alias("at")).select(from_micros("at").alias("hour"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    balance = F.coalesce(F.col("opened"), F.lit(0)) - F.coalesce(F.col("closed"), F.lit(0))
    hours = every.join(hours, "hour", "left").select(
        "hour", F.coalesce("opened", F.lit(0)).alias("begun"), F.coalesce(F.sum(balance).over(before), F.lit(0)).alias("carried")
    )

    # A visit still counts at the instant at which it ends.
    so_far = Window.partitionBy("hour").orderBy("at")
    change = F.sum(F.col("opened") - F.col("closed")).over(so_far) + F.col("closed")
    # Most open at once, then earliest; the number of visits carried into the hour holds from its first instant.
    most = F.max(F.struct(F.col("change").alias("more"), (-micros("at")).alias("earliness"))).alias("top")
    within = instants.select("hour", "at", change.alias("change")).groupBy("hour").agg(most)
    at_start = F.struct(F.lit(0).cast("bigint").alias("more"), (-micros("hour")).alias("earliness"))
    top = F.greatest(at_start, F.coalesce("top", at_start))
    found = hours.join(within, "hour", "left").withColumn("top", top).withColumn("visits", F.col("begun") + F.col("carried"))
    peak = F.col("carried") + F.col("top.more")
    return found.filter("visits > 0").select("hour", "visits", peak.alias("peak"), from_micros(-F.col("top.earliness")).alias("peak_at"))


def daily_clients(log: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``day, clients``: a small summary of the clients of each day, which can be merged with those of other days."""
    requests = valid_requests(log, "client", "request_time")
    return requests.groupBy(F.to_date("request_time").alias("day")).agg(F.hll_sketch_agg("client", size).alias("clients"))


def clients_by_period(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """``day, days, clients``: estimated distinct clients of the periods of each length that end with each day.

    Reads nothing but the daily ``summaries``.  A summary goes to every period
    that its day is part of.
    """
    days = F.explode(F.array(*[F.lit(n) for n in sorted(set(lengths))])).alias("days")
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    periods = span.select(F.explode(F.sequence("first", "last")).alias("day"), "last").select("day", days)
    last = span.select("last")
    dealt = summaries.crossJoin(F.broadcast(last)).select("day", "last", "clients", days)  # last is a single row
    until = F.least(F.col("last"), F.date_add("day", F.col("days") - 1))
    dealt = dealt.select(F.explode(F.sequence(F.col("day"), until)).alias("day"), "days", "clients")
    merged = dealt.groupBy("day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("clients"))
    return periods.join(merged, ["day", "days"], "left").fillna(0.0, ["clients"])


def frequent_click_paths(log: DataFrame, min_share: float = 0.001, gap_seconds: int = 1800) -> DataFrame:
    """``urls, visits, share``: sequences of two or more urls that many visits follow, with other requests in between or not.

    A url that too few visits request is in no such sequence.  Leaving it out
    first keeps the visits short that sequence mining has to hold.
    """
    requests = valid_requests(log, "client", "request_time", "path").select("log_id", "client", "request_time", F.col("path").alias("url"))
    visit = ["client", "session_start"]
    steps = Materializer(log.sparkSession, "click-paths")(sessionize(requests, "client", "request_time", "log_id", gap_seconds))
    total = steps.select(visit).distinct().count()
    enough = max(2, int(min_share * total))
    often = steps.select("url", *visit).distinct().groupBy("url").count().filter(F.col("count") >= enough).select("url")
    # Each takes a share of all visits, so there are few of them.
    kept = steps.join(F.broadcast(often), "url").groupBy(visit).agg(
        F.sort_array(F.collect_list(F.struct("request_time", "log_id", "url")))["url"].alias("urls")
    )
    sequences = kept.filter(F.size("urls") > 1).select(F.transform("urls", lambda u: F.array(u)).alias("sequence")).cache()
    share = min(1.0, (enough - 0.5) / max(sequences.count(), 1))
    mined = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    found = mined.filter(F.size("sequence") > 1).select(F.flatten("sequence").alias("urls"), F.col("freq").alias("visits"))
    sequences.unpersist()
    return found.withColumn("share", F.col("visits") / F.lit(max(total, 1))).filter(F.col("visits") >= enough).filter(F.col("share") >= min_share)


def visitor_retention(log: DataFrame) -> DataFrame:
    """``first_week, weeks_later, clients, share``: how many clients first seen in a week made requests in later ones.

    Weeks begin on Monday, in UTC.  Redelivered lines add no client and no
    week, so they need no removal.
    """
    seen = parse_lines(log).filter("valid").select("client", F.trunc(F.col("request_time").cast("date"), "week").alias("week"))
    weeks = seen.groupBy("client").agg(F.collect_set("week").alias("weeks"))
    back = weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = back.groupBy("first_week", later).agg(F.count(F.lit(1)).alias("clients"))
    # All clients of a first week are seen in it, so its largest count is their number.
    everyone = F.max("clients").over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("clients") / everyone)
