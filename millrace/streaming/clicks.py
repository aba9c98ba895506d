"""Clicks that led to no purchase, over events read as a stream.

Clicks wait in keyed state, with a timer for the end of the first one's time to
convert.  A purchase removes the clicks it converts, and the timer reports clicks
that are still there.  Progress and state are saved with each micro-batch, so a
stopped stream goes on without loss or double rows.

Users are split by spans of time.  A click waits in its own span, and a purchase
that can convert clicks of the span before also goes there, so one user's whole
history is never one key.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from millrace.functions.times import from_micros, micros
from millrace.streaming.runner import StreamDirs, append_parquet, read_stream, work_dirs

# Executors need no installed copy of the library to run the state's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONVERT_HOURS = 24
#: Length of a span, in times to convert.
SPAN = 8
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
UNCONVERTED = "event_id bigint, user_id bigint, clicked_at timestamp_ntz"


class WaitingClicks(StatefulProcessor):
    """Clicks of one user and span that no purchase has followed yet, by time in microseconds.

    A key and each call of its state take far longer than the work on a few events,
    so everything about a key is one value, with one timer for its first click.
    """

    def __init__(self, wait: int, span: int):
        self.wait, self.span = wait, span

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.known = handle.getValueState("known", "bought bigint, clicked_at array<bigint>, event_ids array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        clicks, purchases = set(), set()
        for row in rows:
            if row.is_click:
                clicks.add((row.at, row.event_id))
            else:
                purchases.add(row.at)
        before = self.known.get()
        bought, *waiting = before or (None, [], [])
        clicks.update(zip(*waiting))
        if bought is not None:
            purchases.add(bought)
        bought_at = sorted(purchases)
        left = sorted(c for c in clicks if not self._converted(c[0], bought_at))
        # Later events are no earlier than the last purchase, so only that one can still convert a click to come,
        # and none if it lies in the next span.
        last = bought_at[-1] if bought_at and bought_at[-1] // self.span == key[1] else None
        self._keep(last, left, before)
        first, timed = left[0][0] if left else None, min(waiting[0], default=None)
        if first != timed:
            if timed is not None:
                self.handle.deleteTimer(timed + self.wait)
            if first is not None:
                self.handle.registerTimer(first + self.wait)
        return iter([])

    def _converted(self, at: int, bought_at: list[int]) -> bool:
        following = bisect_left(bought_at, at)
        return following < len(bought_at) and bought_at[following] <= at + self.wait

    def _keep(self, bought: int | None, clicks: list[tuple[int, int]], before: tuple | None) -> None:
        if bought is not None or clicks:
            self.known.update((bought, [at for at, _ in clicks], [event_id for _, event_id in clicks]))
        elif before:
            self.known.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        until = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs()) - self.wait
        before = self.known.get()
        clicks = list(zip(*before[1:]))
        left = [c for c in clicks if c[0] > until]
        self._keep(before[0], left, before)
        if left:
            self.handle.registerTimer(left[0][0] + self.wait)
        for at, event_id in clicks[: len(clicks) - len(left)]:
            yield Row(event_id=event_id, user_id=key[0], at=at)

    def close(self) -> None:
        pass


def unconverted_clicks(events: DataFrame, hours: int = CONVERT_HOURS) -> DataFrame:
    """``event_id, user_id, clicked_at`` of clicks that no purchase of the user follows within ``hours``.

    ``events`` is a stream whose micro-batches come in order of time.  A click
    is reported once an event is more than ``hours`` younger.
    """
    wait = hours * 3_600_000_000
    at = micros("ts")
    # Timers count milliseconds and events microseconds, so the stream's clock runs a thousand times as fast.
    # It lags by one tick, as more events may come at the time of the newest.
    timed = events.dropna().withColumn("at", at).withColumn("clock", F.timestamp_micros(F.col("at") * 1000))
    timed = timed.withWatermark("clock", "1 millisecond")
    length = SPAN * wait
    span = F.floor(F.col("at") / length)
    # Every event moves the clock.  Naming it here keeps the choice of events behind it.
    spans = (
        F.when(F.col("clock").isNull(), F.array().cast("array<bigint>"))
        .when(F.col("event_type") == "click", F.array(span))
        .when(F.col("event_type") == "purchase", F.array_distinct(F.array(span, F.floor((F.col("at") - wait) / length))))
        .otherwise(F.array().cast("array<bigint>"))
    )
    dealt = timed.select("event_id", "user_id", "at", (F.col("event_type") == "click").alias("is_click"), F.explode(spans).alias("span"))
    waiting = dealt.groupBy("user_id", "span").transformWithState(
        WaitingClicks(wait, length), "event_id bigint, user_id bigint, at bigint", "Append", "EventTime"
    )
    return waiting.select("event_id", "user_id", from_micros("at").alias("clicked_at"))


def report_unconverted(spark: SparkSession, base_dir: str, dirs: StreamDirs, files_per_batch: int | None = None) -> DataFrame:
    """Read all unread event files and return all clicks reported up to now.

    Clicks are appended to a table under ``dirs``; a later run with the same
    ``dirs`` goes on from there.
    """
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, STATE_STORE)  # the one that keeps timers
    try:
        append_parquet(unconverted_clicks(read_stream(spark, base_dir, "events", files_per_batch)), dirs)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(UNCONVERTED).parquet(dirs.sink())


def unconverted_click_stream(spark: SparkSession, base_dir: str, dirs: StreamDirs | None = None) -> DataFrame:
    """Every click that no purchase by the same user follows within 24 hours."""
    return report_unconverted(spark, base_dir, dirs or work_dirs(spark, "unconverted_clicks"))
