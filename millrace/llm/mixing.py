"""Interleaving of sources by target weights with Pfair scheduling.

Each source is cut into blocks of equal text length.  Block ``i`` of a source
with share ``w`` is released at slot ``floor(i / w)`` and due by slot
``ceil((i + 1) / w)``; every slot goes to the released block with the earliest
deadline.  At any point, a source is then less than one block away from its
share.  Shares are whole slots of a period, so the schedule repeats: one period
is worked out once, and the slot of any block follows by arithmetic in Spark.

No document is dropped or repeated.  When a source runs out, its slots stay
empty and the others go on in their proportions.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import KEY, document_key, free_name, read
from millrace.sources.storage import checkpoint_root

#: Characters of text in a block.
BLOCK_CHARS = 1 << 16
#: Without given weights, shares follow source sizes to this power, which lifts small sources.
TEMPERATURE = 0.7
#: Slots in a period, and for each source at least; more make shares finer.
SLOTS, SLOTS_PER_SOURCE = 10_000, 50


def whole_shares(weights: Mapping[str, float], slots: int) -> dict[str, int]:
    """``weights`` as whole slots that sum up to ``slots``, by largest remainder.

    A source too small for a slot takes one from the largest.
    """
    total = sum(weights.values())
    exact = {s: w / total * slots for s, w in weights.items()}
    shares = {s: int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    for s in by_rest[: slots - sum(shares.values())]:
        shares[s] += 1
    for s in sorted(s for s, n in shares.items() if n == 0):
        shares[s] = 1
        shares[max(shares, key=lambda t: (shares[t], t))] -= 1
    return shares


def period_schedule(shares: Mapping[str, int]) -> list[str]:
    """The source of each slot of one period, earliest deadline first, ties by name."""
    slots = sum(shares.values())
    done = dict.fromkeys(shares, 0)
    waiting = [(0, s) for s in sorted(shares)]  # (release of the next block, source)
    ready: list[tuple[int, str]] = []  # (its deadline, source)
    plan = []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(done[s] + 1) * slots // shares[s]), s))
        _, s = heapq.heappop(ready)
        plan.append(s)
        done[s] += 1
        if done[s] < shares[s]:
            heapq.heappush(waiting, (done[s] * slots // shares[s], s))
    return plan


def mixing_order(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Document key with ``source, block, slot, place`` for every row; sorted by ``slot, place`` they are mixed.

    ``docs`` needs ``doc_id, text, source``.  A null source counts as one
    named by the empty string.  ``weights`` gives relative shares by source;
    sources it leaves out share the weight of the smallest given one.  Within
    a source, documents are in pseudo-random order (``place``).  A document
    lies in the block where its text begins.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(
        *document_key(),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"),
    )
    order = [F.col("source"), F.xxhash64(*KEY), *map(F.col, KEY)]
    # Ranges split a large source; each range then adds up its own part.
    ranged = sized.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    ranged = ranged.withColumn("range", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("source", "range").agg(F.sum("chars").alias("part"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("part").over(earlier), F.lit(0)))
    within = Window.partitionBy("source", "range").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("before", F.coalesce(F.sum("chars").over(within), F.lit(0))).join(
        F.broadcast(starts.select("source", "range", "start")), ["source", "range"]
    )
    begins = F.col("start") + F.col("before")

    sizes = {r["source"]: max(r["n"], 1) for r in parts.groupBy("source").agg(F.sum("part").alias("n")).collect()}
    if weights:
        target = {s: weights.get(s, min(weights.values())) for s in sizes}
    else:
        target = {s: n**TEMPERATURE for s, n in sizes.items()}
    slots = max(SLOTS, SLOTS_PER_SOURCE * len(target))
    shares = whole_shares(target, slots) if target else {}
    seen, rows = dict.fromkeys(shares, 0), []
    for slot, s in enumerate(period_schedule(shares)):
        rows.append((s, seen[s], shares[s], slot))
        seen[s] += 1
    period = spark.createDataFrame(rows, "source string, turn bigint, share bigint, offset bigint")
    blocks = placed.withColumn("block", F.floor(begins / block_chars)).join(
        F.broadcast(period.select("source", "share").distinct()), "source"
    )
    return (
        blocks.withColumn("turn", F.col("block") % F.col("share"))
        .join(F.broadcast(period.drop("share")), ["source", "turn"])
        .select(
            *KEY,
            "source",
            "block",
            (F.floor(F.col("block") / F.col("share")) * slots + F.col("offset")).alias("slot"),
            begins.alias("place"),
        )
    )


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows and columns of ``docs``, sorted so that reading them in order gives the mixture.

    Copies of a document within a source stay together where the first begins.
    """
    slot, place = free_name(docs, "_slot"), free_name(docs, "_place")
    names = [free_name(docs, k) for k in (*KEY, "_source")]
    order = mixing_order(docs, weights, block_chars).select(*[F.col(k).alias(n) for k, n in zip((*KEY, "source"), names)], "slot", "place")
    first = order.groupBy(*names).agg(F.min("slot").alias(slot), F.min("place").alias(place))
    keyed = docs.withColumns(dict(zip(names, [*document_key(), F.coalesce("source", F.lit(""))])))
    mixed = keyed.join(first, names, "left").drop(*names)
    return mixed.repartitionByRange(slot, place).sortWithinPartitions(slot, place).drop(slot, place)


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source, block and slot of every document in the mixture."""
    docs = read(spark, base_dir, "documents")
    return mixing_order(docs).select(F.expr("nullif(_doc, -9223372036854775808)").alias("doc_id"), "source", "block", "slot", "place")
