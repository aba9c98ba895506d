"""Removal of line runs that repeat across a corpus.

The corpus is read as sequences of line ids, one sequence per document.  Lines
found only once break every run, so only the others go on.  Their suffixes are
sorted by prefix doubling: ranks of runs of ``n`` lines, taken in pairs, sort
the runs of ``2n`` lines.  In this suffix array, all suffixes that share a
prefix form one interval; its members are the copies of a run.  Of each run
the first copy (by document id, then place) stays, the others are deleted.

A run counts when it has ``min_words`` words.  Every repeated run that does is
covered by the shortest parts of it that still do, at either end, and such a
part has at most ``min_words`` lines.  So doubling can stop at that length,
however long the runs are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import KEY, document_key, free_name, in_slices, join_by_document, read
from millrace.operators.records import global_positions
from millrace.sources.storage import Materializer

MIN_WORDS = 5
PLACE = [*KEY, "at"]


def _parts(sizes: list[int], min_words: int) -> list[list[int]]:
    """For each line, lengths of the runs from it that reach ``min_words`` but not without an end line."""
    parts: list[set[int]] = [set() for _ in sizes]
    start = total = 0
    for end, size in enumerate(sizes):
        total += size
        reached = total - size < min_words <= total
        while total - sizes[start] >= min_words:
            if reached:
                parts[start].add(end - start + 1)
            total -= sizes[start]
            start += 1
            reached = True
        if total >= min_words:
            parts[start].add(end - start + 1)
    return [sorted(p) for p in parts]


def line_sequence(text: Column, min_words: int) -> Column:
    """The lines of ``text`` that have words: two halves of a 128-bit id, and the lengths of runs to test."""
    kind = "array<struct<a: bigint, b: bigint, lengths: array<int>>>"

    def sequence(texts: pa.Array) -> pa.Array:
        ids, lengths, ends = [], [], [0]
        for text in texts:
            lines = [x for x in (text.as_py() or "").encode("utf-8", "replace").split(b"\n")]
            words = [(x, n) for x in lines if (n := len(x.split()))]
            ids += [xxhash.xxh3_128_digest(x) for x, _ in words]
            lengths += _parts([n for _, n in words], min_words)
            ends.append(len(ids))
        halves = np.frombuffer(b"".join(ids), np.int64).reshape(-1, 2)
        fields = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(lengths, pa.list_(pa.int32()))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "lengths"]))

    return F.arrow_udf(in_slices(sequence), kind)(text)


def without_lines(text: Column, deleted: Column) -> Column:
    """``text`` without the lines whose places, counted over lines with words, are in ``deleted``."""

    def remaining(rows: pa.Array) -> pa.Array:
        texts, places = rows.flatten()
        out = []
        for text, gone in zip(texts.to_pylist(), places.to_pylist()):
            if text is None or gone is None:
                out.append(None)
                continue
            at, gone, kept = 0, set(gone), []
            for line in text.split("\n"):
                worded = bool(line.encode("utf-8", "replace").split())
                if not (worded and at in gone):
                    kept.append(line)
                at += worded
            out.append("\n".join(kept))
        return pa.array(out, pa.string())

    return F.arrow_udf(in_slices(remaining), "string")(F.struct(text.alias("text"), deleted.alias("deleted")))


def _ranked(runs: DataFrame) -> DataFrame:
    """``runs`` (place, ``a, b``) that occur at least twice, with ``rank``: where their interval begins in sorted order."""
    ordered = global_positions(runs, [F.col(c) for c in ("a", "b", *PLACE)])
    intervals = ordered.groupBy("a", "b").agg(F.min("position").alias("rank"), F.count(F.lit(1)).alias("n"))
    return ordered.join(intervals.filter("n > 1"), ["a", "b"]).select(*PLACE, "rank")


def _shifted(ranks: DataFrame, lines: Column | int) -> DataFrame:
    return ranks.select(*KEY, (F.col("at") - lines).alias("at"), F.col("rank").alias("next"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Document key and ``deleted``: places of the lines that later copies of repeated runs take up."""
    tables = Materializer(docs.sparkSession, "line-runs")
    sequences = docs.select(*document_key(), line_sequence(F.col("text"), min_words).alias("lines"))
    lines = sequences.select(*KEY, F.posexplode_outer("lines").alias("at", "line")).filter("line is not null")
    lines = tables(lines.select(*PLACE, "line.*"))
    common = lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    lines = tables(lines.join(common, ["a", "b"]).dropDuplicates(PLACE))
    tested = lines.select(*PLACE, F.explode("lengths").alias("length"))

    ranks, size, found = tables(_ranked(lines.select(*PLACE, "a", "b"))), 1, None
    while True:
        # A run of size to 2 * size - 1 lines is named by the ranks of its first and its last `size` lines.
        runs = tested.filter(F.col("length").between(size, 2 * size - 1)).join(ranks, PLACE)
        ends = ranks.select(*KEY, F.col("at").alias("tail"), F.col("rank").alias("last"))
        named = runs.withColumn("tail", F.col("at") + F.col("length") - size).join(ends, [*KEY, "tail"])
        named = named.select(*PLACE, "length", "rank", "last")
        found = named if found is None else found.union(named)
        if 2 * size > min_words:
            break
        pairs = ranks.join(_shifted(ranks, size), PLACE).select(*PLACE, F.col("rank").alias("a"), F.col("next").alias("b"))
        ranks, size = tables(_ranked(pairs)), 2 * size

    found, name = tables(found), ["length", "rank", "last"]
    first = found.groupBy(*name).agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("n"))
    later = found.join(first.filter("n > 1"), name).filter(F.struct(*PLACE) != F.col("first"))
    gone = later.select(*KEY, F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at"))
    return gone.groupBy(*KEY).agg(F.collect_set("at").alias("deleted"))


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS, removed: str = "lines_removed") -> DataFrame:
    """``docs`` with later copies of repeated line runs taken out of ``text``.

    Column ``removed`` (replaced if it exists) counts the deleted lines.  Runs
    of fewer than ``min_words`` words stay, as do blank lines.  Null and empty
    texts are returned unchanged.  Rows that agree in id and text are one
    document: they don't count as copies of each other.
    """
    gone = free_name(docs, "_gone")
    joined = join_by_document(docs, repeated_lines(docs, min_words).withColumnRenamed("deleted", gone))
    # Only texts that lose lines go through Python.
    cut = without_lines(F.when(F.col(gone).isNotNull(), F.col("text")), F.col(gone))
    count = F.coalesce(F.size(gone), F.lit(0))
    return joined.withColumns({"text": F.coalesce(cut, F.col("text")), removed: F.greatest(count, F.lit(0))}).drop(gone)


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs."""
    return dedup_lines(read(spark, base_dir, "documents").select("doc_id", "text"))
