"""Exact phrases found from a stored index of word positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import words


def word_positions(files: DataFrame) -> DataFrame:
    """``word, file_id, positions``: where each word stands in each file, counted from 1."""
    placed = files.select("file_id", F.posexplode(words("body")).alias("place", "word"))
    # A file's words are grouped where the file is read, so only its postings are shuffled.
    return placed.groupBy("word", "file_id").agg(F.sort_array(F.collect_list((F.col("place") + 1).cast("bigint"))).alias("positions"))


def write_phrase_index(files: DataFrame, path: str) -> None:
    """Write the positions sorted by word, so that a search reads only the parts of the table that hold its words."""
    order = ["word", "file_id"]
    word_positions(files).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def search_phrases(spark: SparkSession, path: str, phrases: Sequence[str | None]) -> DataFrame:
    """``phrase, file_id, hits, first_word`` for each file with an occurrence, from the index at ``path`` alone.

    A word that stands ``i`` words into a phrase moves its positions back by
    ``i``; the phrase begins where those of all its words agree.
    """
    asked = spark.createDataFrame([(p,) for p in sorted({p for p in phrases if p is not None})], "phrase string")
    parts = [(r.phrase, i, w, len(r.words)) for r in asked.select("phrase", words("phrase").alias("words")).collect() for i, w in enumerate(r.words)]
    wanted = spark.createDataFrame(parts, "phrase string, nth int, word string, size int")
    # Named in a filter, the words reach the scan of the index.
    found = spark.read.parquet(path).filter(F.col("word").isin(sorted({p[2] for p in parts})))
    starts = found.join(F.broadcast(wanted), "word").select(
        "phrase", "file_id", "size", F.transform("positions", lambda p: p - F.col("nth")).alias("starts")
    )
    together = starts.groupBy("phrase", "file_id", "size").agg(F.collect_list("starts").alias("starts")).filter(F.size("starts") == F.col("size"))
    agreed = F.aggregate(F.slice("starts", 2, F.size("starts")), F.col("starts")[0], F.array_intersect)
    return together.select("phrase", "file_id", agreed.alias("starts")).filter(F.size("starts") > 0).select(
        "phrase", "file_id", F.size("starts").cast("bigint").alias("hits"), F.array_min("starts").alias("first_word")
    )
