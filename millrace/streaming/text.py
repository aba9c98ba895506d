"""Running word counts over text files read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.text import word_count
from millrace.streaming.runner import read_stream, run_available, work_dirs
from millrace.streaming.tables import read_latest, write_version

COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def add_counts(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Counts table with the words of ``files`` added."""
    return (
        counts.unionByName(word_count(files).select("word", F.col("n").cast("bigint")))
        .groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def maintain_word_counts(spark: SparkSession, base_dir: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Add every unread file of ``text_files`` to the versioned count table under ``root``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        current = read_latest(spark, root, COUNTS, before=batch_id)
        write_version(add_counts(current, batch), root, batch_id)

    writer = read_stream(spark, base_dir, "text_files", files_per_batch).writeStream.foreachBatch(merge_batch)
    run_available(writer, checkpoint)


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    dirs = work_dirs(spark, "word_count_stream")
    maintain_word_counts(spark, base_dir, dirs.sink("counts"), dirs.checkpoint())
    return read_latest(spark, dirs.sink("counts"), COUNTS)
