"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``run(spark, base_dir)`` applies all stages to ``<base_dir>/documents.parquet``.
Each stage's result is written under the session's checkpoint folder and read
again, so a lost executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import encode_documents
from millrace.llm.common import free_name, read
from millrace.llm.lines import dedup_lines
from millrace.llm.mixing import mix_sources
from millrace.llm.quality import quality_rules
from millrace.llm.simhash import drop_near_duplicates
from millrace.sources.storage import Materializer


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = free_name(docs, "_quality")
    judged = quality_rules(docs, read(spark, base_dir, "labels"), output=verdict)
    return judged.filter(F.col(verdict)["kept"]).drop(verdict)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without later copies of repeated line runs; documents that lose all their words go."""
    removed = free_name(docs, "_removed")
    cut = dedup_lines(docs, removed=removed)
    left = cut.filter((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(removed)
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, in the order that mixes their sources."""
    return mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with their token ids, sorted by ``position``: their place in the mixed order.

    ``docs`` is a table read from the files that the mixing stage wrote.  Spark
    reads files in any order, so the place comes from the number in a file's
    name and the row's index in it.
    """
    position = free_name(docs, "position")
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("bigint")
    placed = docs.withColumn(position, F.shiftleft(part, 40) + F.col("_metadata.row_index"))
    # Sorted before they are encoded: sorting reads its input twice.
    return encode_documents(placed.orderBy(position), output=free_name(docs, "token_ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix_by_source),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that pass all stages, with their token ids; sorted by ``position`` their sources are mixed."""
    written = Materializer(spark, "corpus")
    docs = read(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base_dir))
    return docs
