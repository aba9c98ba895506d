"""Text-file jobs: each reads ``text_files`` under ``base_dir`` and returns its result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import bundles, grep_index, language, phrases, similarity, spelling, text, topics
from millrace.sources.storage import new_work_dir
from millrace.sources.tables import text_files


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.word_count(text_files(spark, base_dir))


def distributed_grep(spark: SparkSession, base_dir: str, pattern: str = "[0-9]{4}") -> DataFrame:
    return text.distributed_grep(text_files(spark, base_dir), pattern)


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.inverted_index(text_files(spark, base_dir))


def file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.file_stats(text_files(spark, base_dir))


def duplicate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.duplicate_files(text_files(spark, base_dir))


def bigram_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.bigram_count(text_files(spark, base_dir))


def word_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.word_cooccurrence(text_files(spark, base_dir))


def document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.document_frequency(text_files(spark, base_dir))


def file_tf_idf(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return text.file_tf_idf(text_files(spark, base_dir), k)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.repeated_lines(text_files(spark, base_dir))


def directory_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.directory_usage(text_files(spark, base_dir))


def text_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.text_normalize(text_files(spark, base_dir))


def text_file_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.text_file_validation(text_files(spark, base_dir))


def top_words_approx(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return text.top_words(text_files(spark, base_dir), k)


def word_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.word_length_histogram(text_files(spark, base_dir))


def index_lookup(spark: SparkSession, base_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Files containing every term; by default the two words found in the most files."""
    files = text_files(spark, base_dir)
    wanted = text.most_common_terms(files, 2) if terms is None else terms
    return text.index_lookup(files, wanted)


def near_duplicate_files(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    files = text_files(spark, base_dir)
    docs = files.select(F.col("file_id").alias("id"), text.words("body").alias("words"))
    pairs = similarity.near_duplicate_pairs(docs, threshold)
    return pairs.select(F.col("id_a").alias("file_id_a"), F.col("id_b").alias("file_id_b"))


def text_language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    files = text_files(spark, base_dir).filter(F.col("body").isNotNull())
    docs = files.select("file_id", text.words("body").alias("words"), "body")
    return language.identify_language(docs, "file_id", "words", "body")


def text_topic_clustering(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    files = text_files(spark, base_dir)
    docs = files.select("file_id", text.words("body").alias("words"))
    return topics.cluster_topics(docs, "file_id", "words", k)


def small_file_compaction(spark: SparkSession, base_dir: str, bundle_bytes: int = bundles.BUNDLE_BYTES, root: str | None = None) -> DataFrame:
    """Pack all files into bundles under ``root`` (a new work folder by default) and return where each file lies."""
    return bundles.write_bundles(text_files(spark, base_dir), root or new_work_dir(spark, "bundles"), bundle_bytes)


def phrase_search(
    spark: SparkSession,
    base_dir: str,
    wanted: tuple[str | None, ...] = ("of the", "is that", "The Café"),
    index: str | None = None,
) -> DataFrame:
    """Files that contain the phrases, from the index at ``index``; by default a new one of all files is written first."""
    if index is None:
        index = new_work_dir(spark, "phrase-index")
        phrases.write_phrase_index(text_files(spark, base_dir), index)
    return phrases.search_phrases(spark, index, wanted)


def bundle_table(
    spark: SparkSession,
    base_dir: str,
    file_ids: tuple[int | None, ...] | None = None,
    root: str | None = None,
    bundle_bytes: int = bundles.BUNDLE_BYTES,
) -> DataFrame:
    """Files read back from the bundles under ``root``, all or those in ``file_ids``; by default all files are packed first."""
    if root is None:
        root = new_work_dir(spark, "bundles")
        bundles.write_bundles(text_files(spark, base_dir), root, bundle_bytes)
    return bundles.read_bundled(spark, root, file_ids)


def spelling_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words one character away from a more common word, with that word."""
    return spelling.spelling_suggestions(word_count(spark, base_dir))


def _grep_index(spark: SparkSession, base_dir: str, index: str | None) -> DataFrame:
    if index is None:
        index = new_work_dir(spark, "grep-index")
        grep_index.write_grep_index(text_files(spark, base_dir), index)
    return spark.read.parquet(index)


def indexed_grep(spark: SparkSession, base_dir: str, pattern: str = "[0-9]{4}", index: str | None = None) -> DataFrame:
    """Lines that match ``pattern``, with the index at ``index`` ruling files out; by default a new one is written first."""
    return grep_index.indexed_grep(text_files(spark, base_dir), _grep_index(spark, base_dir, index), pattern)


def grep_index_savings(
    spark: SparkSession, base_dir: str, patterns: tuple[str, ...] = ("[0-9]{4}", "cluster", "data node", "a|b"), index: str | None = None
) -> DataFrame:
    """``pattern, files, files_read, share``: how many files the index leaves to be read for each pattern."""
    files, stored = text_files(spark, base_dir).select("file_id"), _grep_index(spark, base_dir, index)
    total = files.count()
    left = [grep_index.possible_files(files, stored, p).agg(F.lit(p).alias("pattern"), F.count(F.lit(1)).alias("files_read")) for p in patterns]
    return reduce(DataFrame.union, left).select(
        "pattern", F.lit(total).cast("bigint").alias("files"), "files_read", F.try_divide("files_read", F.lit(total)).alias("share")
    )
