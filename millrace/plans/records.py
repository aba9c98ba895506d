"""Record jobs: each reads ``sort_records`` under ``base_dir`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import records
from millrace.sources.tables import read_table, sort_records


def total_order_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.total_order_sort(sort_records(spark, base_dir))


def record_grep(spark: SparkSession, base_dir: str, needle: str = "Zq") -> DataFrame:
    return records.record_grep(sort_records(spark, base_dir), needle)


def sort_input_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.sort_input_summary(sort_records(spark, base_dir))


def duplicate_key_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.duplicate_key_records(sort_records(spark, base_dir))


def key_range_boundaries(spark: SparkSession, base_dir: str, p: int = 100) -> DataFrame:
    return records.key_range_boundaries(sort_records(spark, base_dir), p)


def key_prefix_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.key_prefix_histogram(sort_records(spark, base_dir))


def smallest_k_records(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return records.smallest_k_records(sort_records(spark, base_dir), k)


def record_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return records.record_sample(sort_records(spark, base_dir), fraction, seed)


def distinct_keys_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.distinct_keys_approx(sort_records(spark, base_dir))


def grouped_secondary_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.grouped_secondary_sort(sort_records(spark, base_dir))


def dedupe_records_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.dedupe_records_by_key(sort_records(spark, base_dir))


def sorted_files_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order, record count and checksum of the files that each sort run wrote."""
    return records.sorted_runs_validation(read_table(spark, base_dir, "sort_runs"), read_table(spark, base_dir, "sorted_lines"))
