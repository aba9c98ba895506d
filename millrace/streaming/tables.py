"""Incremental tables maintained by streaming micro-batches.

Each micro-batch is merged into a table that is stored as numbered
versions: batch ``b`` reads the newest version older than ``b``, merges its
rows, and writes version ``b``.  A batch that is re-run after a failure
rewrites the same version from the same inputs, so restarts never double
count, and the checkpointed source offsets make sure no input file is read
by two different batches.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest complete version (older than ``before`` when given)."""
    vs = [v for v in _versions(spark, root) if before is None or v < before]
    return os.path.join(root, f"v={vs[-1]}") if vs else None


def read_latest(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    path = latest_version(spark, root, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"v={version}"))
