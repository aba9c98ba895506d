"""Many small files packed into few bundles of bounded size.

Files of more than half a bundle get one of their own.  The others are laid
end to end, and each belongs to the half bundle in which it begins.  It ends
at most half a bundle later, so no bundle is too large, and a file's place
follows from a running sum of lengths alone.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import utf8_length
from millrace.operators.records import global_positions

BUNDLE_BYTES = 1 << 20


def bundle_index(files: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """``file_id, path, bundle, offset, length`` of every file with a body."""
    sized = files.filter(F.col("body").isNotNull()).select("file_id", "path", utf8_length("body").alias("length"))
    name = lambda kind, n: F.format_string(f"{kind}-%012d", n)
    small = (F.col("length") > 0) & (2 * F.col("length") <= bundle_bytes)

    laid = global_positions(sized.filter(small), [F.col("file_id")], keep_partition=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the sort.
    starts = laid.groupBy("_part").agg(F.sum("length").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = Window.partitionBy("_part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("start") + F.coalesce(F.sum("length").over(within), F.lit(0))
    placed = laid.join(F.broadcast(starts.drop("n")), "_part").withColumn("begins", begins)
    placed = placed.withColumn("bundle", name("bundle", F.floor(2 * F.col("begins") / bundle_bytes)))
    # A bundle holds at most as many of these files as it has bytes.
    first = F.min("begins").over(Window.partitionBy("bundle"))
    packed = placed.select("file_id", "path", "bundle", (F.col("begins") - first).alias("offset"), "length")

    own = F.when(F.col("length") == 0, name("bundle", F.lit(0).cast("bigint"))).otherwise(name("file", F.col("file_id")))
    return packed.unionByName(
        sized.filter(~small).select("file_id", "path", own.alias("bundle"), F.lit(0).cast("bigint").alias("offset"), "length")
    )


def write_bundles(files: DataFrame, root: str, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write tables ``index`` and ``bundles`` (``bundle, content``) under ``root`` and return the index."""
    spark = files.sparkSession
    bundle_index(files, bundle_bytes).write.parquet(os.path.join(root, "index"))
    index = spark.read.parquet(os.path.join(root, "index"))
    filled = index.filter("length > 0").join(files.select("file_id", "body"), "file_id").select("bundle", "offset", "body")
    # Empty files need their bundle to exist, but add nothing to it.
    empty = index.filter("length = 0").limit(1).select("bundle", "offset", F.lit("").alias("body"))
    parts = F.sort_array(F.collect_list(F.struct("offset", "body")))
    content = F.encode(F.array_join(F.transform(parts, lambda p: p["body"]), ""), "UTF-8")
    packed = filled.unionByName(empty).groupBy("bundle").agg(content.alias("content"))
    # In order of their names, so that a reader who wants a few skips the parts of the table without them.
    packed.repartitionByRange("bundle").sortWithinPartitions("bundle").write.parquet(os.path.join(root, "bundles"))
    return index


def read_bundled(spark: SparkSession, root: str, file_ids: Sequence[int | None] | None = None) -> DataFrame:
    """``file_id, path, body`` of every file packed under ``root``, or of those in ``file_ids``.

    Given ids, only the bundles that hold one of these files are read.
    """
    index, bundles = (spark.read.parquet(os.path.join(root, t)) for t in ("index", "bundles"))
    if file_ids is not None:
        index = index.filter(F.col("file_id").isin(sorted({i for i in file_ids if i is not None})))
        # No more names than ids were given.
        bundles = bundles.filter(F.col("bundle").isin([r.bundle for r in index.select("bundle").distinct().collect()]))
    cut = F.expr("substring(content, cast(offset + 1 as int), cast(length as int))")
    return index.join(bundles, "bundle").select("file_id", "path", F.decode(cut, "UTF-8").alias("body"))
