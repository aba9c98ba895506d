"""Jobs over fixed-layout records (``rec_id, rec_key, payload``): sorting,
sort validation, key statistics and sampling.

Record order is ``rec_key`` by Unicode code points (Spark compares strings
as UTF-8 bytes, which orders them by code point), null keys first, then the
empty key, equal keys by ``rec_id``.

Global positions come from :func:`global_positions`: a range-partitioned sort
(Spark samples the keys to choose balanced ranges, and ``rec_id`` breaks ties
so even a very common key is split across ranges), a reliable checkpoint of
the sorted partitions, and a prefix sum over one count per partition.  Only
that per-partition table, whose size is the partition count, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.storage import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def record_order() -> list[Column]:
    return [F.col("rec_key").asc_nulls_first(), F.col("rec_id").asc()]


def global_positions(
    df: DataFrame, order: list[Column], num_partitions: int | None = None, keep_partition: bool = False
) -> DataFrame:
    """``df`` with ``position`` (1..N) in ``order``; ties must be broken by ``order`` itself.

    The sorted partitions are checkpointed so that the counts and the final
    numbering see the same partitioning, and so that a lost executor
    recomputes nothing upstream of the sort.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = ranged.groupBy(F.shiftright("_mid", 33).alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, numbered by an unpartitioned window.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    out = ranged.withColumn("_pid", F.shiftright("_mid", 33)).join(F.broadcast(offsets), "_pid")
    pos = F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    out = out.withColumn("position", pos.cast("bigint")).drop("_off", "_mid")
    return out.withColumnRenamed("_pid", "_part") if keep_partition else out.drop("_pid")


def total_order_sort(records: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``rec_id, rec_key, payload, position`` in record order."""
    return global_positions(records.select("rec_id", "rec_key", "payload"), record_order(), num_partitions).select(
        "rec_id", "rec_key", "payload", "position"
    )


def write_total_order(records: DataFrame, path: str, num_partitions: int | None = None) -> DataFrame:
    """Write the records sorted so that the part files in name order are the total order.

    Range partition ``i`` becomes part file ``i``, each file sorted within:
    numbering joins the sorted partitions with a broadcast table, which
    keeps their partitioning and order, so no second shuffle is needed.
    Returns the sorted, numbered records.
    """
    spark = records.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = total_order_sort(records, n)
    numbered.write.mode("errorifexists").parquet(path)
    return numbered


def validate_sorted_files(spark, path: str, source: DataFrame) -> DataFrame:
    """One-row check of sorted files written by :func:`write_total_order`.

    Columns: ``files, records, in_order`` (every file sorted, and each file's
    first record after the previous file's last), ``positions_ok`` (positions
    are exactly 1..N), ``content_ok`` (the multiset of records equals
    ``source``: same count and the same order-independent checksum).
    """
    written = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    w = Window.partitionBy("_file").orderBy("position")
    key = F.struct(F.col("rec_key").isNotNull().alias("nn"), F.col("rec_key"), F.col("rec_id"))
    within = written.withColumn("_prev", F.lag(key).over(w)).agg(
        F.count(F.when(F.col("_prev") > key, 1)).alias("bad_within")
    )
    per_file = written.groupBy("_file").agg(
        F.min(F.struct("position", key.alias("k"))).alias("first"),
        F.max(F.struct("position", key.alias("k"))).alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    fw = Window.orderBy("_file")
    across = per_file.withColumn("_prev_last", F.lag("last").over(fw)).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_prev_last.k") > F.col("first.k"), 1)).alias("bad_across"),
        F.count(F.when(F.col("_prev_last.position") + 1 != F.col("first.position"), 1)).alias("bad_positions"),
        F.sum("n").alias("records"),
        F.max("last.position").alias("max_position"),
    )
    src = sort_input_summary(source).select(F.col("records").alias("src_records"), F.col("checksum").alias("src_sum"))
    dst = sort_input_summary(written.select("rec_id", "rec_key", "payload")).select(F.col("checksum").alias("dst_sum"))
    return (
        across.crossJoin(within)
        .crossJoin(src)
        .crossJoin(dst)
        .select(
            "files",
            "records",
            ((F.col("bad_within") == 0) & (F.col("bad_across") == 0)).alias("in_order"),
            ((F.col("bad_positions") == 0) & (F.col("max_position") == F.col("records"))).alias("positions_ok"),
            ((F.col("records") == F.col("src_records")) & (F.col("src_sum") == F.col("dst_sum"))).alias("content_ok"),
        )
    )


def smallest_k_records(records: DataFrame, k: int = 100) -> DataFrame:
    """``position, rec_id, rec_key, payload`` of the first ``k`` records in record order.

    A per-task top-k (``TakeOrderedAndProject``) keeps at most ``k`` rows per
    task; only those ``k`` rows are numbered.
    """
    top = records.orderBy(*record_order()).limit(k)
    w = Window.orderBy(*record_order())
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), "rec_id", "rec_key", "payload")


def record_grep(records: DataFrame, needle: str = "Zq") -> DataFrame:
    """Records whose key or payload contains ``needle`` (case-sensitive, no spanning match)."""
    hit = F.coalesce(F.col("rec_key").contains(needle), F.lit(False)) | F.col("payload").contains(needle)
    return records.filter(hit).select("rec_id", "rec_key", "payload")


def sort_input_summary(records: DataFrame) -> DataFrame:
    """One row: records, null_keys, empty_keys, distinct_keys, shared_key_records, checksum.

    The checksum is the sum, modulo 2^63, of the CRC-32 of each record's key
    (empty when null) followed by its payload; it is summed as a 38-digit
    decimal so it cannot overflow.
    """
    crc = F.crc32(F.encode(F.concat(F.coalesce("rec_key", F.lit("")), F.col("payload")), "UTF-8"))
    per_key = records.groupBy("rec_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(crc.cast("decimal(38,0)")).alias("s")
    )
    return per_key.agg(
        F.sum("n").cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(F.col("rec_key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("rec_key") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empty_keys"),
        F.count("rec_key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("rec_key").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("shared_key_records"),
        F.pmod(F.coalesce(F.sum("s"), F.lit(0)), F.lit("9223372036854775808").cast("decimal(38,0)")).cast("bigint").alias("checksum"),
    )


def duplicate_key_records(records: DataFrame) -> DataFrame:
    """``rec_key, n, rec_ids`` for non-null keys held by two or more records."""
    return (
        records.filter(F.col("rec_key").isNotNull())
        .groupBy("rec_key")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("rec_id")).alias("rec_ids"))
        .filter(F.col("n") >= 2)
    )


def key_range_boundaries(records: DataFrame, p: int = 100) -> DataFrame:
    """``boundary, rec_key``: the keys at positions ceil(i N / p) of the record order.

    Ranges cut at exact positions hold N / p records each (plus records that
    share the boundary key), so the bound holds for any key skew.  A boundary
    that would fall on a null key moves to the first non-null key.
    """
    spark = records.sparkSession
    pos = total_order_sort(records)
    stats = records.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("rec_key").isNull(), 1)).alias("nulls"))
    wanted = (
        spark.range(1, p)
        .crossJoin(stats)
        .select(
            F.col("id").cast("int").alias("boundary"),
            F.greatest(F.ceil(F.col("id") * F.col("n") / F.lit(p)), F.col("nulls") + 1, F.lit(1))
            .cast("bigint")
            .alias("position"),
        )
    )
    # p - 1 rows: a bounded broadcast.
    return pos.join(F.broadcast(wanted), "position").select("boundary", "rec_key")


def key_prefix_histogram(records: DataFrame) -> DataFrame:
    """``prefix, records, share`` by the first two characters of the key."""
    counts = records.groupBy(F.substring("rec_key", 1, 2).alias("prefix")).agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records").alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "prefix", "records", (F.col("records") / F.col("total")).cast("double").alias("share")
    )


def record_sample(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each record kept independently with probability ``fraction``.

    The draw is a 64-bit hash of ``(rec_id, seed)``, so the sample depends
    only on the seed and the record, not on partitioning or task retries.
    """
    u = F.xxhash64(F.col("rec_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return records.filter(u < fraction).select("rec_id", "rec_key", "payload")


def distinct_keys_approx(records: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row ``distinct_keys``: HyperLogLog estimate of distinct non-null keys."""
    return records.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("rec_key", lg_config_k)).cast("double").alias("distinct_keys")
    )


def grouped_secondary_sort(records: DataFrame) -> DataFrame:
    """``rec_id, grp, rank, group_size``: rank by payload within each 4-character key prefix.

    Built on a global range-partitioned sort by ``(grp, payload, rec_id)``,
    so a prefix holding a large share of all records is spread over many
    tasks; a group's first position and size come from a summary with one
    row per (partition, group).
    """
    g = records.select("rec_id", "payload", F.substring("rec_key", 1, 4).alias("grp"))
    order = [F.col("grp").asc_nulls_first(), F.col("payload").asc(), F.col("rec_id").asc()]
    pos = global_positions(g, order, keep_partition=True).withColumnRenamed("_part", "_pid")
    summary = pos.groupBy("_pid", "grp").agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n"))
    wg = Window.partitionBy("grp")
    summary = summary.select(
        F.col("_pid").alias("_spid"),
        F.col("grp").alias("_sgrp"),
        F.min("_first").over(wg).alias("_start"),
        F.sum("_n").over(wg).cast("bigint").alias("group_size"),
    )
    cond = (F.col("_pid") == F.col("_spid")) & F.col("grp").eqNullSafe(F.col("_sgrp"))
    return pos.join(summary, cond).select(
        "rec_id", "grp", (F.col("position") - F.col("_start") + 1).cast("bigint").alias("rank"), "group_size"
    )


def dedupe_records_by_key(records: DataFrame) -> DataFrame:
    """One record per non-null key (smallest ``rec_id``); records with a null key all kept."""
    keyed = (
        records.filter(F.col("rec_key").isNotNull())
        .groupBy("rec_key")
        .agg(F.min(F.struct("rec_id", "payload")).alias("r"))
        .select(F.col("r.rec_id").alias("rec_id"), "rec_key", F.col("r.payload").alias("payload"))
    )
    return keyed.unionByName(records.filter(F.col("rec_key").isNull()).select("rec_id", "rec_key", "payload"))


def _checksum(total: Column) -> Column:
    return F.pmod(total, F.lit("9223372036854775808").cast("decimal(38,0)")).cast("bigint")


def sorted_runs_validation(runs: DataFrame, lines: DataFrame, block_lines: int = 1 << 20) -> DataFrame:
    """``run_id, files, records, breaks_within, breaks_across, checksum, valid`` for the files of each sort run.

    All lines are numbered in reading order and compared with the one before
    in blocks of ``block_lines``, so a large run is spread over many tasks.
    The last line of a block also opens the next one.
    """
    read = lines.select("run_id", "file_name", "line_no", "line_id", "rec_key", "rec_id")
    numbered = global_positions(read, [F.col(c) for c in ("run_id", "file_name", "line_no", "line_id")])
    block = lambda position: F.floor(position / block_lines)
    blocks = F.array_distinct(F.array(block(F.col("position")), block(F.col("position") + 1)))
    before = Window.partitionBy("block").orderBy("position")
    record = F.struct("rec_key", "rec_id")  # a null key sorts first
    compared = numbered.withColumn("block", F.explode(blocks)).select(
        "run_id",
        (F.lag("run_id").over(before) == F.col("run_id")).alias("same_run"),
        (F.lag("file_name").over(before) == F.col("file_name")).alias("same_file"),
        (F.lag(record).over(before) > record).alias("falls"),
    )
    breaks = compared.filter("same_run and falls").groupBy("run_id").agg(
        F.count_if("same_file").alias("breaks_within"), F.count_if(~F.col("same_file")).alias("breaks_across")
    )
    crc = F.crc32(F.encode(F.concat(F.coalesce("rec_key", F.lit("")), F.col("payload")), "UTF-8")).cast("decimal(38,0)")
    by_file = lines.groupBy("run_id", "file_name").agg(F.count(F.lit(1)).alias("n"), F.sum(crc).alias("crc"))
    written = by_file.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("records"), _checksum(F.sum("crc")).alias("checksum")
    )
    counts = ["files", "records", "breaks_within", "breaks_across", "checksum"]
    known = runs.join(written.join(breaks, "run_id", "left"), "run_id", "full").fillna(0, counts)
    intact = (F.col("records") == F.col("input_records")) & (F.col("checksum") == F.col("input_checksum"))
    ordered = F.col("breaks_within") + F.col("breaks_across") == 0
    return known.select("run_id", *counts, (ordered & F.coalesce(intact, F.lit(False))).alias("valid"))
