"""Near-duplicate detection by word shingles, MinHash and banded LSH.

Documents are ``id, words`` rows.  A shingle is a run of ``width``
consecutive words, reduced to a 64-bit hash.  Candidate pairs come from
locality-sensitive hashing: a one-permutation MinHash signature of
``bands * rows`` bins per document (one hash per shingle, the minimum per
bin) is cut into ``bands`` bands, and documents sharing a whole band share a
bucket.  Every candidate pair is then verified with its exact Jaccard index
over the shingle sets, so no reported pair is below ``threshold``.  A pair
with Jaccard index ``s`` is missed with probability about
``(1 - s^rows)^bands``, about 2e-8 at s = 0.9 with the defaults.

Documents with identical shingle sets are collapsed to one representative
before bucketing, so many copies of one text never multiply the candidate
pairs; the groups of copies are expanded again in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.ml.feature import NGram
from pyspark.sql import functions as F

from millrace.sources.storage import Materializer


def shingle_hashes(docs: DataFrame, width: int = 5) -> DataFrame:
    """Distinct ``id, h`` (64-bit shingle hashes) of documents with at least ``width`` words.

    Shingles are built by Spark ML's ``NGram`` transformer (JVM code, no
    Python), then hashed.
    """
    ngrams = NGram(n=width, inputCol="words", outputCol="_shingles")
    # Shorter documents have no n-grams.  A filter on their length would cut the texts into words a second time.
    known = docs.select("id", F.coalesce("words", F.array().cast("array<string>")).alias("words"))
    return ngrams.transform(known).select("id", F.explode(F.array_distinct("_shingles")).alias("s")).select(
        "id", F.xxhash64("s").alias("h")
    )


def near_duplicate_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = 20, rows: int = 5
) -> DataFrame:
    """``id_a, id_b`` (``id_a < id_b``) with shingle Jaccard index at least ``threshold``."""
    bins = bands * rows
    # The shingle table is read four times below; it is written once so
    # that tokenizing and hashing are not repeated.
    sh = Materializer(docs.sparkSession, "shingles")(shingle_hashes(docs, width))
    sizes = sh.groupBy("id").agg(F.count(F.lit(1)).alias("size"), F.sum(F.col("h").cast("decimal(38,0)")).alias("hsum"))

    # Identical shingle sets: same size, same hash sum, same signature (checked below).
    sig = sh.groupBy("id", F.pmod(F.col("h"), F.lit(bins)).alias("bin")).agg(F.min("h").alias("m"))
    band_vals = sig.groupBy("id", (F.col("bin") / F.lit(rows)).cast("int").alias("band")).agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("bin", "m")))).alias("bh")
    )
    full_sig = band_vals.groupBy("id").agg(F.xxhash64(F.array_sort(F.collect_list(F.struct("band", "bh")))).alias("sig"))
    ident = full_sig.join(sizes, "id")
    wg = Window.partitionBy("sig", "size", "hsum")
    ident = ident.select("id", F.min("id").over(wg).alias("rep"))
    reps = ident.filter(F.col("id") == F.col("rep")).select("id")

    # Candidate pairs among representatives: documents sharing a band bucket.
    rb = band_vals.join(reps, "id")
    cand = (
        rb.alias("a")
        .join(rb.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.bh") == F.col("b.bh")) & (F.col("a.id") < F.col("b.id")))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
    )
    # Exact verification: shared shingles of each candidate pair.
    inter = (
        cand.join(sh.withColumnRenamed("id", "a"), "a")
        .join(sh.withColumnRenamed("id", "b"), ["b", "h"])
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    sz = sizes.select("id", "size")
    verified = (
        inter.join(sz.withColumnRenamed("id", "a").withColumnRenamed("size", "sa"), "a")
        .join(sz.withColumnRenamed("id", "b").withColumnRenamed("size", "sb"), "b")
        .filter(F.col("inter") >= F.lit(threshold) * (F.col("sa") + F.col("sb") - F.col("inter")))
        .select(F.col("a").alias("rep_a"), F.col("b").alias("rep_b"))
    )
    # Expand representatives to their copies; copies of one set are pairs too.
    members = ident.select("id", "rep")
    across = (
        verified.join(members.withColumnRenamed("id", "x").withColumnRenamed("rep", "rep_a"), "rep_a")
        .join(members.withColumnRenamed("id", "y").withColumnRenamed("rep", "rep_b"), "rep_b")
        .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"))
    )
    within = (
        members.alias("p")
        .join(members.alias("q"), (F.col("p.rep") == F.col("q.rep")) & (F.col("p.id") < F.col("q.id")))
        .select(F.col("p.id").alias("id_a"), F.col("q.id").alias("id_b"))
    )
    return across.unionByName(within).distinct()
