"""Quality rules: word statistics and an n-gram likelihood ratio per document.

Two multinomials over hashed word n-grams (single words and adjacent pairs)
are estimated: one from trusted text, one from the whole corpus.  A document's
score is the mean, over its n-grams, of ``log(p_trusted / p_corpus)``; text
that is typical of the corpus but not of the trusted part scores low.  All
work is done by built-in Spark functions: the corpus is read once to count
buckets and once to score, and neither pass shuffles text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import free_name, once, read, words_of

#: Hash buckets of the multinomials; also the size of the weight array that every task holds.
BUCKETS = 1 << 14
#: Documents whose mean log-likelihood ratio is lower are rejected.
MIN_SCORE = -0.09
#: Added to observed and expected bucket counts.
PRIOR_COUNT = 10.0
#: Trusted documents that the target multinomial is fitted on: the smallest ids by hash.
TRUSTED_SAMPLE = 20_000
#: Documents with fewer words fail the base rules.
MIN_WORDS = 50
#: Documents with a larger share of words in repeated three-word windows fail the base rules.
MAX_REPEATED_PERCENT = 50
#: Low bits of a packed window that hold its position in the text.
POSITION_BITS = 28


def _buckets(words: Column, n_buckets: int) -> Column:
    """Bucket of every word and of every adjacent pair of words."""
    size = F.lit(n_buckets)
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), size).cast("int"))
    pairs = F.transform(
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda w, i: F.pmod(F.xxhash64(words[i], w), size).cast("int"),
    )
    return F.concat(single, pairs)


def _window(words: Column, i: Column) -> Column:
    return F.xxhash64(words[i], words[i + 1], words[i + 2])


def _packed_windows(words: Column) -> Column:
    """Every three-word window as one sortable number: hash bits above, position below."""
    last = F.greatest(F.size(words) - 2, F.lit(0))
    return F.transform(
        F.slice(words, 1, last), lambda w, i: F.shiftleft(_window(words, i), POSITION_BITS).bitwiseOR(i.cast("bigint"))
    )


def _same_hash(a: Column, b: Column) -> Column:
    return F.shiftrightunsigned(a.bitwiseXOR(b), POSITION_BITS) == 0


def _repeated_words(words: Column, ordered: Column) -> Column:
    """Words that lie in a three-word window found at least twice in ``words``.

    ``ordered`` holds the packed windows sorted, so windows that may be equal
    are neighbours.  Those few are compared again by their whole 64-bit hash.
    """
    near = F.filter(ordered, lambda x, i: _same_hash(x, F.get(ordered, i + 1)) | _same_hash(x, F.get(ordered, i - 1)))
    position = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    whole = F.sort_array(F.transform(near, lambda x: F.struct(_window(words, position(x)).alias("h"), position(x).alias("i"))))

    def count(s: Column) -> Column:
        same = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))
        covered = F.flatten(F.transform(same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.size(F.array_distinct(covered))

    return once(whole, count)


def _trusted_ids(labels: DataFrame, limit: int) -> DataFrame:
    good = labels.filter((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
    ids = good.select(F.col("doc_id").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    return ids.orderBy(F.xxhash64("_id"), "_id").limit(limit)


def likelihood_weights(docs: DataFrame, labels: DataFrame, n_buckets: int = BUCKETS, trusted_sample: int = TRUSTED_SAMPLE) -> DataFrame:
    """One row, ``weights``: ``log(p_trusted / p_corpus)`` of every bucket, smoothed.

    The corpus multinomial counts every document.  The trusted one is fitted
    on at most ``trusted_sample`` documents labelled of good quality and not
    toxic.  Without trusted or without any text all weights are zero.
    """
    words = docs.select(F.col("doc_id").alias("_id"), words_of(F.col("text")).alias("_words"))
    hashed = words.select("_id", _buckets(F.col("_words"), n_buckets).alias("_buckets"))
    trusted = F.broadcast(_trusted_ids(labels, trusted_sample).withColumn("_trusted", F.lit(1)))
    # The outer form keeps the optimizer from testing the array, and so computing it, a second time.
    grams = hashed.join(trusted, "_id", "left").select("_trusted", F.explode_outer("_buckets").alias("_bucket"))
    counted = grams.groupBy("_bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("_trusted").alias("trusted"))
    every = docs.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("_bucket"))
    dense = every.join(counted, "_bucket", "left").fillna(0, ["corpus", "trusted"])
    table = dense.agg(
        F.sum("corpus").alias("n"),
        F.sum("trusted").alias("t"),
        F.sort_array(F.collect_list(F.struct("_bucket", "corpus", "trusted"))).alias("b"),
    )
    # Trusted count against the count expected from the corpus, both plus a constant: rare buckets weigh little.
    expected = lambda x: x["corpus"] * F.col("t") / F.col("n")
    ratio = F.transform("b", lambda x: F.log((x["trusted"] + PRIOR_COUNT) / (expected(x) + PRIOR_COUNT)))
    return table.select(F.when(F.col("t") > 0, ratio).otherwise(F.transform("b", lambda x: F.lit(0.0))).cast("array<float>").alias("weights"))


def quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    output: str = "quality",
    min_score: float = MIN_SCORE,
    n_buckets: int = BUCKETS,
    trusted_sample: int = TRUSTED_SAMPLE,
) -> DataFrame:
    """``docs`` with a struct column ``output`` that holds the statistics and the verdict.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id, quality,
    toxic``.  Fields: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``score``, ``kept``.
    Null, empty and blank texts have no words, so they fail the base rules and
    score zero.  Every row of ``docs``, repeated ones too, gives one row.  A
    column already called ``output`` is replaced.
    """
    ratios = likelihood_weights(docs, labels, n_buckets, trusted_sample).scalar()
    own = [free_name(docs, x) for x in ("_words", "_buckets", "_windows", "_lines", "_ratio", "_stats")]
    words, buckets, windows, lines, ratio, stats = map(F.col, own)
    text = F.coalesce(F.col("text"), F.lit(""))
    prepared = docs.withColumn(own[0], words_of(F.col("text"))).withColumns(
        {
            own[1]: _buckets(words, n_buckets),
            own[2]: F.sort_array(_packed_windows(words)),
            own[3]: F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            own[4]: ratios,
        }
    )
    fields = {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        "n_repeat_words": _repeated_words(words, windows).cast("bigint"),
        "score": F.aggregate(buckets, F.lit(0.0), lambda total, x: total + ratio[x])
        / F.greatest(F.size(buckets), F.lit(1)),
    }
    # A field that isn't deterministic keeps later filters on the verdict above this
    # step.  Below it, the arrays would be computed again for each of their elements.
    barrier = F.spark_partition_id().alias("partition")
    scored = prepared.withColumn(own[5], F.struct(barrier, *[c.alias(k) for k, c in fields.items()]))
    failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])
    verdict = F.struct(
        *[stats[k].alias(k) for k in fields if k != "score"],
        failed.alias("base_failed"),
        stats["score"].alias("score"),
        (~failed & (stats["score"] >= min_score)).alias("kept"),
    )
    return scored.withColumn(output, verdict).drop(*own)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics, likelihood-ratio score and verdict of every document."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return quality_rules(docs, read(spark, base_dir, "labels")).select("doc_id", "quality.*")
