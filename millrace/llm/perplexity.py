"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character from the ones before it.  Training counts
the n-grams of all trusted documents; lower orders count in how many contexts
an n-gram occurs, and discounts follow from the counts of counts.  All tables
are built by joins and aggregations over distinct n-grams.

Scoring joins every document with the finished table in shards of bounded
size: a shard holds all that is needed to predict a character after certain
pairs of characters, and each pass adds up the log-probabilities of the places
that belong to its shard.  No text is shuffled for it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import read
from millrace.sources.storage import Materializer

#: Characters in the longest n-gram.
ORDER = 4
#: Table entries that one shard may hold.
SHARD_ENTRIES = 1 << 21
#: Documents above this quantile of trusted perplexities in their language are rejected.
QUANTILE = 0.99
_FACTOR = 0x9E3779B97F4A7C15
_CONTEXT = 0xC2B2AE3D27D4EB4F
#: Characters scored at a time.
_CHUNK = 1 << 20


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``texts``, each after ``ORDER - 1`` zeros, and where each text ends."""
    pad = "\0" * (ORDER - 1)
    joined = "".join(pad + t for t in texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32).astype(np.uint64), np.cumsum([len(t) + ORDER - 1 for t in texts])


def _hashes(points: np.ndarray):
    """For n = 1, 2, ... a hash of the ``n`` characters that end at each place."""
    total = np.zeros(len(points), np.uint64)
    with np.errstate(over="ignore"):
        for n in range(ORDER):
            factor = np.uint64(pow(_FACTOR, n + 1, 1 << 64))
            total[n:] += (points[: len(points) - n] + np.uint64(1)) * factor
            yield (total ^ (total >> np.uint64(29))) * np.uint64(_FACTOR)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram, n`` for all n-grams of the highest order in column ``text``, counted by task first."""

    def count(batches):
        for batch in batches:
            plain = batch["text"].dropna().tolist()
            for i in range(0, len(plain), 256):
                points, ends = _points(plain[i : i + 256])
                *_, whole = _hashes(points)
                inside = np.ones(len(points), bool)
                for k in range(ORDER - 1):
                    inside[np.append(0, ends[:-1]) + k] = False
                at = np.flatnonzero(inside)
                _, first, n = np.unique(whole[at], return_index=True, return_counts=True)
                letters = np.stack([points[at[first] - k] for k in range(ORDER - 1, -1, -1)], axis=1).astype("<u4")
                grams = letters.tobytes().decode("utf-32-le", "replace")
                yield pd.DataFrame({"gram": [grams[j : j + ORDER] for j in range(0, len(grams), ORDER)], "n": n})

    return texts.select("text").mapInPandas(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of one, two, and three or more."""
    r = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first()
    if not (r[0] and r[1]):
        return [0.5, 0.5, 0.5]
    y = r[0] / (r[0] + 2 * r[1])
    exact = [i + 1 - (i + 2) * y * r[i + 1] / r[i] if r[i] else 0.5 for i in range(3)]
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate(exact)]


def kneser_ney(grams: DataFrame) -> DataFrame:
    """``context, gram, value``: log-probabilities of n-grams and log-weights of contexts.

    ``grams`` has the counts of the highest order.  A context's weight is the
    part of its probability that goes to the next shorter n-grams.
    """
    tables = Materializer(grams.sparkSession, "kneser-ney")
    orders = {ORDER: tables(grams)}
    for k in range(ORDER - 1, 0, -1):
        orders[k] = tables(orders[k + 1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    letters = orders[1].count() + 1
    shorter, entries = None, []
    for k in range(1, ORDER + 1):
        d = _discounts(orders[k])
        off = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        own = orders[k].withColumn("context", F.expr(f"left(gram, {k - 1})"))
        contexts = own.groupBy("context").agg(F.sum("n").alias("all"), (F.sum(off) / F.sum("n")).alias("rest"))
        joined = own.join(contexts, "context").withColumn("suffix", F.expr("substring(gram, 2)"))
        if shorter is None:
            joined = joined.withColumn("lower", F.lit(1.0 / letters))
        else:
            joined = joined.join(shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
        p = (F.col("n") - off) / F.col("all") + F.col("rest") * F.col("lower")
        shorter = tables(joined.select("gram", p.alias("p")))
        entries.append(shorter.select(F.lit(False).alias("context"), "gram", F.log("p").alias("value")))
        entries.append(contexts.select(F.lit(True).alias("context"), F.col("context").alias("gram"), F.log("rest").alias("value")))
    out = entries[0]
    for e in entries[1:]:
        out = out.union(e)
    return tables(out)


def _keyed(model: DataFrame, shards: int) -> DataFrame:
    """``shard, key, value``; what predicts after fewer than two characters goes to every shard (null)."""

    def keys(batches):
        for batch in batches:
            out = np.zeros(len(batch), np.uint64)
            sizes = batch["gram"].str.len().to_numpy()
            for k in set(sizes) - {0}:
                rows = np.flatnonzero(sizes == k)
                text = "".join(batch["gram"].iloc[rows]).encode("utf-32-le", "surrogatepass")
                points = np.frombuffer(text, np.uint32).astype(np.uint64)
                out[rows] = [h for n, h in enumerate(_hashes(points), 1) if n == k][0][k - 1 :: k]
            out[batch["context"].to_numpy()] ^= np.uint64(_CONTEXT)
            yield pd.DataFrame({"pair": batch["pair"], "key": out.view(np.int64), "value": batch["value"]})

    # The two characters before the predicted one.
    before = F.when(F.col("context"), F.col("gram")).otherwise(F.expr("left(gram, length(gram) - 1)"))
    pair = F.when(F.length(before) >= 2, F.ascii(F.expr("right({0}, 2)".format("_before"))) * 31 + F.ascii(F.expr("right(_before, 1)")))
    keyed = model.withColumn("_before", before).withColumn("pair", pair.cast("bigint"))
    found = keyed.select("context", "gram", "value", "pair").mapInPandas(keys, "pair bigint, key bigint, value double")
    return found.select((F.col("pair") % shards).alias("shard"), "key", "value")


class ScoreTable:
    """Values by 64-bit key: sorted keys with an index on their leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], ~np.uint64(0)), np.append(values[order], np.nan).astype(np.float32)
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        leading = np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.keys, leading).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, not-a-number if it has none."""
        at = self.starts[keys >> self.shift]
        below = np.flatnonzero(self.keys[at] < keys)
        while len(below):
            at[below] += 1
            below = below[self.keys[at[below]] < keys[below]]
        return np.where(self.keys[at] == keys, self.values[at], np.float32(np.nan))

    def score(self, texts: list[str], shard: int, shards: int, unseen: float) -> np.ndarray:
        """Summed log-probability of the characters of each text that belong to ``shard``."""
        points, ends = _points(texts)
        inside = np.ones(len(points), bool)
        for k in range(ORDER - 1):
            inside[np.append(0, ends[:-1]) + k] = False
        if shards > 1:
            pair = np.append([0, 0], points[:-2]) * np.uint64(31) + np.append([0], points[:-1])
            inside &= (pair % np.uint64(shards)).astype(np.int64) == shard
        hashes = list(_hashes(points))
        open_ = np.flatnonzero(inside)
        logs = np.zeros(len(points))
        for k in range(ORDER, 0, -1):
            found = self.find(hashes[k - 1][open_])
            known = ~np.isnan(found)
            logs[open_[known]] += found[known]
            open_ = open_[~known]
            if k > 1 and len(open_):
                logs[open_] += np.nan_to_num(self.find(hashes[k - 2][open_ - 1] ^ np.uint64(_CONTEXT)))
        logs[open_] += unseen
        return np.add.reduceat(logs, np.append(0, ends[:-1]))


def _scorer(table, shard: int, shards: int, unseen: float):
    cache: dict = {}

    def score(texts: pa.Array) -> pa.Array:
        if "table" not in cache:
            cache["table"] = ScoreTable(*table.value)
        out, held, size, plain = [], [], 0, texts.to_pylist()
        for i, t in enumerate(plain):
            held.append(t or "")
            size += len(held[-1])
            if size > _CHUNK or i == len(plain) - 1:
                out.append(cache["table"].score(held, shard, shards, unseen))
                held, size = [], 0
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return F.arrow_udf(score, "double")


def document_perplexity(docs: DataFrame, trusted: DataFrame, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """``doc_id, lang, perplexity`` of every row of ``docs`` under a model of the texts in ``trusted``.

    Null and empty texts have a null perplexity.  If there is no trusted text,
    all characters are equally likely.
    """
    spark = docs.sparkSession
    tables = Materializer(spark, "perplexity")
    model = kneser_ney(count_ngrams(trusted))
    shards = -(-model.count() // shard_entries) or 1
    letters = model.filter("not context and length(gram) = 1").count() + 1
    weight = model.filter("context and gram = ''").select("value").first()
    unseen = (weight[0] if weight else 0.0) - math.log(letters)
    keyed = tables(_keyed(model, shards))
    rows = docs.select("doc_id", "lang", "text", F.monotonically_increasing_id().alias("row"))
    if shards > 1:
        # Written once, so that every pass sees the same row numbers.
        rows = tables(rows)
    passes = []
    for shard in range(shards):
        part = keyed.filter((F.col("shard") == shard) | F.col("shard").isNull()).select("key", "value").toPandas()
        table = spark.sparkContext.broadcast((part["key"].to_numpy(np.int64).view(np.uint64), part["value"].to_numpy()))
        sums = rows.select("row", "doc_id", "lang", F.length("text").alias("n"), _scorer(table, shard, shards, unseen)(F.col("text")).alias("log"))
        passes.append(tables(sums))
        table.unpersist()
    if shards == 1:
        whole = passes[0]
    else:
        whole = passes[0]
        for p in passes[1:]:
            whole = whole.union(p)
        whole = whole.groupBy("row", "doc_id", "lang", "n").agg(F.sum("log").alias("log"))
    return whole.select("doc_id", "lang", F.when(F.col("n") > 0, F.exp(-F.col("log") / F.col("n"))).alias("perplexity"))


def perplexity_filter(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, **options) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for ``docs`` (``doc_id, text, lang``).

    Trusted documents are those that ``labels`` calls good and not toxic.  The
    threshold of a language is a quantile of its trusted perplexities.  A
    language without trusted documents, null included, gets the threshold of
    all.  Documents without text are not kept.
    """
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()
    scored = document_perplexity(docs, docs.join(good.hint("shuffle_hash"), "doc_id", "left_semi"), **options)
    trusted = scored.join(good, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    by_lang, overall = trusted.filter("lang is not null").groupBy("lang").agg(limit), trusted.agg(limit.alias("overall"))
    # One row for each language.
    judged = scored.join(F.broadcast(by_lang), "lang", "left").crossJoin(F.broadcast(overall))
    threshold = F.coalesce("threshold", "overall", F.lit(float("inf")))
    kept = F.coalesce(F.col("perplexity") <= threshold, F.lit(False))
    return judged.select("doc_id", "lang", "perplexity", threshold.alias("threshold"), kept.alias("kept"))


def document_perplexities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is within the limit of its language."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return perplexity_filter(docs, read(spark, base_dir, "labels"))
