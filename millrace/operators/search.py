"""Search over the crawl store and pages related by common sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import words
from millrace.operators.crawl import page_words
from millrace.operators.text import top_k_per_group
from millrace.sources.storage import Materializer

#: Links of one source that are paired with all its links in one group.
LINKS_PER_GROUP = 1000


def ranked_pages(pages: DataFrame, queries: list[str | None], k: int = 10) -> DataFrame:
    """``query, rank, url_key, page_id, score``: the ``k`` best pages for each query by BM25.

    Pages are tokenized once, into a table that keeps only their length and
    the words asked for.  Queries and their words are few and travel with the
    plan.
    """
    spark = pages.sparkSession
    given = spark.createDataFrame([(q,) for q in queries], "query string").distinct()
    asked = given.select("query", F.explode(F.array_distinct(words("query"))).alias("word"))
    terms = [r.word for r in asked.select("word").distinct().collect()]
    found = Materializer(spark, "search")(
        page_words(pages).select(
            "url_key", "page_id", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(terms)).alias("found")
        )
    )
    totals = found.agg(F.count(F.lit(1)).alias("pages"), F.avg("length").alias("mean"))
    hits = (
        found.select("url_key", "page_id", "length", F.explode("found").alias("word"))
        .groupBy("url_key", "page_id", "length", "word")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    known = hits.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # One row for each word asked for.
    weighed = hits.join(F.broadcast(known), "word").crossJoin(F.broadcast(totals))
    tf, df = F.col("tf"), F.col("df")
    rarity = F.log(1 + (F.col("pages") - df + 0.5) / (df + 0.5))
    score = rarity * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean")))
    scored = (
        weighed.withColumn("part", score)
        .join(F.broadcast(asked), "word")
        .groupBy("query", "url_key", "page_id")
        .agg(F.round(F.sum("part"), 6).alias("score"))
    )
    top = top_k_per_group(scored, ["query"], [F.desc("score"), F.asc("url_key")], k)
    return top.select("query", F.col("rank").cast("int"), "url_key", "page_id", "score")


def related_pages(edges: DataFrame, k: int = 10) -> DataFrame:
    """``url_key, rank, related, common_sources, score`` from distinct links ``src, dst``.

    The score is the number of common sources over that of all sources of
    either page.  A source with many links is split into groups, each of which
    pairs some of its links with all of them.
    """
    tables = Materializer(edges.sparkSession, "related")
    edges = tables(edges)
    degree = edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / LINKS_PER_GROUP).alias("groups"))
    links = edges.join(degree, "src")
    some = links.select("src", F.pmod(F.xxhash64("dst"), "groups").alias("group"), F.col("dst").alias("a"))
    every = links.select("src", F.explode(F.expr("sequence(0L, groups - 1)")).alias("group"), F.col("dst").alias("b"))
    pairs = some.join(every, ["src", "group"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_sources"))
    sources = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    both = (
        pairs.join(sources.toDF("a", "of_a"), "a")
        .join(sources.toDF("b", "of_b"), "b")
        .withColumn("score", F.col("common_sources") / (F.col("of_a") + F.col("of_b") - F.col("common_sources")))
    )
    side = lambda x, y: F.struct(F.col(x).alias("url_key"), F.col(y).alias("related"))
    sides = F.array(side("a", "b"), side("b", "a"))
    mirrored = both.select(F.explode(sides).alias("x"), "common_sources", "score").select("x.*", "common_sources", "score")
    top = top_k_per_group(mirrored, ["url_key"], [F.desc("score"), F.asc("related")], k)
    return top.select("url_key", F.col("rank").cast("int"), "related", "common_sources", "score")
