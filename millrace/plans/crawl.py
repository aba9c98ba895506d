"""Crawl-store jobs: each reads ``web_pages`` under ``base_dir`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.html import page_text
from millrace.functions.text import words
from millrace.operators import crawl, graph, language, search, similarity, topics
from millrace.sources.tables import web_pages


def latest_page_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.latest_page_per_url(web_pages(spark, base_dir))


def reverse_web_link_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.reverse_web_link_graph(web_pages(spark, base_dir))


def host_term_vector(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return crawl.host_term_vector(web_pages(spark, base_dir), k)


def broken_link_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.broken_link_report(web_pages(spark, base_dir))


def anchor_text_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.anchor_text_index(web_pages(spark, base_dir))


def page_change_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.page_change_detection(web_pages(spark, base_dir))


def content_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.content_type_summary(web_pages(spark, base_dir))


def crawl_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.crawl_status_summary(web_pages(spark, base_dir))


def url_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.url_aliases(web_pages(spark, base_dir))


def outlink_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.outlink_counts(web_pages(spark, base_dir))


def host_link_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.host_link_graph(web_pages(spark, base_dir))


def orphan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.orphan_pages(web_pages(spark, base_dir))


def crawl_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.crawl_frontier(web_pages(spark, base_dir))


def duplicate_page_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.duplicate_page_content(web_pages(spark, base_dir))


def page_tf_idf(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return crawl.page_tf_idf(web_pages(spark, base_dir), k)


def page_text_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.page_text_extract(web_pages(spark, base_dir))


def near_duplicate_pages(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    docs = crawl.page_words(web_pages(spark, base_dir)).select(F.col("url_key").alias("id"), "words")
    pairs = similarity.near_duplicate_pairs(docs, threshold)
    return pairs.select(F.col("id_a").alias("url_key_a"), F.col("id_b").alias("url_key_b"))


def page_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes, edges = graph.crawl_graph(web_pages(spark, base_dir))
    return graph.page_rank(nodes, edges).select(F.col("node").alias("url_key"), "rank")


def hits_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes, edges = graph.crawl_graph(web_pages(spark, base_dir))
    return graph.hits(nodes, edges).select(F.col("node").alias("url_key"), "hub", "authority")


def link_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes, edges = graph.crawl_graph(web_pages(spark, base_dir))
    return graph.connected_components(nodes, edges).select(
        F.col("node").alias("url_key"), "component", "component_size"
    )


def crawl_depth(spark: SparkSession, base_dir: str, seed: str = "www.hub-news.example/") -> DataFrame:
    nodes, edges = graph.crawl_graph(web_pages(spark, base_dir))
    return graph.bfs_depth(nodes, edges, seed).select(F.col("node").alias("url_key"), "depth")


def page_language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url_key, page_id, declared_language, language, confidence, n_words`` per crawled page.

    ``declared_language`` is the primary subtag of the page's ``<html lang>``
    attribute, when present; ``language`` is identified from the page text.
    """
    src = crawl.source_pages(
        web_pages(spark, base_dir),
        {
            "text": page_text(F.col("html")),
            "declared": F.lower(F.regexp_extract(F.col("html"), r"(?is)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1)),
        },
    )
    docs = src.select("url_key", "page_id", F.when(F.col("declared") != "", F.col("declared")).alias("declared_language"), words(F.col("text")).alias("words"), "text")
    ident = language.identify_language(docs, "url_key", "words", "text")
    return docs.select("url_key", "page_id", "declared_language").join(ident, "url_key")


def page_topic_clustering(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """``url_key, page_id, topic`` for every crawled page with words."""
    pw = crawl.page_words(web_pages(spark, base_dir))
    clusters = topics.cluster_topics(pw, "url_key", "words", k)
    return pw.select("url_key", "page_id").join(clusters, "url_key")


def ranked_page_search(
    spark: SparkSession,
    base_dir: str,
    queries: tuple[str | None, ...] = ("data node cluster", "sort key value", "Café größe"),
    k: int = 10,
) -> DataFrame:
    """The pages that match each query best."""
    return search.ranked_pages(web_pages(spark, base_dir), list(queries), k)


def related_pages(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each page, those that the same pages link to."""
    _, edges = graph.crawl_graph(web_pages(spark, base_dir))
    return search.related_pages(edges, k)


def strongly_connected_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of pages that can all reach each other over links."""
    nodes, edges = graph.crawl_graph(web_pages(spark, base_dir))
    return graph.strongly_connected(nodes, edges).select(F.col("node").alias("url_key"), "component", "component_size")
