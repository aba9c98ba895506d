"""Batch jobs over the crawl store (one row per fetch: ``page_id, url, fetched_at,
http_status, content_type, html``).

Most jobs look at the *latest* fetch of every URL key.  :func:`latest_fetches`
picks it with one window keyed by URL key; expensive per-page work (link or
word extraction) is passed in as expressions that are evaluated map-side,
before that shuffle, and only for fetches that could be kept (status 200 with
a body).  The shuffle then carries the compact derived values instead of the
page bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.html import anchors, collapse_spaces, decode_entities, link_targets, page_text, title_text, visible_text, SPACE_RUN, TAG_PATTERN
from millrace.functions.text import words
from millrace.functions.urls import key_host, url_host, url_key
from millrace.operators.text import top_k_per_group


def with_key(pages: DataFrame) -> DataFrame:
    return pages.withColumn("url_key", url_key(F.col("url")))


def _latest_order() -> list[Column]:
    return [F.col("fetched_at").desc(), F.col("page_id").desc()]


def latest_fetches(pages: DataFrame, columns: dict[str, Column] | None = None, with_count: bool = False) -> DataFrame:
    """Latest fetch per URL key (largest ``fetched_at``, then ``page_id``).

    ``columns`` maps output names to expressions over the fetch row; they are
    computed before the shuffle.  Returns ``url_key, page_id, url,
    fetched_at, http_status`` plus those columns (and ``fetch_count``).
    """
    cols = columns or {}
    base = with_key(pages).select(
        "url_key", "page_id", "url", "fetched_at", "http_status", *[c.alias(n) for n, c in cols.items()]
    )
    w = Window.partitionBy("url_key").orderBy(*_latest_order())
    out = base.withColumn("_rn", F.row_number().over(w))
    if with_count:
        out = out.withColumn("fetch_count", F.count(F.lit(1)).over(Window.partitionBy("url_key")))
    return out.filter(F.col("_rn") == 1).drop("_rn")


def _ok(pages_html: Column = None) -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def source_pages(pages: DataFrame, columns: dict[str, Column] | None = None) -> DataFrame:
    """Crawled pages: the latest fetch of each URL key when it has status 200 and a body.

    Each expression in ``columns`` is evaluated only on fetches with status
    200 and a body, map-side.
    """
    cols = {n: F.when(_ok(), c) for n, c in (columns or {}).items()}
    cols["_ok"] = _ok()
    return latest_fetches(pages, cols).filter(F.col("_ok")).drop("_ok")


def latest_page_per_url(pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Snapshot rows: ``url_key, page_id, url, fetched_at, http_status, fetch_count`` (and ``html``)."""
    extra = {"html": F.col("html")} if keep_body else {}
    out = latest_fetches(pages, extra, with_count=True)
    cols = ["url_key", "page_id", "url", "fetched_at", "http_status", "fetch_count"]
    return out.select(*cols, *(["html"] if keep_body else []))


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``source, target`` of the crawled pages (self-links kept)."""
    src = source_pages(pages, {"targets": link_targets(F.col("html"), url_key(F.col("url")))})
    return src.select(F.col("url_key").alias("source"), F.explode("targets").alias("target")).distinct()


def reverse_web_link_graph(pages: DataFrame) -> DataFrame:
    """``target, n_sources, sources``: ascending distinct pages linking to each target."""
    return page_links(pages).groupBy("target").agg(
        F.count(F.lit(1)).alias("n_sources"), F.array_sort(F.collect_list("source")).alias("sources")
    )


def host_term_vector(pages: DataFrame, k: int = 10) -> DataFrame:
    """``host, word, n, rank``: the ``k`` most frequent page-text words per host."""
    src = source_pages(pages, {"host": url_host(F.col("url")), "words": words(page_text(F.col("html")))})
    counts = src.select("host", F.explode("words").alias("word")).groupBy("host", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = top_k_per_group(counts, ["host"], [F.col("n").desc(), F.col("word").asc()], k)
    return top.select("host", "word", "n", F.col("rank").cast("int"))


def latest_status(pages: DataFrame) -> DataFrame:
    """``url_key, http_status`` of the latest fetch of every URL key, any status."""
    return latest_fetches(pages).select("url_key", "http_status")


def broken_link_report(pages: DataFrame) -> DataFrame:
    """``source, target, target_status``: links to crawled URLs whose latest fetch failed."""
    broken = latest_status(pages).filter(F.col("http_status").between(400, 599))
    return page_links(pages).join(
        broken.select(F.col("url_key").alias("target"), F.col("http_status").alias("target_status")), "target"
    ).select("source", "target", "target_status")


def anchor_text_index(pages: DataFrame) -> DataFrame:
    """``target, word, n, n_sources``: words of the anchor text of links to each target."""
    src = source_pages(pages, {"anchors": anchors(F.col("html"), url_key(F.col("url")))})
    a = src.select(F.col("url_key").alias("source"), F.explode("anchors").alias("a"))
    text = decode_entities(F.regexp_replace(F.col("a.text"), TAG_PATTERN, ""))
    w = a.select("source", F.col("a.target").alias("target"), F.explode(words(text)).alias("word"))
    return w.groupBy("target", "word").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("source").alias("n_sources")
    )


def page_change_detection(pages: DataFrame) -> DataFrame:
    """``url_key, page_id, prev_page_id, status_changed, body_changed`` for every re-fetch.

    Bodies are compared through their SHA-256 digest and length, computed
    map-side, so the window shuffle moves 40 bytes per fetch instead of the
    body.
    """
    keyed = with_key(pages).select(
        "url_key",
        "page_id",
        "fetched_at",
        "http_status",
        F.sha2(F.col("html"), 256).alias("digest"),
        F.octet_length("html").alias("len"),
    )
    w = Window.partitionBy("url_key").orderBy("fetched_at", "page_id")
    prev = keyed.select(
        "url_key",
        "page_id",
        F.lag("page_id").over(w).alias("prev_page_id"),
        "http_status",
        F.lag("http_status").over(w).alias("prev_status"),
        "digest",
        F.lag("digest").over(w).alias("prev_digest"),
        "len",
        F.lag("len").over(w).alias("prev_len"),
    )
    return prev.filter(F.col("prev_page_id").isNotNull()).select(
        "url_key",
        "page_id",
        "prev_page_id",
        (F.col("http_status") != F.col("prev_status")).alias("status_changed"),
        (~(F.col("digest").eqNullSafe(F.col("prev_digest")) & F.col("len").eqNullSafe(F.col("prev_len")))).alias(
            "body_changed"
        ),
    )


def content_type_summary(pages: DataFrame) -> DataFrame:
    """``content_type, http_status, fetches`` with the content type normalized."""
    ct = F.lower(F.trim(F.substring_index(F.col("content_type"), ";", 1)))
    ct = F.when(ct != "", ct)
    return pages.groupBy(ct.alias("content_type"), "http_status").agg(F.count(F.lit(1)).alias("fetches"))


def crawl_status_summary(pages: DataFrame) -> DataFrame:
    """``host, http_status, fetches, url_keys`` over every fetch."""
    k = with_key(pages)
    return k.groupBy(url_host(F.col("url")).alias("host"), "http_status").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_distinct("url_key").alias("url_keys")
    )


def url_aliases(pages: DataFrame) -> DataFrame:
    """``url_key, n_spellings, spellings`` for keys fetched under two or more spellings."""
    spell = with_key(pages).select("url_key", "url").distinct()
    return (
        spell.groupBy("url_key")
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.array_sort(F.collect_list("url")).alias("spellings"))
        .filter(F.col("n_spellings") >= 2)
    )


def outlink_counts(pages: DataFrame) -> DataFrame:
    """``url_key, links, internal, external`` for every crawled page."""
    src = source_pages(pages, {"targets": link_targets(F.col("html"), url_key(F.col("url")))})
    t = F.array_distinct(F.col("targets"))
    host = key_host(F.col("url_key"))
    internal = F.size(F.filter(t, lambda x: key_host(x) == host))
    return src.select(
        "url_key",
        F.size(t).cast("bigint").alias("links"),
        internal.cast("bigint").alias("internal"),
        (F.size(t) - internal).cast("bigint").alias("external"),
    )


def host_link_graph(pages: DataFrame) -> DataFrame:
    """``source_host, target_host, links, pages`` over distinct cross-host links."""
    l = page_links(pages).select(
        "source", key_host(F.col("source")).alias("source_host"), key_host(F.col("target")).alias("target_host")
    )
    return (
        l.filter(F.col("source_host") != F.col("target_host"))
        .groupBy("source_host", "target_host")
        .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("source").alias("pages"))
    )


def orphan_pages(pages: DataFrame) -> DataFrame:
    """``url_key, page_id, fetched_at`` of crawled pages no other crawled page links to."""
    src = source_pages(pages)
    linked = page_links(pages).filter(F.col("source") != F.col("target")).select(F.col("target").alias("url_key"))
    return src.join(linked, "url_key", "left_anti").select("url_key", "page_id", "fetched_at")


def crawl_frontier(pages: DataFrame) -> DataFrame:
    """``target, host, n_sources``: link targets that no fetch has as URL key."""
    fetched = with_key(pages).select(F.col("url_key").alias("target"))
    return (
        page_links(pages)
        .join(fetched, "target", "left_anti")
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("n_sources"))
        .select("target", key_host(F.col("target")).alias("host"), "n_sources")
    )


def duplicate_page_content(pages: DataFrame) -> DataFrame:
    """``url_key, group_key, group_size`` for pages whose compared text is identical.

    The compared text is reduced map-side to its SHA-256 digest and length;
    groups are formed on those, so page texts never leave their task.
    """
    compared = collapse_spaces(page_text(F.col("html")))
    src = source_pages(
        pages, {"digest": F.sha2(compared, 256), "len": F.char_length(compared)}
    ).filter(F.col("len") > 0)
    w = Window.partitionBy("digest", "len")
    return (
        src.select(
            "url_key",
            F.min("url_key").over(w).alias("group_key"),
            F.count(F.lit(1)).over(w).alias("group_size"),
        ).filter(F.col("group_size") >= 2)
    )


def page_words(pages: DataFrame) -> DataFrame:
    """``url_key, page_id, words`` of the page text of every crawled page."""
    return source_pages(pages, {"words": words(page_text(F.col("html")))}).select("url_key", "page_id", "words")


def page_tf_idf(pages: DataFrame, k: int = 10) -> DataFrame:
    """``url_key, rank, word, tf, score`` for the top ``k`` words of each page by tf * ln(N/df)."""
    pw = page_words(pages)
    tf = pw.select("url_key", F.explode("words").alias("word")).groupBy("url_key", "word").agg(
        F.count(F.lit(1)).alias("tf")
    )
    n_pages = pw.agg(F.count(F.lit(1)).alias("n_pages"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = df.crossJoin(F.broadcast(n_pages)).select("word", F.log(F.col("n_pages") / F.col("df")).alias("idf"))
    scored = tf.join(idf, "word").select("url_key", "word", "tf", (F.col("tf") * F.col("idf")).alias("score"))
    top = top_k_per_group(scored, ["url_key"], [F.col("score").desc(), F.col("word").asc()], k)
    return top.select("url_key", F.col("rank").cast("int"), "word", "tf", "score")


def page_text_extract(pages: DataFrame) -> DataFrame:
    """``url_key, page_id, title, text, n_words`` for every crawled page."""
    src = source_pages(pages, {"html": F.col("html")})
    text = visible_text(F.col("html"))
    return src.select(
        "url_key", "page_id", title_text(F.col("html")).alias("title"), text.alias("text")
    ).withColumn("n_words", F.size(words(F.col("text"))).cast("bigint"))


def referer_crawl_join(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """``url_key, http_status, requests``: requests referred from each crawled URL key.

    ``requests`` are deduplicated parsed log rows.  Requests are first
    counted per referer key (map-side combined), so the join with the crawl
    snapshot is between two tables with one row per URL key.
    """
    per_key = (
        requests.select(url_key(F.col("referer")).alias("url_key"))
        .filter(F.col("url_key").isNotNull())
        .groupBy("url_key")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return per_key.join(latest_status(pages), "url_key").select("url_key", "http_status", "requests")
