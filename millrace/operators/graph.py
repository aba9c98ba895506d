"""Iterative link-graph algorithms on DataFrames: PageRank, HITS, connected
components and breadth-first depth.

Graphs are edge tables ``src, dst`` and node tables ``node``.  Each iteration
is a join of the current scores with the edges and an aggregation by
destination; after every iteration the scores are written as a table under the
session's checkpoint folder and read back, so lineage stays one step long and a lost executor
recomputes only the current step.  Convergence is tested with one small
aggregate per iteration; no node or edge list is ever collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.storage import Materializer


def crawl_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (crawled pages) and edges (distinct links between them, no self-links)."""
    from millrace.operators.crawl import page_links, source_pages

    nodes = source_pages(pages).select(F.col("url_key").alias("node"))
    links = page_links(pages).filter(F.col("source") != F.col("target"))
    edges = (
        links.join(nodes.select(F.col("node").alias("target")), "target", "left_semi")
        .select(F.col("source").alias("src"), F.col("target").alias("dst"))
    )
    return nodes, edges


def numbered_graph(nodes: DataFrame, edges: DataFrame, tables: Materializer) -> tuple[DataFrame, DataFrame]:
    """``node, id`` for each distinct node, and the edges with the ids of their ends as ``src, dst``.

    Iterations send scores along the edges again and again, so eight bytes stand for each name.
    """
    ids = tables(nodes.distinct().select("node", F.monotonically_increasing_id().alias("id")))
    end = lambda name: ids.select(F.col("node").alias(name), F.col("id").alias(f"{name}_id"))
    others = [c for c in edges.columns if c not in ("src", "dst")]
    numbered = edges.join(end("src"), "src").join(end("dst"), "dst")
    return ids, tables(numbered.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), *others))


def kept_by(edges: DataFrame, end: str) -> DataFrame:
    """The edges dealt and sorted by one end and kept so on the executors' disks: a merge join on it moves none of them."""
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(parts, end).sortWithinPartitions(end).persist(StorageLevel.DISK_ONLY)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 1000
) -> DataFrame:
    """``node, rank``: the damped random-surfer ranks (summing to 1).

    Iterates ``r(v) = (1-d)/N + d (sum_{u->v} r(u)/out(u) + dangling/N)``
    from the uniform vector until the largest relative change of any rank is
    below ``tol``; with a contraction factor of ``d`` the remaining error is
    then below ``tol * d / (1 - d)`` relative.  The mass of dangling nodes
    and the change come from one small aggregate per iteration.
    """
    spark = nodes.sparkSession
    inputs = Materializer(spark, "page-rank-inputs")
    step = Materializer(spark, "page-rank-steps", keep=2)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    names, edges = numbered_graph(nodes, edges.join(out_deg, "src").withColumn("w", 1.0 / F.col("out")).drop("out"), inputs)
    n = names.count()
    if n == 0:
        return names.select("node", F.lit(0.0).alias("rank"))
    has_out = out_deg.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = inputs(names.join(has_out, "node", "left").select(F.col("id").alias("node"), F.col("has_out").isNull().alias("dangling")))
    edges_w = kept_by(edges, "src")
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = nodes.filter("dangling").count() / n
    for _ in range(max_iter):
        contrib = (
            edges_w.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        new = step(
            ranks.join(contrib.hint("merge"), "node", "left").select(
                "node",
                "dangling",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling_mass / n))
                ).alias("rank"),
                F.col("rank").alias("prev"),
            )
        )
        change, dangling_mass = new.agg(
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.select("node", "dangling", "rank")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {change} after {max_iter} steps")
    edges_w.unpersist()
    return names.join(ranks.select(F.col("node").alias("id"), "rank"), "id").select("node", "rank")


def hits(nodes: DataFrame, edges: DataFrame, tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """``node, hub, authority``: HITS scores, each normalized to sum 1.

    Starting from hub 1 everywhere, ``a(v) = sum h(u)`` over edges into v and
    ``h(u) = sum a(v)`` over edges out of u, each normalized (all zero stays
    zero); iterates until the largest absolute change of any score is below
    ``tol``.  Scaling ``a`` does not change the normalized ``h``, so both are
    computed raw and normalized together from one aggregate.
    """
    spark = nodes.sparkSession
    inputs = Materializer(spark, "hits-inputs")
    step = Materializer(spark, "hits-steps", keep=2)
    names, edges = numbered_graph(nodes, edges.distinct(), inputs)
    by_src, by_dst = kept_by(edges, "src"), kept_by(edges, "dst")
    scores = names.select(F.col("id").alias("node"), F.lit(1.0).alias("hub"), F.lit(0.0).alias("authority"))
    for _ in range(max_iter):
        auth = (
            by_src.join(scores.select(F.col("node").alias("src"), "hub").hint("merge"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum("hub").alias("a_raw"))
        )
        hub = (
            by_dst.join(auth.withColumnRenamed("node", "dst").hint("merge"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.sum("a_raw").alias("h_raw"))
        )
        raw = step(
            scores.join(auth.hint("merge"), "node", "left")
            .join(hub.hint("merge"), "node", "left")
            .select(
                "node",
                F.coalesce("h_raw", F.lit(0.0)).alias("h_raw"),
                F.coalesce("a_raw", F.lit(0.0)).alias("a_raw"),
                F.col("hub").alias("ph"),
                F.col("authority").alias("pa"),
            )
        )
        sh, sa = raw.agg(F.sum("h_raw"), F.sum("a_raw")).first()
        new = raw.select(
            "node",
            (F.col("h_raw") * F.lit(1.0 / sh if sh else 0.0)).alias("hub"),
            (F.col("a_raw") * F.lit(1.0 / sa if sa else 0.0)).alias("authority"),
            "ph",
            "pa",
        )
        change = new.agg(
            F.max(F.greatest(F.abs(F.col("hub") - F.col("ph")), F.abs(F.col("authority") - F.col("pa"))))
        ).first()[0]
        scores = new.select("node", "hub", "authority")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {change} after {max_iter} steps")
    by_src.unpersist()
    by_dst.unpersist()
    return names.join(scores.withColumnRenamed("node", "id"), "id").select("node", "hub", "authority")


def star_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src, dst``, in either direction).

    The component of a node is the smallest node it is connected to.  Each
    round links all neighbours of a node to the smallest of them, first the
    larger ones and then the smaller ones, until every component is a star
    around its smallest node.  Rounds grow with the logarithm of the number
    of nodes, not with the length of the longest path.
    """
    tables = Materializer(edges.sparkSession, "components", keep=2)
    links = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    links = tables(links.distinct())
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").filter(F.col("other") > F.col("node")).select("other", "least")
        larger = larger.toDF("high", "low").distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high").select(
            F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("x")
        )
        links = tables(smaller.select("x.high", F.col("x.least").alias("low")).filter("high != low").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component, component_size``: weakly connected components.

    The component of a node is the smallest node label in it; a node without
    edges is a component of its own.
    """
    labels = (
        nodes.distinct()
        .join(star_components(edges), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def bfs_depth(nodes: DataFrame, edges: DataFrame, seed: str) -> DataFrame:
    """``node, depth``: fewest directed hops from ``seed`` to every reachable node."""
    inputs = Materializer(nodes.sparkSession, "bfs-inputs")
    _materialize = Materializer(nodes.sparkSession, "bfs-steps", keep=3)
    nodes = inputs(nodes.distinct())
    edges = inputs(edges.distinct())
    start = nodes.filter(F.col("node") == F.lit(seed)).select("node", F.lit(0).alias("depth"))
    visited = _materialize(start)
    frontier = visited
    depth = 0
    while True:
        depth += 1
        nxt = (
            frontier.select(F.col("node").alias("src"))
            .join(edges, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .select("node", F.lit(depth).alias("depth"))
        )
        nxt = _materialize(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = _materialize(visited.unionByName(nxt))
        frontier = nxt
    return visited.select("node", F.col("depth").cast("int").alias("depth"))


def _least_reaching(labels: DataFrame, edges: DataFrame, tables: Materializer) -> DataFrame:
    """``node, label``: the smallest label among a node's own and those of all nodes it can be reached from."""
    changed = labels = tables(labels)
    while not changed.isEmpty():
        sent = changed.select(F.col("node").alias("src"), "label").join(edges, "src")
        better = sent.groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("sent"))
        merged = tables(labels.join(better, "node", "left").withColumn("fresh", F.coalesce(F.col("sent") < F.col("label"), F.lit(False))))
        labels = merged.select("node", F.least("label", "sent").alias("label"))
        changed = merged.filter("fresh").select("node", F.col("sent").alias("label"))
    return labels


def strongly_connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component, component_size``: nodes that can all reach each other, named after the smallest.

    Nodes without an edge in or without one out are on their own and are
    trimmed first.  Every other node learns the smallest node that reaches it, and
    the nodes that lead back to that one form its component.  What is left goes
    round again.
    """
    tables = Materializer(nodes.sparkSession, "strong-components")
    left = tables(nodes.distinct())
    edges = tables(edges.filter(F.col("src") != F.col("dst")).distinct())
    found = []
    while not left.isEmpty():
        both = edges.select(F.col("src").alias("node")).intersect(edges.select(F.col("dst").alias("node")))
        inner = tables(left.join(both, "node", "left_semi"))
        found.append(left.join(inner, "node", "left_anti").select("node", F.col("node").alias("component")))
        if inner.count() == left.count():
            roots = _least_reaching(left.select("node", F.col("node").alias("label")), edges, tables)
            root = lambda end: roots.select(F.col("node").alias(end), F.col("label").alias(f"{end}_root"))
            inside = edges.join(root("src"), "src").join(root("dst"), "dst").filter("src_root = dst_root")
            back = tables(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            # Against the edges, a root's mark, which is less than none, reaches just the nodes that lead to it.
            marks = roots.select("node", F.when(F.col("node") == F.col("label"), 0).otherwise(1).alias("label"))
            closed = _least_reaching(marks, back, tables).filter("label = 0").select("node")
            component = tables(roots.join(closed, "node", "left_semi").select("node", F.col("label").alias("component")))
            found.append(component)
            inner = tables(left.join(component, "node", "left_anti"))
        left = inner
        ends = lambda end: left.select(F.col("node").alias(end))
        edges = tables(edges.join(ends("src"), "src", "left_semi").join(ends("dst"), "dst", "left_semi"))
    labels = tables(reduce(DataFrame.unionByName, found, nodes.limit(0).select("node", F.col("node").alias("component"))))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
