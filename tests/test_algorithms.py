"""Jobs without a reference statement, checked against brute-force versions."""

import itertools
import os

import numpy as np
import regex
import unicodedata
from pyspark.sql import functions as F

from millrace.operators import graph, records, similarity
from millrace.plans import crawl, text
from millrace.sources.tables import sort_records, text_files


def _words(body):
    if not body:
        return []
    return regex.findall(r"[\p{L}\p{M}]+", unicodedata.normalize("NFC", body).lower())


def test_near_duplicate_files_brute_force(spark, sf001):
    got = {tuple(r) for r in text.near_duplicate_files(spark, sf001).collect()}
    shingles = {}
    for fid, body in text_files(spark, sf001).select("file_id", "body").collect():
        w = _words(body)
        if len(w) >= 5:
            shingles[fid] = {" ".join(w[i : i + 5]) for i in range(len(w) - 4)}
    for a, b in itertools.combinations(sorted(shingles), 2):
        j = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        if j >= 0.9:
            assert (a, b) in got
        if j < 0.7:
            assert (a, b) not in got


def test_near_duplicates_expand_identical_copies(spark):
    # Three identical documents, one near copy and one unrelated document, made up for the test.
    base = [f"w{i}" for i in range(40)]
    near = base[:39] + ["other"]
    docs = spark.createDataFrame(
        [(1, base), (2, base), (3, base), (4, near), (5, [f"z{i}" for i in range(40)]), (6, ["a", "b"])],
        "id bigint, words array<string>",
    )
    got = sorted(tuple(r) for r in similarity.near_duplicate_pairs(docs).collect())
    assert got == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]


def _graph_arrays(spark, base):
    from millrace.sources.tables import web_pages

    nodes, edges = graph.crawl_graph(web_pages(spark, base))
    names = sorted(r[0] for r in nodes.collect())
    idx = {n: i for i, n in enumerate(names)}
    a = np.zeros((len(names), len(names)))
    for s, d in edges.collect():
        a[idx[s], idx[d]] = 1.0
    return names, idx, a


def test_page_rank_matches_power_iteration(spark, sf001):
    names, idx, a = _graph_arrays(spark, sf001)
    n = len(names)
    out = a.sum(1)
    r = np.ones(n) / n
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (a.T @ np.where(out > 0, r / np.maximum(out, 1), 0) + r[out == 0].sum() / n)
    got = {k: v for k, v in crawl.page_rank(spark, sf001).collect()}
    assert abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[k] - r[idx[k]]) / r[idx[k]] for k in names) < 1e-4


def test_components_and_depth(spark, sf001):
    names, idx, a = _graph_arrays(spark, sf001)
    und = (a + a.T) > 0
    comp = {}
    for s in names:
        if s in comp:
            continue
        seen, stack = {s}, [s]
        while stack:
            u = stack.pop()
            for v in names:
                if und[idx[u], idx[v]] and v not in seen:
                    seen.add(v)
                    stack.append(v)
        for v in seen:
            comp[v] = (min(seen), len(seen))
    got = {r[0]: (r[1], r[2]) for r in crawl.link_connected_components(spark, sf001).collect()}
    assert got == comp
    seed = "www.hub-news.example/"
    depth = {seed: 0} if seed in idx else {}
    frontier = list(depth)
    while frontier:
        nxt = []
        for u in frontier:
            for v in names:
                if a[idx[u], idx[v]] and v not in depth:
                    depth[v] = depth[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert {r[0]: r[1] for r in crawl.crawl_depth(spark, sf001).collect()} == depth


def test_total_order_with_many_ranges(spark, sf001):
    recs = sort_records(spark, sf001)
    got = records.total_order_sort(recs, num_partitions=13).orderBy("position").collect()
    rows = [(r["rec_id"], r["rec_key"], r["payload"]) for r in recs.collect()]
    want = sorted(rows, key=lambda t: (t[1] is not None, t[1].encode("utf-8") if t[1] is not None else b"", t[0]))
    assert [(r["rec_id"], r["rec_key"], r["payload"]) for r in got] == want
    assert [r["position"] for r in got] == list(range(1, len(want) + 1))


def test_key_range_boundaries_balance(spark, sf001):
    recs = sort_records(spark, sf001)
    bounds = [r["rec_key"] for r in records.key_range_boundaries(recs, 20).orderBy("boundary").collect()]
    assert len(bounds) == 19 and bounds == sorted(bounds, key=lambda k: k.encode("utf-8"))
    keys = [r[0] for r in recs.select("rec_key").collect()]
    n = len(keys)
    prev = None
    for b in bounds + [None]:
        in_range = [
            k for k in keys
            if (prev is None or (k is not None and k.encode() > prev.encode()))
            and (b is None or k is None or k.encode() <= b.encode())
        ]
        share = sum(1 for k in keys if k == b)
        assert len(in_range) <= 1.1 * n / 20 + share + (keys.count(None) if prev is None else 0)
        prev = b


def test_sample_is_deterministic_and_sized(spark, sf001):
    recs = sort_records(spark, sf001)
    a = {r[0] for r in records.record_sample(recs, 0.05, 7).collect()}
    b = {r[0] for r in records.record_sample(recs.repartition(5), 0.05, 7).collect()}
    n = recs.count()
    assert a == b
    assert abs(len(a) - 0.05 * n) <= 4 * (n * 0.05 * 0.95) ** 0.5 + 1


def test_approximate_counts_within_bounds(spark, sf001):
    from millrace.plans import logs, records as rec_plans

    exact = {r[0]: r[1] for r in logs.url_access_frequency(spark, sf001).collect()}
    total = sum(exact.values())
    heavy = {r[0]: r[1] for r in logs.heavy_hitter_paths_approx(spark, sf001).collect()}
    assert all(exact[u] >= 0.009 * total and abs(heavy[u] - exact[u]) <= 0.001 * total for u in heavy)
    assert all(u in heavy for u, c in exact.items() if c >= 0.01 * total)
    est = rec_plans.distinct_keys_approx(spark, sf001).first()[0]
    true = sort_records(spark, sf001).filter(F.col("rec_key").isNotNull()).select("rec_key").distinct().count()
    assert abs(est - true) <= 0.02 * true


def test_sorted_files_written_and_validated(spark, sf001):
    import tempfile

    recs = sort_records(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="sorted-"), "sorted")
    records.write_total_order(recs, out, num_partitions=6)
    check = records.validate_sorted_files(spark, out, recs).first()
    assert check["records"] == recs.count() and check["files"] >= 2
    assert check["in_order"] and check["positions_ok"] and check["content_ok"]
    parts = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    keys = []
    for f in parts:
        keys += [(r["rec_key"], r["rec_id"]) for r in spark.read.parquet(os.path.join(out, f)).collect()]
    order = lambda t: (t[0] is not None, (t[0] or "").encode("utf-8"), t[1])
    assert keys == sorted(keys, key=order)


def test_edges_stay_in_place_while_scores_move(spark):
    edges = graph.kept_by(spark.range(1000).select(F.col("id").alias("src"), (F.col("id") % 7).alias("dst")), "src")
    scores = spark.range(1000).select(F.col("id").alias("src"), F.lit(1.0).alias("hub"))
    joined = edges.join(scores.hint("merge"), "src")
    assert joined.count() == 1000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    above_cache = plan.split("InMemoryRelation")[0]
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert "Exchange" not in above_cache
    edges.unpersist()
