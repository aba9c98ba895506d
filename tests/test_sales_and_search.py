"""Jobs without reference SQL against brute force in plain Python."""

import itertools
import math
import os
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

from millrace.operators import bundles, graph, records, sales, search
from millrace.operators.crawl import page_words
from millrace.plans import crawl, sales as sales_plans, text
from millrace.sources.tables import read_table
from millrace.streaming import events
from millrace.streaming.runner import StreamDirs


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("bundle_bytes", [1 << 20, 5001, 1])
def test_bundles_give_every_file_back(spark, base, bundle_bytes):
    root = os.path.join(tempfile.mkdtemp(prefix="bundles-"), "out")
    index = text.small_file_compaction(spark, base, bundle_bytes, root).collect()
    files = {r.file_id: r.body for r in read_table(spark, base, "text_files").collect() if r.body is not None}
    assert {r.file_id: r.body for r in bundles.read_bundled(spark, root).collect()} == files
    held = defaultdict(list)
    for r in index:
        assert r.length == len(files[r.file_id].encode())
        held[r.bundle].append((r.offset, r.length))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end or length == 0
            end = offset + length if length else end
        assert end <= bundle_bytes or sum(n > 0 for _, n in parts) == 1
    assert len(index) == len(files)
    assert len(held) <= 2 * sum(r.length for r in index) / bundle_bytes + 1


def test_rules_equal_counted_baskets(spark, base):
    names = {r.p_partkey: r.p_name for r in read_table(spark, base, "part").collect() if r.p_name is not None}
    baskets = defaultdict(set)
    for r in read_table(spark, base, "lineitem").select("l_orderkey", "l_partkey").collect():
        if r.l_partkey in names:
            baskets[r.l_orderkey].add(names[r.l_partkey])
    counts = Counter(c for b in baskets.values() for n in (1, 2, 3, 4) for c in itertools.combinations(sorted(b), n))
    want = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= 0.002 * len(baskets):
            for x in items:
                rest = tuple(i for i in items if i != x)
                confidence = n / counts[rest]
                want[rest, x] = (n, round(confidence, 9), round(confidence * len(baskets) / counts[x,], 9))
    got = sales_plans.product_association_rules(spark, base, 0.002).collect()
    found = {(tuple(r.antecedent), r.consequent): (r.baskets, round(r.confidence, 9), round(r.lift, 9)) for r in got}
    assert len(found) == len(got) and {k: v for k, v in found.items() if len(k[0]) < 4} == want


def test_frequent_sets_of_any_size(spark):
    # Made-up baskets: five products often bought together, among rare ones that each basket has for itself.
    baskets = [(i, [*"edcba"[i % 4 :], f"rare{i}"]) for i in range(40)] + [(None, ["a", "f"])] + [(40 + i, ["f"]) for i in range(9)]
    counts = Counter(c for _, b in baskets for n in range(1, 7) for c in itertools.combinations(sorted(b), n))
    got = sales.frequent_sets(spark.createDataFrame(baskets, "basket bigint, items array<string>"), 10).collect()
    assert sorted((tuple(r["items"]), r["baskets"]) for r in got) == sorted(x for x in counts.items() if x[1] >= 10)


def test_assigned_and_set_aside_lines_add_up(spark, base):
    total = sales_plans.regional_sales_report(spark, base).filter("region is null").first()
    aside = sales_plans.sales_line_quarantine(spark, base).count()
    assert total.lines + aside == read_table(spark, base, "lineitem").count()


def test_search_ranks_by_relevance(spark, base):
    queries = ["Data node cluster", "sort key value sort", None, "...", "Café größe"]
    pages = {r.url_key: r.words for r in page_words(read_table(spark, base, "web_pages")).collect()}
    mean = sum(map(len, pages.values())) / len(pages)
    want = []
    for q in queries:
        terms = {w for w in (q or "").lower().split() if w.isalpha()}
        df = {t: sum(t in w for w in pages.values()) for t in terms}
        scores = {}
        for url, words in pages.items():
            parts = [(words.count(t), df[t]) for t in terms if t in words]
            if parts:
                weight = lambda tf: 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean))
                scores[url] = sum(math.log(1 + (len(pages) - d + 0.5) / (d + 0.5)) * weight(tf) for tf, d in parts)
        top = sorted(scores, key=lambda u: (-round(scores[u], 6), u.encode()))[:10]
        want += [(q, i, u) for i, u in enumerate(top, 1)]
    got = crawl.ranked_page_search(spark, base, tuple(queries)).collect()
    assert sorted((r["query"], r["rank"], r["url_key"]) for r in got) == sorted(want)


@pytest.mark.parametrize("links_per_group", [1000, 3])
def test_related_pages_share_sources(spark, sf001, monkeypatch, links_per_group):
    monkeypatch.setattr(search, "LINKS_PER_GROUP", links_per_group)
    _, edges = graph.crawl_graph(read_table(spark, sf001, "web_pages"))
    sources = defaultdict(set)
    for r in edges.collect():
        sources[r.dst].add(r.src)
    want = []
    for a in sources:
        near = [(b, len(sources[a] & sources[b]), len(sources[a] | sources[b])) for b in sources if b != a]
        near = sorted((x for x in near if x[1]), key=lambda x: (-x[1] / x[2], x[0]))[:10]
        want += [(a, i, b, n, n / all_) for i, (b, n, all_) in enumerate(near, 1)]
    assert sorted(map(tuple, crawl.related_pages(spark, sf001).collect())) == sorted(want)


@pytest.mark.parametrize("block_lines", [1 << 20, 7])
def test_sorted_runs_are_judged(spark, base, block_lines):
    runs, lines = read_table(spark, base, "sort_runs"), read_table(spark, base, "sorted_lines")
    given = {r.run_id: (r.input_records, r.input_checksum) for r in runs.collect()}
    read = defaultdict(list)
    for r in lines.collect():
        read[r.run_id].append(r)
    want = []
    for run in given.keys() | read.keys():
        own = sorted(read[run], key=lambda r: (r.file_name, r.line_no, r.line_id))
        place = lambda r: (r.rec_key is not None, r.rec_key or "", r.rec_id)
        falls = [a.file_name == b.file_name for a, b in zip(own, own[1:]) if place(b) < place(a)]
        crc = sum(zlib.crc32(((r.rec_key or "") + r.payload).encode()) for r in own) % 2**63
        counts = (len({r.file_name for r in own}), len(own), sum(falls), len(falls) - sum(falls), crc)
        want.append((run, *counts, not falls and (len(own), crc) == given.get(run)))
    got = records.sorted_runs_validation(runs, lines, block_lines).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_purchases_match_alike_in_small_batches(spark, base):
    dest = tempfile.mkdtemp(prefix="events-test-")
    rows = read_table(spark, base, "events").orderBy("ts").collect()
    folder, dirs = os.path.join(dest, "events.parquet"), StreamDirs(os.path.join(dest, "work"))
    for part in range(4):
        own = rows[part * len(rows) // 4 : (part + 1) * len(rows) // 4]
        spark.createDataFrame(own, read_table(spark, base, "events").schema).coalesce(1).write.mode("append").parquet(folder)
        if part != 1:
            got = events.match_purchases(spark, dest, dirs, 1)
    whole = events.click_to_purchase_stream(spark, base)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, whole.collect()))


def test_unsold_tables_give_no_rows(spark, base):
    lines, part = (read_table(spark, base, t) for t in ("lineitem", "part"))
    assert sales.association_rules(lines.limit(0), part).count() == 0
