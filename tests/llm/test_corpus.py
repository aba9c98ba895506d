"""Corpus operators against brute force, round trips and the tokenizer library."""

import itertools
import os
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import bpe, chat, common, language, lines, mixing, neighbours, perplexity, quality, simhash, urlfilter

SCHEMA = "doc_id bigint, text string, lang string, source string, _words string, quality string"
WORDS = "the river runs past old stone mills where people once ground their corn and wheat by night".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents, odd ones included; the last two columns only clash with inner names."""
    long_text = prose(5, 30_000)
    texts = [None, "", " \t\n ", "word", "a b c a b c a b c", prose(1, 80), prose(1, 80), prose(2, 200), long_text, "Ǆ ΣΑΣ x́ 日本語 ½²3_a's"]
    base = [(i, t, "en" if i % 3 else None, None if i == 2 else f"s{i % 2}", "x", "y") for i, t in enumerate(texts)]
    return base + [(7, prose(2, 200), "en", "s1", "x", "y"), (None, prose(3, 90), "en", "s0", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(5, 1, 0), (7, 1, None), (8, 0, 0), (None, 1, 0), (5, 1, 0)], "doc_id bigint, quality int, toxic int")


def expected_statistics(text):
    words = (text or "").encode().split()
    words = [w.decode() for w in words]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    worded = [x for x in (text or "").split("\n") if x.split()]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(worded) - len(set(worded)), len(covered)


def test_quality_statistics(docs, labels, rows):
    got = quality.quality_rules(docs, labels).select("text", "quality.*").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_statistics(r.text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_quality_tells_noise_from_prose(spark):
    # Made-up noise: every word carries symbols.
    data = [(i, prose(i, 60) if i % 4 else " ".join(f"{w}&&&" for w in prose(i, 60).split())) for i in range(400)]
    good = [(i, int(i % 4 > 0), 0) for i, _ in data]
    judged = quality.quality_rules(
        spark.createDataFrame(data, "doc_id bigint, text string"),
        spark.createDataFrame(good, "doc_id bigint, quality int, toxic int"),
    ).select("doc_id", "quality.score").collect()
    assert min(r.score for r in judged if r.doc_id % 4) > max(r.score for r in judged if r.doc_id % 4 == 0)


def test_encoding_equals_the_library(docs, sf0001, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, content = Tokenizer.from_file(path), bpe.vocabulary_text(path)
    texts = docs.select("text").union(spark.read.parquet(f"{sf0001}/documents.parquet").select("text"))
    coded = texts.withColumn("ids", bpe.encode(F.col("text"), content)).withColumn("back", bpe.decode(F.col("ids"), content))
    for r in coded.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.back == library.decode(ids, skip_special_tokens=False)


def test_large_batches_are_worked_on_in_parts(spark, monkeypatch):
    # Of an Arrow UDF, only its function is needed here.
    monkeypatch.setattr(F, "arrow_udf", lambda function, kind: lambda *columns: function)
    texts = pa.array([f"line {i} of this text\nanother line" if i % 7 else None for i in range(1000)])
    found = list(lines.line_sequence(None, 5)(iter([texts])))
    assert [len(x) for part in found for x in part] == [2 if i % 7 else 0 for i in range(1000)]
    rows = pa.StructArray.from_arrays([texts, pa.array([[0]] * 1000)], ["text", "deleted"])
    left = list(lines.without_lines(F.col("text"), F.col("deleted"))(iter([rows])))
    assert [x for part in left for x in part.to_pylist()] == ["another line" if i % 7 else None for i in range(1000)]
    assert max(map(len, found + left)) <= common.SLICE


def test_texts_are_encoded_once_where_they_are_decoded_too(spark, sf0001):
    plan = bpe.document_tokens(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan


def test_encoding_of_odd_characters_equals_the_library():
    from tokenizers import Tokenizer

    content = bpe.vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library, encoder = Tokenizer.from_str(content), bpe.WordEncoder(content)
    # Made up for the test: random strings, rich in control characters, white space and contractions.
    letters = [*map(chr, range(0x250)), *"aest''   \n\0.\x1c\x1f\x85\xa0" * 12, *"\u0301\u4e2d\u03a3\u3000"]
    draw = np.random.default_rng(5)
    special = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "S", "s", " ", "a", "é", "\u0301"]
    texts = [*special, *("".join(draw.choice(special, 4)) for _ in range(300)), "\0.", "\0\0a", "can't", *("".join(draw.choice(letters, draw.integers(0, 30))) for _ in range(2000))]
    assert encoder.encode(texts).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_are_walked_together():
    from tokenizers import Tokenizer

    content = bpe.vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library, encoder = Tokenizer.from_str(content), bpe.WordEncoder(content)
    # Made up for the test: random words of 30 letters, and some longer than the levels that are walked together.
    draw = np.random.default_rng(6)
    words = ["".join(w) for w in draw.choice([*"etaoinsé"], (5000, 30))]
    long = ["a" * 3000, "".join(words[:40]), "\u0e01\u0e32\u0e23" * 200, "a" * bpe.LEVELS, "a" * (bpe.LEVELS + 1)]
    calls = 0

    def count(frame, event, called):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        got = encoder.encode([" ".join(words)])
    finally:
        sys.setprofile(None)
    assert calls < len(words) * 30 / 2
    assert got.to_pylist() == [library.encode(" ".join(words), add_special_tokens=False).ids]
    assert encoder.encode(long).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in long]


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 52, (40, 30, 3)).astype(np.uint64)).sum(axis=2, dtype=np.uint64)
    keys = np.unique(seeds[:, None] ^ flips)
    label = simhash.trie_self_join(keys, 12, 4)
    near = np.bitwise_count(keys[:, None] ^ keys[None]) <= 4
    near &= (keys[:, None] >> np.uint64(52)) == (keys[None] >> np.uint64(52))
    want = np.arange(len(keys))
    while not (now := np.array([want[n].min() for n in near])).tolist() == want.tolist():
        want = now
    assert label.tolist() == want.tolist()


def test_near_duplicate_groups(docs):
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {(r.doc_id, r.fingerprint) for r in got}
    near = lambda a, b: (a & (1 << 64) - 1 ^ b & (1 << 64) - 1).bit_count() <= 4
    for r in got:
        reach, grown = {r.fingerprint}, True
        while grown:
            more = {b for _, b in prints if any(near(a, b) for a in reach)}
            grown, reach = not more <= reach, reach | more
        assert r.component_id == min((i for i, p in prints if p in reach and i is not None), default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 5 in ids and 6 not in ids and ids.count(7) == 1 and None in ids


def test_near_duplicates_with_reused_and_missing_ids(spark):
    a, b, c = prose(21, 90), prose(22, 90), prose(23, 90)
    data = [(1, a), (1, b), (2, a), (None, b), (None, c), (None, c), (3, None), (3, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(data, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted([("1", a), ("1", b), ("None", c), ("3", "")])


def test_repeated_runs_are_removed_once(spark):
    rng = np.random.default_rng(9)
    pool = [prose(100 + i, int(n)) for i, n in enumerate(rng.integers(1, 7, 25))]
    texts = {i: [pool[j] for j in rng.integers(0, 25, 12)] + [f"only here {i}", ""] for i in range(30)}
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    got = {r.doc_id: r for r in lines.dedup_lines(df).collect()}
    seen, want = {}, {i: set() for i in texts}
    for i, text in texts.items():
        worded = [x for x in text if x]
        for a, b in itertools.combinations(range(len(worded) + 1), 2):
            first = seen.setdefault(tuple(worded[a:b]), (i, a))
            if first != (i, a) and sum(len(x.split()) for x in worded[a:b]) >= lines.MIN_WORDS:
                want[i].update(range(a, b))
    for i, text in texts.items():
        left = [x for k, x in enumerate(x for x in text if x) if k not in want[i]]
        assert [x for x in got[i].text.split("\n") if x] == left
        assert got[i].lines_removed == len(want[i])


def test_line_dedup_of_odd_rows(docs, rows):
    got = lines.dedup_lines(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r.text for r in got}
    assert by_id[0] is None and by_id[1] == "" and by_id[5] and by_id[6] == ""
    assert [r.text for r in got if r.doc_id == 7] == [prose(2, 200)] * 2


@pytest.mark.parametrize("weights", [{"a": 1.0}, {"a": 5, "b": 3, "c": 2}, {f"s{i}": 1 + i**2 for i in range(30)}])
def test_schedule_stays_within_one_block(weights):
    slots = 50 * len(weights)
    shares = mixing.whole_shares(weights, slots)
    plan = mixing.period_schedule(shares)
    assert Counter(plan) == shares and len(plan) == slots
    for t in range(1, slots + 1):
        done = Counter(plan[:t])
        assert all(abs(done[s] - t * w / slots) < 1 for s, w in shares.items())


@pytest.mark.parametrize("weights", [{"a": 90, "b": 10}, {"a": 99, "b": 1}, {"a": 999, "b": 1}, {"a": 7, "b": 2, "c": 1}])
def test_schedule_hits_the_given_weights(weights):
    plan = np.array(mixing.period_schedule(mixing.whole_shares(weights, mixing.SLOTS)))
    for s, w in weights.items():
        target = np.arange(1, mixing.SLOTS + 1) * w / sum(weights.values())
        assert abs(np.cumsum(plan == s) - target).max() < 1


def test_tiny_sources_keep_a_slot():
    assert mixing.whole_shares({"a": 1e9, "b": 1, "c": 1}, 50) == {"a": 48, "b": 1, "c": 1}


def test_mixing_keeps_every_row(docs, rows):
    mixed = mixing.mix_sources(docs, block_chars=500)
    assert mixed.columns == docs.columns
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, mixed.collect())) == sorted(map(key, rows))


def test_mixture_has_every_repeated_document(spark, tmp_path):
    data = [(1, "a b", "x"), (1, "a b", "x"), (1, "a b", "y"), (None, "c", None)]
    spark.createDataFrame(data, "doc_id bigint, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = mixing.document_mixture(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.source) for r in got) == [("1", "x"), ("1", "x"), ("1", "y"), ("None", "")]
    assert sorted(r.place for r in got if r.source == "x") == [0, 3]


def test_neighbours_equal_brute_force_on_small_input(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.standard_normal(8).astype("float32").tolist()) for i in range(300)]
    vectors += [(400, vectors[0][1]), (401, vectors[0][1]), (402, None), (403, [0.0] * 8), (404, [float("nan")] * 8), (405, [None] * 8), (460, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(df, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    table = {i: np.array(v, float) for i, v in vectors[:302]}
    for q in [i for i in table if i % 20 == 0]:
        score = {i: float((v * table[q]).sum()) for i, v in table.items() if i != q}
        assert got[q] == sorted(score, key=lambda i: (-score[i], i))[:20]
    assert 460 not in got


def test_url_rules_and_trust(spark):
    link = lambda *hosts: "".join(f'<p><a class="x" href="http://{h}/">x</a>' for h in hosts)
    pages = [
        (1, "http://WWW.Example.com/en/a?x", None), (2, "https://a.example.com/en/", ""), (3, "http://b.com/x", link("friend.org")),
        (4, "http://c.net/es/1", ""), (5, "http://farm.org/1", link("c.net")), (6, "http://friend.org/1", link("friend.org")),
        (7, None, None), (8, "no url", ""), (9, "http://com", ""), (10, "http://notcom/", ""), (10, "http://notcom/", ""),
    ]
    got = {r.page_id: r for r in urlfilter.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    rules = {i: r.rule for i, r in got.items() if r.rule}
    assert rules == {1: "www.example.com/en/", 2: "example.com/en/", 3: "com/", 4: "net/es/"}
    assert (got[1].host, got[1].path, got[7].host, got[8].path) == ("www.example.com", "/en/a", "", "")
    assert {i for i, r in got.items() if r.verdict == "block"} == {2, 4, 5}
    assert got[5].distrust > 0.5 and got[6].distrust < 0 and got[10].distrust == 0


def test_link_farms_are_blocked(spark):
    # Made-up hosts: three farms of many pages link to one blocked page, and a trusted page links to a shop.
    link = lambda host: f'<a href="http://{host}/">x</a>'
    pages = [(0, "http://spam.net/fr/", ""), (1, "http://good.com/", link("shop.org")), (2, "http://shop.org/", ""), (3, "http://spam.net/other", "")]
    pages += [(10 + i, f"http://farm{i % 3}.org/{i}", link("spam.net")) for i in range(60)]
    got = urlfilter.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "allow"} == {1, 2}


def test_one_bad_link_blocks_no_host(spark):
    # Made-up hosts: a directory links to 200 clean hosts and one blocked page, and a blog links to the directory.
    link = lambda host: f'<a href="http://{host}/">x</a>'
    clean = [f"h{i}.org" for i in range(200)]
    pages = [(0, "http://spam.net/fr/", ""), (1, "http://directory.org/", "".join(map(link, [*clean, "spam.net"])))]
    pages += [(2, "http://blog.org/", link("directory.org")), (3, "http://farm.org/", link("spam.net") * 3 + link("h1.org"))]
    pages += [(10 + i, f"http://{h}/", "") for i, h in enumerate(clean[:100])]
    frame = lambda rows: spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in urlfilter.judge_urls(frame(pages)).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {0, 3}
    assert 0 < got[2].distrust < got[1].distrust < 0.05
    assert urlfilter.judge_urls(frame([])).count() == 0


def test_propagation_equals_the_series(spark):
    edges = spark.createDataFrame([("k", "a", "b", 0.5), ("k", "a", "c", 0.5), ("k", "b", "a", 1.0)], "kind string, src string, dst string, share double")
    seeds = spark.createDataFrame([("k", "a", 1.0)], "kind string, host string, score double")
    got = {r.host: r.score for r in urlfilter.propagate(edges, seeds, tolerance=1e-9).collect()}
    step = np.array([[0, 0.5, 0.5], [1, 0, 0], [0, 0, 0]])
    want = 0.5 * np.linalg.inv(np.eye(3) - 0.5 * step)[0]
    assert np.allclose([got["a"], got["b"], got["c"]], want)


def test_preference_format(spark):
    # Made-up conversations.
    say = lambda pair, side, turn, role, text: (pair, side, turn, role, text)
    data = [say(1, s, t, r, x) for s in ("chosen", "rejected") for t, r, x in [(0, "system", "S"), (1, "user", "hi")]]
    data += [say(1, "chosen", 2, "assistant", "good"), say(1, "rejected", 2, "assistant", "bad"), say(1, "rejected", 3, None, None)]
    data += [say(2, s, 0, "user", "same") for s in ("chosen", "rejected", "rejected", "other")]
    df = spark.createDataFrame(data, "pair_id bigint, side string, turn bigint, role string, text string")
    got = {r.pair_id: r for r in chat.format_preferences(df).collect()}
    assert got[1].prompt == "<|system|>\nS<|end|>\n<|user|>\nhi<|end|>\n"
    assert [tuple(x) for x in got[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [x.trained for x in got[1].rejected] == [False, True, False, False]
    assert not got[2].differs and got[2].chosen == [] and got[2].prompt == "<|user|>\nsame<|end|>\n"
    assert {r.pair_id: r for r in chat.format_preferences(df, turns_together=2).collect()} == got


def test_long_preference_pairs_are_one_row(spark):
    """Made-up conversations of a thousand turns that part after 600."""
    data = [(1, side, t, "user", f"{t}" if t < 600 else f"{side}{t}") for side in ("chosen", "rejected") for t in range(1000)]
    (row,) = chat.format_preferences(spark.createDataFrame(data, "pair_id bigint, side string, turn bigint, role string, text string")).collect()
    assert row.prompt == "".join(f"<|user|>\n{t}<|end|>\n" for t in range(600))
    assert "".join(x.text for x in row.rejected) == "".join(f"<|user|>\nrejected{t}<|end|>\n" for t in range(600, 1000))


def test_languages_of_held_out_texts(spark, sf001, docs):
    found = language.document_languages(spark, sf001).filter("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labeller = language.fit(spark.read.parquet(f"{sf001}/documents.parquet"))
    odd = docs.select("doc_id", language.language_spans(F.col("text"), labeller).alias("x")).collect()
    assert {r.doc_id for r in odd if r.x.lang == language.UNKNOWN} == {0, 1, 2}


def test_language_spans_of_mixed_text(spark, sf001):
    data = spark.read.parquet(f"{sf001}/documents.parquet")
    labeller = language.fit(data)
    part = {r.lang: r.text for r in data.filter("length(text) between 600 and 900").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    (lang, score, spans), = labeller.label([part["de"] + " " + part["fr"][:500]])
    assert lang == "de" and 0.5 < score < 1 and {s["lang"] for s in spans} >= {"de", "fr"}


def test_kneser_ney_sums_to_one_and_shards_agree(spark, docs, labels):
    trusted = spark.createDataFrame([(prose(i, 40),) for i in range(20)], "text string")
    model = perplexity.kneser_ney(perplexity.count_ngrams(trusted))
    entries = {(r.context, r.gram): r.value for r in model.collect()}
    letters = [g for c, g in entries if not c and len(g) == 1]
    for context in ("", "t", "th", "the", "sto"):
        def p(gram):
            if not gram:
                return 1 / (len(letters) + 1)
            if (False, gram) in entries:
                return np.exp(entries[False, gram])
            return np.exp(entries.get((True, gram[:-1]), 0.0)) * p(gram[1:])
        assert abs(sum(p(context + x) for x in [*letters, "☃"]) - 1) < 1e-6
    # Made-up texts of one length without ids.
    alike = docs.select("doc_id", "text", "lang").union(spark.createDataFrame([(None, "the river", "en"), (None, "xq zzk vv", "en")], "doc_id bigint, text string, lang string"))
    whole = perplexity.perplexity_filter(alike, labels)
    parts = perplexity.perplexity_filter(alike, labels, shard_entries=100)
    values = lambda df: sorted((str(r.doc_id), r.lang or "", round(r.perplexity or 0, 6)) for r in df.collect())
    assert values(whole) == values(parts)
    assert {r.doc_id for r in whole.collect() if r.perplexity is None} == {0, 1}


def test_perplexity_threshold_is_the_quantile_of_the_language(spark):
    # Made-up documents: every tenth has more and more strange letters.
    data = [(i, prose(i, 60) + " qxzj" * (i // 10 if i % 10 == 0 else 0), "de" if i % 2 else "en") for i in range(200)]
    good = [(i, int(i % 10 > 0), 0) for i, _, _ in data]
    judged = perplexity.perplexity_filter(
        spark.createDataFrame(data, "doc_id bigint, text string, lang string"),
        spark.createDataFrame(good, "doc_id bigint, quality int, toxic int"),
    ).collect()
    for lang in ("de", "en"):
        own = [r for r in judged if r.lang == lang]
        trusted = sorted(r.perplexity for r in own if r.doc_id % 10)
        limit = trusted[int(np.ceil(0.99 * len(trusted))) - 1]
        assert {r.threshold for r in own} == {limit}
        assert all(r.kept == (r.perplexity <= limit) for r in own)


def test_empty_tables(docs, labels):
    none, no_labels = docs.limit(0), labels.limit(0)
    assert quality.quality_rules(none, no_labels).count() == 0
    assert lines.dedup_lines(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert perplexity.perplexity_filter(none, no_labels).count() == 0
    assert language.fit(none).label(["text"])[0][0] == language.UNKNOWN


def test_encoded_corpus_is_in_the_mixed_order(spark, tmp_path):
    import corpus_pipeline

    # Files of falling size, which Spark would read in another order than they were written.
    sizes = [10, 400, 50, 900, 200, 1500]
    data = [(1000 * f + i, prose(i, 3), f) for f, n in enumerate(sizes) for i in range(n)]
    rows = spark.createDataFrame(data, "doc_id bigint, text string, f int")
    path = str(tmp_path / "mixed")
    rows.repartitionByRange(len(sizes), "f").sortWithinPartitions("doc_id").write.parquet(path)
    coded = corpus_pipeline.encode_texts(spark, spark.read.parquet(path), "")
    got = coded.select("doc_id", "position").collect()
    assert [r.doc_id for r in got] == [d[0] for d in data]
    assert len({r.position for r in got}) == len(data) and got == sorted(got, key=lambda r: r.position)


def test_pipeline_keeps_the_columns(spark, docs, sf0001):
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns, name
    result = corpus_pipeline.run(spark, sf0001)
    assert result.count() > 0 and "token_ids" in result.columns
