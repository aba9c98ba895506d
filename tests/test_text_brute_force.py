"""Text and record jobs checked against plain-Python versions on the sf0.01 tables."""

import collections
import unicodedata
import zlib

import regex

from millrace.plans import logs, records, text
from millrace.sources.tables import sort_records, text_files


def _words(s):
    if not s:
        return []
    return regex.findall(r"[\p{L}\p{M}]+", unicodedata.normalize("NFC", s).lower())


def _lines(body):
    if not body:
        return []
    parts = body.split("\n")
    if body.endswith("\n"):
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def _bodies(spark, base):
    return text_files(spark, base).select("file_id", "path", "body").collect()


def test_bigrams_and_cooccurrence(spark, sf001):
    bigrams, pairs = collections.Counter(), collections.Counter()
    for _, _, body in _bodies(spark, sf001):
        for line in _lines(body):
            w = _words(line)
            bigrams.update(zip(w, w[1:]))
            ws = sorted(set(w))
            pairs.update((a, b) for i, a in enumerate(ws) for b in ws[i + 1 :])
    assert {(r[0], r[1]): r[2] for r in text.bigram_count(spark, sf001).collect()} == dict(bigrams)
    assert {(r[0], r[1]): r[2] for r in text.word_cooccurrence(spark, sf001).collect()} == dict(pairs)


def test_repeated_lines_and_normalize(spark, sf001):
    files, occ = collections.defaultdict(set), collections.Counter()
    cleaned = {}
    for fid, path, body in _bodies(spark, sf001):
        for i, line in enumerate(_lines(body)):
            if i == 0 and line.startswith("\ufeff"):
                line = line[1:]
            if line.strip() == "":
                continue
            files[line].add(fid)
            occ[line] += 1
        if body is not None:
            b = body[1:] if body.startswith("\ufeff") else body
            b = unicodedata.normalize("NFC", b.replace("\r\n", "\n")).replace("\u00a0", " ").replace("\u200b", "")
            cleaned[fid] = (path, b, len(_lines(b)), len(b.encode("utf-8")))
    want = {l: (len(f), occ[l]) for l, f in files.items() if len(f) >= 2}
    assert {r[0]: (r[1], r[2]) for r in text.repeated_lines(spark, sf001).collect()} == want
    got = {r[0]: tuple(r[1:]) for r in text.text_normalize(spark, sf001).collect()}
    assert got == cleaned


def test_grep_anchored_pattern(spark, sf001):
    want = set()
    for fid, _, body in _bodies(spark, sf001):
        for i, line in enumerate(_lines(body), 1):
            if regex.search(r"^[0-9]", line):
                want.add((fid, i, line))
    got = {tuple(r) for r in text.distributed_grep(spark, sf001, "^[0-9]").collect()}
    assert got == want and want


def test_tf_idf_and_lookup(spark, sf001):
    rows = _bodies(spark, sf001)
    n = sum(1 for r in rows if r[2] is not None)
    df, tfs = collections.Counter(), {}
    for fid, _, body in rows:
        c = collections.Counter(_words(body))
        tfs[fid] = c
        df.update(c.keys())
    import math

    got = collections.defaultdict(list)
    for fid, rank, word, tf, score in text.file_tf_idf(spark, sf001).collect():
        got[fid].append((rank, word, tf, round(score, 9)))
    for fid, c in tfs.items():
        scored = sorted(((w, t, t * math.log(n / df[w])) for w, t in c.items()), key=lambda x: (-x[2], x[0]))[:10]
        assert sorted(got.get(fid, [])) == [(i + 1, w, t, round(s, 9)) for i, (w, t, s) in enumerate(scored)]
    top2 = [w for w, _ in sorted(df.items(), key=lambda x: (-x[1], x[0]))[:2]]
    want = {fid: sum(c[w] for w in top2) for fid, c in tfs.items() if all(c[w] for w in top2)}
    assert {r[0]: r[2] for r in text.index_lookup(spark, sf001).collect()} == want


def test_sort_input_summary(spark, sf001):
    recs = sort_records(spark, sf001).collect()
    keys = collections.Counter(r["rec_key"] for r in recs if r["rec_key"] is not None)
    want = (
        len(recs),
        sum(1 for r in recs if r["rec_key"] is None),
        sum(1 for r in recs if r["rec_key"] == ""),
        len(keys),
        sum(c for c in keys.values() if c > 1),
        sum(zlib.crc32(((r["rec_key"] or "") + r["payload"]).encode("utf-8")) for r in recs) % 2**63,
    )
    assert tuple(records.sort_input_summary(spark, sf001).first()) == want


def test_normalized_paths(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in logs.normalized_path_frequency(spark, sf001).collect()}
    raw = {r[0]: r[1] for r in logs.url_access_frequency(spark, sf001).collect()}
    from millrace.functions.pyudf import percent_decode_one

    want = collections.defaultdict(lambda: [0, 0])
    for path, n in raw.items():
        p = regex.sub("/{2,}", "/", percent_decode_one(path).lower())
        if p != "/" and p.endswith("/"):
            p = p[:-1]
        want[p][0] += n
        want[p][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}
    assert percent_decode_one("/a%C3%A9%ff%2Fb") == "/aé%ff/b"
