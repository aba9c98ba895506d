"""Edge cases of the row-level expressions, on small rows built here."""

import datetime

from pyspark.sql import functions as F

from millrace.functions.html import link_targets, page_text, title_text, visible_text
from millrace.functions.logs import parse_lines
from millrace.functions.text import split_lines, words
from millrace.functions.urls import url_key


def test_words_normalize_case_and_accents(spark):
    # Decomposed e + combining acute must equal the precomposed letter.
    df = spark.createDataFrame(
        [("Café café CAFÉ ΚΌΜΒΟΣ κόμβος x1y\u00a0z\u200bw\ufeffv",), (None,), ("",)], "t string"
    )
    got = [r[0] for r in df.select(words("t")).collect()]
    assert got[0] == ["café", "café", "café", "κόμβος", "κόμβος", "x", "y", "z", "w", "v"]
    assert got[1] == [] and got[2] == []


def test_split_lines_rules(spark):
    df = spark.createDataFrame(
        [("a\r\nb\n\nc\n",), ("a\nb",), ("\n",), ("",), (None,), ("x\r\r\n",)], "b string"
    )
    got = [r[0] for r in df.select(split_lines("b")).collect()]
    assert got == [["a", "b", "", "c"], ["a", "b"], [""], [], [], ["x\r"]]


LINES = [
    # Made-up log lines for the test.
    (1, '  10.0.0.1 - alice [01/Mar/2026:13:55:36 +0530] "get /a/b?x=1 HTTP/1.1" 200 123 "https://r.example/" "UA 1"\t'),
    (2, '10.0.0.2 - - [01/Mar/2026:00:10:00 -0100] "POST /c HTTP/2.0" 404 - "-" "-"'),
    (3, '10.0.0.3 - - [01/Mar/2026:00:10:00] "GET /d HTTP/1.1" 200 5 "-" "-"'),
    (4, '10.0.0.4 - - [01/Mar/2026:00:10:00 +0000] "-" 408 0 "-" "-"'),
    (5, '2001:db8::1 - - [31/Mar/2026:23:59:59 +0000] "HEAD /e HTTP/1.1" 304 - "https://www'),
    (6, None),
    (7, ""),
    (8, '10.0.0.5 - - [30/Feb/2026:00:00:00 +0000] "GET /f HTTP/1.1" 200 1 "-" "-"'),
    (9, '10.0.0.6 - - [01/Mar/2026:00:00:00 +0000] "GET /g HTTP/1.1" 200 1 "ref" "ag'),
]


def test_parse_lines(spark):
    df = spark.createDataFrame(
        [(i, "s", datetime.datetime(2026, 3, 2), line) for i, line in LINES],
        "log_id bigint, server string, received_at timestamp_ntz, line string",
    )
    rows = {r["log_id"]: r for r in parse_lines(df).collect()}
    assert [i for i in rows if rows[i]["valid"]] == [1, 2, 5, 9]
    r1 = rows[1]
    assert (r1["client"], r1["user_name"], r1["method"], r1["target"], r1["path"]) == (
        "10.0.0.1", "alice", "GET", "/a/b?x=1", "/a/b")
    assert r1["request_time"] == datetime.datetime(2026, 3, 1, 8, 25, 36)
    assert (r1["status"], r1["bytes"], r1["referer"], r1["agent"]) == (200, 123, "https://r.example/", "UA 1")
    r2 = rows[2]
    assert r2["request_time"] == datetime.datetime(2026, 3, 1, 1, 10, 0)
    assert (r2["user_name"], r2["bytes"], r2["referer"], r2["agent"]) == (None, None, None, None)
    assert rows[5]["referer"] is None and rows[5]["agent"] is None
    assert rows[9]["referer"] == "ref" and rows[9]["agent"] is None


def test_url_key(spark):
    df = spark.createDataFrame(
        [("https://WWW.A.example:8080/x?y#z",), ("http://a.example",), ("http://a.example?q=1",), ("ftp://a/",), ("HTTP://B.example/P",)],
        "u string",
    )
    got = [r[0] for r in df.select(url_key(F.col("u"))).collect()]
    assert got == ["www.a.example/x?y", "a.example/", "a.example/?q=1", None, "b.example/P"]


HTML = """<html><head><title>T &amp; <b>x</b></title><style>p{}</style>
<script>var t="</p>"; x='<a href="/from-script">';</script></head><body>
<!-- <a href="/commented">c</a> -->
<A HREF='/One#frag' class=x>one</A> <a
 class="n" href="https://Other.example:81/p?q#f">two</a> <a href="rel.html">r</a>
<a href="mailto:x@y">m</a><a href="//cdn.example/x">c</a><a href="#top">t</a>
<p>caf&eacute; &#233;t&#xE9;&nbsp;end</p></body></html>"""


def test_links_and_text(spark):
    df = spark.createDataFrame([(HTML,)], "h string")
    row = df.select(
        link_targets(F.col("h"), F.lit("src.example/page")).alias("links"),
        title_text(F.col("h")).alias("title"),
        visible_text(F.col("h")).alias("text"),
        words(page_text(F.col("h"))).alias("w"),
    ).first()
    assert row["links"] == ["src.example/One", "other.example/p?q"]
    assert row["title"] == "T & x"
    assert row["text"] == "T & x one two r m c t café été end"
    assert "from" not in row["w"] and "commented" not in row["w"]
    assert row["w"][-3:] == ["caf", "t", "end"]
