"""Rules that are easy to bend: made-up rows for each."""

from pyspark.sql import functions as F

from millrace.functions.html import title_text
from millrace.functions.logs import parse_lines
from millrace.operators import crawl, graph, text


def test_grep_tests_each_line_alone(spark):
    files = spark.createDataFrame([(1, "x\nfoo 1\ny")], "file_id bigint, body string")
    for pattern in (r"\Afoo", r"1\z"):
        assert [r.line_no for r in text.distributed_grep(files, pattern).collect()] == [2]


def test_control_characters_in_log_lines(spark):
    agent = "a\x01b\x02s\x02"
    line = f'10.0.0.1 - - [02/Mar/2026:10:01:00 +0000] "GET /x HTTP/1.1" 200 1 "-" "{agent}"'
    log = spark.createDataFrame([(1, "s", line)], "log_id bigint, server string, line string").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    row = parse_lines(log).first()
    assert row.valid and row.agent == agent


def test_relative_paths_have_directories(spark):
    rows = [("a/b/c.txt", 1), ("/a/d.txt", 2), ("e.txt", None)]
    files = spark.createDataFrame(rows, "path string, size_bytes bigint").withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.directory: (r.files, r.bytes) for r in text.directory_usage(files).collect()}
    assert got == {"/": (3, 3), "a": (1, 1), "a/b": (1, 1), "/a": (1, 2)}


def test_lookup_normalizes_terms(spark):
    files = spark.createDataFrame([(1, "/a", "The CAF\u00c9"), (2, "/b", "the")], "file_id bigint, path string, body string")
    assert [r.file_id for r in text.index_lookup(files, ["The", "Cafe\u0301"]).collect()] == [1]


def test_titles_and_anchor_words(spark):
    html = "<!-- <title>no</title> --><script>'<title>no</title>'</script><title>Ea<b>r</b>th</title>"
    assert spark.range(1).select(title_text(F.lit(html))).first()[0] == "Earth"
    page = [(1, "http://a.example/", 200, '<a href="http://b.example/">Ea<b>r</b>th</a>')]
    pages = spark.createDataFrame(page, "page_id bigint, url string, http_status int, html string").withColumn("fetched_at", F.lit("2026-03-02").cast("timestamp_ntz"))
    assert [r.word for r in crawl.anchor_text_index(pages).collect()] == ["earth"]


def test_components_of_a_long_chain(spark):
    edges = spark.range(3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    parts = graph.star_components(edges)
    assert parts.count() == 3001 and parts.filter("component != 0").count() == 0
