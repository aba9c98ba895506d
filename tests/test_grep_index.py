"""The index of character triples never loses a line."""

import os
import tempfile

import pytest

from millrace.operators import grep_index
from millrace.plans import text

from compare import spark_rows

NEEDED = {
    "[0-9]{4}": {"000"},
    r"^v\d\.19$": {"v0.", "0.0", ".00"},
    "ab+cd": {"bcd"},
    "abc?def": {"def"},
    "ab{2,}c": {"abb", "bbc"},
    "x{9}yz": {"xxx", "xxy", "xyz"},
    "ab.cde[xy]fgh": {"cde", "fgh"},
    "the|and": set(),
    "(?i)the": set(),
    "[a-z&&[^b]]the": set(),
    r"\Qthe\E": set(),
    "thex+?": set(),
    "": set(),
}


def test_needed_triples():
    assert {p: grep_index.needed_triples(p) for p in NEEDED} == NEEDED


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_same_lines_as_a_full_search(spark, dataset):
    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    index = os.path.join(tempfile.mkdtemp(prefix="grep-index-"), "index")
    first = spark_rows(text.indexed_grep(spark, base))
    assert first == spark_rows(text.distributed_grep(spark, base)) and first
    grep_index.write_grep_index(text.text_files(spark, base), index)
    for pattern in ["é", "[0-9]{3}-[0-9]{2} ", "^[A-Z]+ the", "the +[a-z]*er", "no such line", "of|to", r"\.$", "á"]:
        assert spark_rows(text.indexed_grep(spark, base, pattern, index)) == spark_rows(text.distributed_grep(spark, base, pattern)), pattern
    saved = {r.pattern: r for r in text.grep_index_savings(spark, base, ("no such line", "of|to"), index).collect()}
    assert saved["no such line"].files_read == 0 and saved["of|to"].share == 1


def test_characters_beyond_the_basic_plane(spark):
    files = spark.createDataFrame([(1, "a𝒳b7\ncd"), (2, None), (3, ""), (4, "ab")], "file_id bigint, body string")
    got = files.select("file_id", grep_index.file_triples(files.body).alias("t")).collect()
    assert {r.file_id: r.t for r in got} == {1: ["a𝒳b", "𝒳b0"], 2: None, 3: [], 4: []}
