"""Texts are normalized and decoded although Python gets only the parts that may change."""

import html
import unicodedata

from pyspark.sql import functions as F

from millrace.functions.html import decode_entities
from millrace.functions.text import nfc
from millrace.operators.similarity import shingle_hashes
from millrace.operators.topics import cluster_topics


def test_every_character_gets_its_composed_form(spark):
    letters = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    taken_apart = [unicodedata.normalize("NFD", c) for c in letters if unicodedata.normalize("NFD", c) != c]
    texts = ["".join(f"e{c}a " for c in letters[i : i + 500]) for i in range(0, len(letters), 500)]
    texts += ["x".join(taken_apart[i : i + 500]) for i in range(0, len(taken_apart), 500)]
    texts += ["", "plain", "́", "é", "ạ̇́ b", "각", None]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", nfc("t").alias("t")).collect()
    assert {r.i: r.t for r in got} == {i: t if t is None else unicodedata.normalize("NFC", t) for i, t in enumerate(texts)}


def test_references_are_decoded_as_in_html5(spark):
    texts = ["&amp;&lt;b&gt;", "a &notit; &not b &AMP", "&#65;&#x42;&#0;&#128; &#", "& && &;", "&amp;lt;", "caf&eacute;s&eacute", "none", "", None]
    texts += ["&" + "x" * 40 + ";", "\U0001f600&copy;\U0001f600"]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", decode_entities(F.col("t")).alias("t")).collect()
    assert {r.i: r.t for r in got} == {i: t if t is None else html.unescape(t) for i, t in enumerate(texts)}


def test_topics_take_the_words_of_a_text_once(spark):
    taken = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def cut(text):
        taken.add(1)
        return text.split()

    texts = [(i, ("apple pear plum", "iron zinc lead")[i % 2] + f" w{i % 3}") for i in range(40)]
    docs = spark.createDataFrame(texts, "id int, text string").select("id", cut("text").alias("words"))
    topic = {r.id: r.topic for r in cluster_topics(docs, "id", "words", k=2).collect()}
    assert len(topic) == 40
    assert taken.value == 40


def test_shingles_take_the_words_of_a_text_once(spark):
    taken = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def cut(text):
        taken.add(1)
        return None if text is None else text.split()

    texts = [(1, "a b c d"), (2, "a b c a b c"), (3, "a b"), (4, ""), (5, None)]
    docs = spark.createDataFrame(texts, "id int, text string").select("id", cut("text").alias("words"))
    found = shingle_hashes(docs, width=3).groupBy("id").count().collect()
    assert {r.id: r["count"] for r in found} == {1: 2, 2: 3}
    assert taken.value == 5
