"""Language of short texts in different scripts."""

from pyspark.sql import functions as F

from millrace.operators.language import identify_language


def test_kana_decides_for_japanese(spark):
    rows = [(1, "東京都知事選挙の結果発表"), (2, "北京大学图书馆"), (3, "the cat is in the house"), (4, ""), (5, None)]
    texts = spark.createDataFrame(rows, "id int, text string")
    words = texts.withColumn("words", F.split(F.coalesce("text", F.lit("")), " "))
    found = {r.id: r.language for r in identify_language(words, "id", "words", "text").collect()}
    assert found == {1: "ja", 2: "zh", 3: "en", 4: "und", 5: "und"}
