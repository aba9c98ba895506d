"""Language identification from function words and scripts.

A text is scored against short lists of very frequent function words of
each language (a broadcast table of a few hundred rows); the language with
the most hits wins when its hits are a large enough share of the text's
words.  Texts dominated by a non-Latin script are labelled by script
instead (Cyrillic, Greek, Arabic, Hebrew, Devanagari, Han, Kana, Hangul, Thai).
Word occurrences are counted per (text, word) first, so the join with the
word table sees each distinct word of a text once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequent function words of each language (ISO 639-1 code: words).
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for on are with as be at by this have from or an they which not but",
    "fr": "le la les de des et est un une du en que qui dans pour pas sur au ce il elle sont avec plus par",
    "de": "der die das und ist nicht ein eine zu den von mit sich des auf für im dem auch es sie werden wird",
    "es": "el la los las de y en que es un una por con para del se no al lo como más pero sus su",
    "it": "il di che e la per un una non sono del della gli le con si da nel alla anche",
    "pt": "o a os as de e do da em um uma que não para com por no na se dos mais",
    "nl": "de het een en van is dat niet op te zijn voor met die er aan ook als",
}

# Scripts that identify a language family on their own (Java regex script names).
SCRIPTS = {
    "ru": r"\p{IsCyrillic}",
    "el": r"\p{IsGreek}",
    "ar": r"\p{IsArabic}",
    "he": r"\p{IsHebrew}",
    "hi": r"\p{IsDevanagari}",
    "ja": r"[\p{IsHiragana}\p{IsKatakana}]",
    "zh": r"\p{IsHan}",
    "ko": r"\p{IsHangul}",
    "th": r"\p{IsThai}",
}


def function_word_table(spark) -> DataFrame:
    rows = [(lang, w) for lang, ws in FUNCTION_WORDS.items() for w in ws.split()]
    return spark.createDataFrame(rows, "language string, word string")


def identify_language(texts: DataFrame, id_col: str, words_col: str, text_col: str, min_share: float = 0.05) -> DataFrame:
    """``<id_col>, language, confidence, n_words`` for each text.

    ``language`` is ``und`` when no rule applies.  ``confidence`` is the share
    of the text's words (or letters, for script rules) behind the decision.
    """
    spark = texts.sparkSession
    base = texts.select(id_col, words_col, text_col)
    letters = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\p{L}"))
    script_counts = [
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(p)).alias(f"s_{code}")
        for code, p in SCRIPTS.items()
    ]
    scripts = base.select(id_col, F.size(words_col).alias("n_words"), letters.alias("letters"), *script_counts)
    # Only Japanese mixes kana with Han letters, so any kana claims both.
    scripts = scripts.withColumn("s_ja", F.when(F.col("s_ja") > 0, F.col("s_ja") + F.col("s_zh")).otherwise(0))
    best_script = F.greatest(*[F.struct(F.col(f"s_{c}").alias("n"), F.lit(c).alias("code")) for c in SCRIPTS])
    scripts = scripts.select(id_col, "n_words", "letters", best_script.alias("bs"))

    per_word = base.select(id_col, F.explode(words_col).alias("word")).groupBy(id_col, "word").agg(
        F.count(F.lit(1)).alias("c")
    )
    hits = (
        per_word.join(F.broadcast(function_word_table(spark)), "word")
        .groupBy(id_col, "language")
        .agg(F.sum("c").alias("hits"))
    )
    w = Window.partitionBy(id_col).orderBy(F.col("hits").desc(), F.col("language").asc())
    best = hits.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    joined = scripts.join(best, id_col, "left")
    script_share = F.col("bs.n") / F.greatest(F.col("letters"), F.lit(1))
    word_share = F.coalesce(F.col("hits"), F.lit(0)) / F.greatest(F.col("n_words"), F.lit(1))
    language = (
        F.when(script_share >= 0.5, F.col("bs.code"))
        .when(word_share >= min_share, F.col("language"))
        .otherwise(F.lit("und"))
    )
    confidence = F.when(script_share >= 0.5, script_share).when(word_share >= min_share, word_share).otherwise(F.lit(0.0))
    return joined.select(id_col, language.alias("language"), confidence.cast("double").alias("confidence"), "n_words")
