"""Likely misspellings: rare words one character away from a more common one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_patterns(word: Column) -> Column:
    """Digests of ``word`` with ``*`` in place of one character or between two.

    Two words share such a pattern exactly when inserting, deleting or
    replacing one character turns one into the other: replaced characters
    leave the same gap, and the gap left by a deleted one fits the shorter
    word with a gap put in.  Digests keep very long words small.
    """

    def pattern(at: Column, skipped: int) -> Column:
        return F.unhex(F.md5(F.concat(F.substring(word, F.lit(1), at), F.lit("*"), F.substring(word, at + 1 + skipped, F.length(word)))))

    size = F.length(word)
    replaced = F.transform(F.sequence(F.lit(0), size - 1), lambda at: pattern(at, 1))
    inserted = F.transform(F.sequence(F.lit(0), size), lambda at: pattern(at, 0))
    return F.concat(replaced, inserted)


def spelling_suggestions(counts: DataFrame) -> DataFrame:
    """``word, n, suggestion, suggestion_n`` for each word of ``counts`` (``word, n``) with a more common neighbour.

    All words with one pattern are neighbours of each other, so the best of
    them serves them all and no pairs are made.  Such a group has at most one
    word for each letter of the alphabet, plus one.
    """
    best_first = F.struct((-F.col("n")).alias("order"), F.col("word").alias("suggestion"))
    patterns = counts.select("word", "n", F.explode(gap_patterns(F.col("word"))).alias("pattern"))
    found = patterns.select("word", "n", F.min(best_first).over(Window.partitionBy("pattern")).alias("best"))
    better = found.filter(-F.col("best.order") > F.col("n")).groupBy("word", "n").agg(F.min("best").alias("best"))
    return better.select("word", "n", "best.suggestion", (-F.col("best.order")).alias("suggestion_n"))
