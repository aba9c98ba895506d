"""A stored index of character triples that rules files out before a pattern is matched."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.text import distributed_grep

_SIZE = 3
_DIGITS = str.maketrans("123456789", "000000000")
# A digit, any other class of characters, an anchor, or a character that stands for itself; then how often it comes.
_ITEM = re.compile(
    r"(?:(?P<digit>\[0-9\]|\\d)|(?P<other>\.|\\[DwWsS]|\[\^?[^\[\]\\&^]+\])|(?P<anchor>[\^$])|\\(?P<escaped>[^\w\s])|(?P<plain>[^\\\[\](){}.*+?|^$]))"
    r"(?P<times>[*+?]|\{(?P<least>[0-9]+)(?P<open>,[0-9]*)?\})?"
)


def needed_triples(pattern: str) -> set[str]:
    """Triples that every match of ``pattern`` contains, with all digits as ``0``.

    Patterns with groups, alternatives or rarer syntax need none, which leaves
    all files to be read, as do those without three known characters in a row.
    """
    runs, at = [""], 0
    while at < len(pattern):
        item = _ITEM.match(pattern, at)
        if item is None or (item["anchor"] and item["times"]):
            return set()
        at = item.end()
        if item["anchor"]:
            continue
        least = int(item["least"] or item["times"] not in ("*", "?"))
        if item["other"] or not least:
            runs.append("")
            continue
        same = ("0" if item["digit"] else (item["escaped"] or item["plain"]).translate(_DIGITS)) * min(least, _SIZE)
        runs[-1] += same
        if item["times"] == "+" or item["open"] or least > _SIZE:
            runs.append(same)  # more of the same may come between, but what follows comes right after the last
    return {run[i : i + _SIZE] for run in runs for i in range(len(run) - _SIZE + 1)}


def file_triples(body: Column) -> Column:
    """The different triples of characters within lines of ``body``, with all digits as ``0``."""
    return F.array_distinct(F.regexp_extract_all(F.translate(body, "123456789", "0" * 9), F.lit(r"(?=([^\n]{3}))[^\n]"), 1))


def write_grep_index(files: DataFrame, path: str) -> None:
    """Write ``triple, file_id`` sorted by triple, so that a search reads only the parts that hold its triples."""
    order = ["triple", "file_id"]
    held = files.select(F.explode(file_triples(F.col("body"))).alias("triple"), "file_id")
    held.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def possible_files(files: DataFrame, index: DataFrame, pattern: str) -> DataFrame:
    """The ``files`` that hold all triples ``pattern`` needs."""
    needed = sorted(needed_triples(pattern))
    if not needed:
        return files
    holding = index.filter(F.col("triple").isin(needed)).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return files.join(holding.filter(F.col("n") == len(needed)), "file_id", "left_semi")


def indexed_grep(files: DataFrame, index: DataFrame, pattern: str) -> DataFrame:
    """The lines that :func:`distributed_grep` finds, from the files that the index leaves."""
    return distributed_grep(possible_files(files, index, pattern), pattern)
