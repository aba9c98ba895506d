"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import table_path

#: Rows that an operator's Python code works on, and returns, at a time.
SLICE = 256

#: One or more ASCII white-space characters: what separates words.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``base_dir`` with the columns its files have."""
    return spark.read.parquet(table_path(base_dir, name))


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores appended until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def words_of(text: Column) -> Column:
    """Array of the words of ``text``; empty for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def in_slices(work: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """``work`` for an Arrow UDF, on :data:`SLICE` rows at a time.

    Spark sends thousands of texts at once.  Returning their results in small
    parts keeps them from adding up in the Python worker and in the executor.
    """

    def results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                yield work(batch[start : start + SLICE])

    return results


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time.

    A column expression named several times inside a lambda would be
    evaluated for every element; binding it to a lambda variable avoids that.
    """
    return F.transform(F.array(value), use)[0]


#: Names of the two columns that :func:`document_key` makes.
KEY = ["_doc", "_version"]


def document_key(id_column: str = "doc_id", text: str = "text") -> list[Column]:
    """Columns that tell documents apart even where ids are null or repeated.

    They are the id (the smallest number for null) and a hash of the text, so
    only rows that agree in both share a key.
    """
    return [
        F.coalesce(F.col(id_column), F.lit(-(1 << 63))).alias(KEY[0]),
        F.xxhash64(text).alias(KEY[1]),
    ]


def join_by_document(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """``docs`` left-joined with ``facts``, which has the columns of :data:`KEY` and is unique in them."""
    names = [free_name(docs, k) for k in KEY]
    keyed = docs.withColumns(dict(zip(names, document_key())))
    own = facts.select(*[F.col(k).alias(f"_facts{k}") for k in KEY], *[c for c in facts.columns if c not in KEY])
    same = [keyed[n] == own[f"_facts{k}"] for n, k in zip(names, KEY)]
    return keyed.join(own, same, "left").drop(*names, *[f"_facts{k}" for k in KEY])
