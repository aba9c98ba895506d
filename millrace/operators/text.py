"""Batch jobs over a table of text files (``file_id, path, body, ...``).

All jobs share two derived relations: the words of each file and the lines of
each file.  Both are produced map-side with JVM expressions (apart from the
NFC step, see :mod:`millrace.functions.text`), so a job shuffles only what it
aggregates: ``(word, partial count)`` pairs, distinct ``(word, file_id)``
pairs, or line-level partial counts.  Every aggregation below is a hash
aggregation with a map-side partial step, so a word that occurs in a third of
all files is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import (
    normalized,
    split_lines,
    utf8_length,
    words,
    words_of_normalized,
)


# A line that is empty or holds only white space (Java regex; the same set of
# characters as Python's str.isspace).
BLANK_LINE = r"^[\s\p{Zs}\x1C-\x1F\x85\u2028\u2029]*$"


def file_words(files: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns and ``word``."""
    return files.select(*keep, F.explode(words("body")).alias("word"))


def file_lines(files: DataFrame, *keep: str, body: Column | None = None) -> DataFrame:
    """One row per line: the ``keep`` columns, ``line_no`` from 1 and ``line``."""
    b = F.col("body") if body is None else body
    return files.select(*keep, F.posexplode(split_lines(b)).alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def word_count(files: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every word over all file bodies."""
    return file_words(files).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def distributed_grep(files: DataFrame, pattern: str = "[0-9]{4}") -> DataFrame:
    """``file_id, line_no, line`` for every line matching ``pattern``.

    The pattern is matched against the raw line (Java regex, case-sensitive).
    """
    return file_lines(files, "file_id").filter(F.col("line").rlike(pattern))


def inverted_index(files: DataFrame) -> DataFrame:
    """``word, doc_freq, file_ids``: ascending distinct file ids per word.

    Distinct ``(word, file_id)`` pairs are formed first (a shuffle on both
    columns, which spreads even the most common word over all tasks); the
    per-word list is then built from already distinct ids.
    """
    postings = file_words(files, "file_id").distinct()
    return postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
    )


def document_frequency(files: DataFrame) -> DataFrame:
    """``word, df, idf``: files containing each word and ``ln(N / df)``.

    N counts files with a non-null body.  It is a one-row aggregate that is
    cross-joined (a broadcast of one row) onto the per-word counts.
    """
    n_files = files.filter(F.col("body").isNotNull()).agg(F.count(F.lit(1)).alias("n_files"))
    df = file_words(files, "file_id").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return df.crossJoin(F.broadcast(n_files)).select(
        "word", "df", F.log(F.col("n_files") / F.col("df")).alias("idf")
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number`` with a ``<= k`` filter lets Spark insert a partial
    per-task top-k (``WindowGroupLimit``) before the shuffle, so a group of
    any size sends at most ``k`` rows per task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def file_tf_idf(files: DataFrame, k: int = 10) -> DataFrame:
    """``file_id, rank, word, tf, score``: top ``k`` words of each file by tf * idf."""
    tf = file_words(files, "file_id").groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    n_files = files.filter(F.col("body").isNotNull()).agg(F.count(F.lit(1)).alias("n_files"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = df.crossJoin(F.broadcast(n_files)).select(
        "word", F.log(F.col("n_files") / F.col("df")).alias("idf")
    )
    scored = tf.join(idf, "word").select("file_id", "word", "tf", (F.col("tf") * F.col("idf")).alias("score"))
    top = top_k_per_group(scored, ["file_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return top.select("file_id", F.col("rank").cast("int"), "word", "tf", "score")


def word_length_histogram(files: DataFrame) -> DataFrame:
    """``length, occurrences, distinct_words`` by word length in code points."""
    per_word = word_count(files)
    return per_word.groupBy(F.char_length("word").cast("int").alias("length")).agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words")
    )


def top_words(files: DataFrame, k: int = 100) -> DataFrame:
    """``word, n_estimate``: the ``k`` most frequent words.

    Counts are exact: word counting combines map-side, so the shuffle carries
    one row per distinct word per task, and the final top-k is a
    ``TakeOrderedAndProject`` that keeps ``k`` rows per task.  Ties at the
    k-th place are broken by word.
    """
    return (
        word_count(files)
        .orderBy(F.col("n").desc(), F.col("word").asc())
        .limit(k)
        .select("word", F.col("n").alias("n_estimate"))
    )


def file_stats(files: DataFrame) -> DataFrame:
    """Lines, words, characters and UTF-8 bytes of every file."""
    body = F.col("body")
    n_bytes = utf8_length(body)
    return files.select(
        "file_id",
        "path",
        F.when(body.isNull(), None).otherwise(F.size(split_lines(body))).cast("bigint").alias("lines"),
        F.when(body.isNull(), None).otherwise(F.size(words(body))).cast("bigint").alias("words"),
        F.char_length(body).cast("bigint").alias("chars"),
        n_bytes.alias("bytes"),
        F.when(body.isNull(), None)
        .otherwise(F.coalesce(n_bytes == F.col("size_bytes"), F.lit(False)))
        .alias("size_matches"),
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """``file_id, path, group_id, group_size`` for files with identical bodies.

    Each body is reduced map-side to its SHA-256 digest and byte length, and
    groups are formed on those, so bodies never cross the shuffle; two
    different bodies sharing both is not a practical concern.
    """
    present = files.filter(F.col("body").isNotNull() & (F.col("body") != ""))
    keyed = present.select(
        "file_id",
        "path",
        F.sha2(F.col("body"), 256).alias("digest"),
        F.octet_length("body").alias("len"),
    )
    w = Window.partitionBy("digest", "len")
    return (
        keyed.select(
            "file_id",
            "path",
            F.min("file_id").over(w).alias("group_id"),
            F.count(F.lit(1)).over(w).alias("group_size"),
        )
        .filter(F.col("group_size") >= 2)
    )


def line_words(files: DataFrame, *keep: str) -> DataFrame:
    """One row per line with its words (lines split before tokenizing)."""
    lines = file_lines(files, *keep, body=normalized("body"))
    return lines.select(*keep, "line_no", words_of_normalized(F.col("line")).alias("words"))


def bigram_count(files: DataFrame) -> DataFrame:
    """``first, second, n``: adjacent word pairs within lines."""
    lw = line_words(files)
    pairs = lw.select(
        F.explode(
            F.arrays_zip(
                F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("first"),
                F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("second"),
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def word_cooccurrence(files: DataFrame) -> DataFrame:
    """``word_a, word_b, lines``: lines containing both of two different words.

    Each line's distinct words are sorted, and every pair ``(a, b)`` with
    ``a < b`` is generated by JVM higher-order functions; a map-side partial
    count combines pairs before the shuffle.
    """
    lw = line_words(files).select(F.array_sort(F.array_distinct("words")).alias("ws"))
    lw = lw.filter(F.size("ws") >= 2)
    pairs = lw.select(
        F.explode(
            F.flatten(
                F.transform(
                    "ws",
                    lambda a, i: F.transform(
                        F.slice("ws", i + 2, F.size("ws")),
                        lambda b: F.struct(a.alias("word_a"), b.alias("word_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.word_a").alias("word_a"), F.col("p.word_b").alias("word_b")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def repeated_lines(files: DataFrame) -> DataFrame:
    """``line, n_files, n_occurrences`` for lines found in two or more files."""
    lines = file_lines(files, "file_id")
    cleaned = lines.select(
        "file_id",
        F.when(F.col("line_no") == 1, F.regexp_replace("line", r"^\uFEFF", "")).otherwise(F.col("line")).alias("line"),
    )
    # Blank: empty or only white space (Unicode space separators included).
    cleaned = cleaned.filter(~F.col("line").rlike(BLANK_LINE))
    per_file = cleaned.groupBy("line", "file_id").agg(F.count(F.lit(1)).alias("occ"))
    return (
        per_file.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("occ").alias("n_occurrences"))
        .filter(F.col("n_files") >= 2)
    )


def directory_usage(files: DataFrame) -> DataFrame:
    """Per directory (every ancestor of every path): files, unreadable, bytes, latest_modified."""
    parts = F.split(F.col("path"), "/", -1)
    # "/" and every prefix that ends before a later "/": for /a/b/c.txt these are "/", "/a" and "/a/b".
    above = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))
    dirs = F.concat(F.array(F.lit("/")), F.array_remove(above, ""))
    exploded = files.select(F.explode(F.array_distinct(dirs)).alias("directory"), "size_bytes", "modified_at")
    return exploded.groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("size_bytes").isNull(), 1)).alias("unreadable"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.max("modified_at").alias("latest_modified"),
    )


def clean_body(body: Column) -> Column:
    """One leading BOM removed, CRLF to LF, NFC, no-break space to space, zero-width space removed."""
    from millrace.functions.text import nfc

    b = F.regexp_replace(body, r"^\uFEFF", "")
    b = F.regexp_replace(b, "\r\n", "\n")
    b = nfc(b)
    b = F.regexp_replace(b, r"\u00A0", " ")
    return F.regexp_replace(b, r"\u200B", "")


def text_normalize(files: DataFrame) -> DataFrame:
    """``file_id, path, body, lines, bytes`` for the cleaned copy of each readable file."""
    cleaned = files.filter(F.col("body").isNotNull()).select("file_id", "path", clean_body(F.col("body")).alias("body"))
    return cleaned.select(
        "file_id",
        "path",
        "body",
        F.size(split_lines("body")).cast("bigint").alias("lines"),
        utf8_length("body").alias("bytes"),
    )


def text_file_validation(files: DataFrame) -> DataFrame:
    """``file_id, path, status``: the first failed check, or ``ok``."""
    body = F.col("body")
    enc = F.lower(F.regexp_replace(F.coalesce(F.col("encoding"), F.lit("")), "-", ""))
    status = (
        F.when(body.isNull(), "unreadable")
        .when(enc != "utf8", "bad_encoding")
        .when(F.col("size_bytes").isNull() | (F.col("size_bytes") != utf8_length(body)), "size_mismatch")
        .when(body == "", "empty")
        .otherwise("ok")
    )
    return files.select("file_id", "path", status.alias("status"))


def index_lookup(files: DataFrame, terms: list[str] | Column) -> DataFrame:
    """``file_id, path, hits``: files containing every term, with total term occurrences.

    ``terms`` is a list of words, normalized here like those of the files, or
    a relation with normalized words in ``word``; they are few, so they travel
    as a broadcast.
    """
    fw = file_words(files, "file_id", "path")
    if isinstance(terms, list):
        given = files.sparkSession.createDataFrame([(t,) for t in terms], "term string")
        wanted = given.select(normalized("term").alias("word")).distinct()
    else:
        wanted = terms
    n_terms = wanted.agg(F.count(F.lit(1)).alias("n_terms"))
    hits = (
        fw.join(F.broadcast(wanted), "word")
        .groupBy("file_id", "path")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("word").alias("matched"))
    )
    return (
        hits.crossJoin(F.broadcast(n_terms))
        .filter((F.col("matched") == F.col("n_terms")) & (F.col("n_terms") > 0))
        .select("file_id", "path", "hits")
    )


def most_common_terms(files: DataFrame, n: int = 2) -> DataFrame:
    """One column ``word``: the ``n`` words with the largest document frequency, ties by word."""
    postings = file_words(files, "file_id").distinct()
    return (
        postings.groupBy("word")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .orderBy(F.col("doc_freq").desc(), F.col("word").asc())
        .limit(n)
        .select("word")
    )
