"""Near-duplicate documents by SimHash and a self-join of a binary trie.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_distance`` bits, and a group is whatever links connect.  Equal
fingerprints are collapsed first.  With a budget of ``d`` bits, at least one
of ``d + 1`` blocks of the fingerprint is the same on both sides, so every
fingerprint is dealt out once for each block, rotated to start with it.  All
that share a block form one subtree of the trie over that rotation, and the
subtree is joined with itself: pairs of nodes descend together, count the
bits in which they part, and are dropped beyond the budget.  A subtree
reports only enough links to hold its groups together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import KEY, document_key, free_name, read
from millrace.operators.graph import star_components
from millrace.sources.storage import Materializer

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
#: Shingles whose bits are counted, and leaf pairs that are compared, at a time.
_CHUNK = 1 << 16
_PAIRS = 1 << 22


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number.

    Words are cut at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    A bit is set if it is set in more than half of the shingle hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for a in range(0, n, _CHUNK):
        part = words[a : a + _CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`fingerprint`; null texts count as empty."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(hashed, "bigint")(text)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``; a group's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (deeper := label[label] != label).any():
            label[deeper] = label[label[deeper]]


def trie_self_join(keys: np.ndarray, shared_bits: int, max_distance: int) -> np.ndarray:
    """Group label (an index) of each of the sorted, distinct 64-bit ``keys``.

    Keys are linked if they agree in the first ``shared_bits`` bits and differ
    in at most ``max_distance`` others.  A trie node is a range of ``keys``.
    """
    label = np.arange(len(keys))
    top = keys >> np.uint64(64 - shared_bits)
    first = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    last = np.append(first[1:], len(keys))
    ranges = np.stack([first, last, first, last, np.zeros_like(first)])  # both nodes and the bits spent
    for depth in range(shared_bits, 64):
        small = (ranges[1] - ranges[0]) * (ranges[3] - ranges[2]) <= 64
        _join_leaves(keys, ranges[:, small], max_distance, label)
        ranges = ranges[:, ~small]
        if not ranges.size:
            return label
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        a, b, c, d, spent = ranges
        left, right, same = b - (ones[b] - ones[a]), d - (ones[d] - ones[c]), a == c
        cross = np.stack([left, b, c, right, spent + 1])[:, ~same]
        ranges = np.concatenate(
            [
                np.stack([a, left, c, right, spent]),
                np.stack([left, b, right, d, spent]),
                np.stack([a, left, right, d, spent + 1]),
                cross,
            ],
            axis=1,
        )
        a, b, c, d, spent = ranges
        # Below a single link every pair of the same two groups is settled already.
        lone = (a == c) & (b - a < 2)
        ranges = ranges[:, (b > a) & (d > c) & (spent <= max_distance) & ~lone]
    _join_leaves(keys, ranges, max_distance, label)
    return label


def _join_leaves(keys: np.ndarray, ranges: np.ndarray, max_distance: int, label: np.ndarray) -> None:
    """Compare all keys below the two nodes of each pair, some millions at a time."""
    a, b, c, d, _ = ranges
    sizes = (b - a) * (d - c)
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(_PAIRS, sizes.sum() + _PAIRS, _PAIRS), side="left") + 1
    for lo, hi in zip([0, *cuts[:-1]], cuts):
        n = sizes[lo:hi]
        if not n.sum():
            continue
        pair = np.repeat(np.arange(len(n)) + lo, n)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        width = (d - c)[pair]
        u, v = a[pair] + k // width, c[pair] + k % width
        near = (u != v) & (np.bitwise_count(keys[u] ^ keys[v]) <= max_distance)
        _merge(label, u[near], v[near])


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``src, dst``: links that hold each group of near fingerprints together.

    ``prints`` has distinct values in ``fingerprint``.  Each is sent to as many
    subtrees as there are blocks, so the shuffled rows grow with the input.
    """
    blocks = max_distance + 1
    width = 64 // blocks
    f = F.col("fingerprint")
    turned = [
        F.struct(
            F.lit(i).alias("turn"),
            (F.shiftleft(f, i * width).bitwiseOR(F.shiftrightunsigned(f, 64 - i * width)) if i else f).alias("key"),
        )
        for i in range(blocks)
    ]
    dealt = (
        prints.select(F.explode(F.array(*turned)).alias("x"))
        .select("x.*")
        .withColumn("subtree", F.shiftrightunsigned("key", 64 - width))
    )
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = dealt.repartition(n, "turn", "subtree").sortWithinPartitions("turn", "subtree", "key")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"turn": [], "key": [], "subtree": []}, dtype="int64")

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            found = []
            for turn, part in rows.groupby("turn"):
                keys = np.sort(part["key"].to_numpy("int64").view(np.uint64))
                label = trie_self_join(keys, width, max_distance)
                linked = np.flatnonzero(label != np.arange(len(keys)))
                back = np.uint64(turn * width)
                pair = np.stack([keys[linked], keys[label[linked]]])
                if turn:
                    pair = (pair >> back) | (pair << (np.uint64(64) - back))
                found.append(pd.DataFrame({"src": pair[0].view(np.int64), "dst": pair[1].view(np.int64)}))
            return pd.concat(found)

        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            if rows.empty:
                continue
            tail = (rows["turn"] == rows["turn"].iat[-1]) & (rows["subtree"] == rows["subtree"].iat[-1])
            rest = rows[tail]
            if not tail.all():
                yield links(rows[~tail])
        if len(rest):
            yield links(rest)

    return ordered.mapInPandas(join, "src bigint, dst bigint")


def _components(classes: DataFrame, max_distance: int) -> DataFrame:
    """``classes``, which is unique in ``fingerprint``, with the ``component`` that links lead to."""
    parts = star_components(fingerprint_links(classes.select("fingerprint"), max_distance))
    return classes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Null and blank texts share fingerprint zero and are linked like
    any other.  Repeated rows give repeated results; a row without an id gets
    its group's id but never names a group.
    """
    tables = Materializer(docs.sparkSession, "simhash")
    printed = tables(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    classes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = _components(classes, max_distance)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Documents without an id come last, and a hash of the text decides between
    equal ids.  Different texts that share an id are different documents.
    """
    tables = Materializer(docs.sparkSession, "simhash")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), *document_key())
    printed = tables(docs.select(rank.alias("first"), fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    classes = tables(printed.groupBy("fingerprint").agg(F.min("first").alias("first")))
    first = _components(classes, max_distance).groupBy("component").agg(F.min("first").alias("first"))
    names = [free_name(docs, k) for k in KEY]
    keyed = docs.withColumns(dict(zip(names, document_key())))
    kept = first.select(*[F.col("first")[k].alias(n) for k, n in zip(KEY, names)])
    return keyed.join(kept, names, "left_semi").dropDuplicates(names).drop(*names)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
