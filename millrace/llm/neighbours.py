"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

Rows are dealt into blocks of bounded size.  In each block, every tree is a
sorted array of long hash strings (one bit for each side of a random
hyperplane).  A query descends to its longest matching prefix in all trees,
then ascends in all of them at once, one bit at a time, until the ranges
below hold enough rows.  These candidates are scored exactly.  Every query
meets every block, in groups of bounded size, and the best of all blocks are
kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import read

NEIGHBOURS = 20
#: Rows and queries that meet in one task.
BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 10
TREES = 24
#: Bits of a hash string.
BITS = 32
#: Hits in all trees together that end the ascent: a multiple of the block's rows, and at least.
HITS_SHARE = 1.0
MIN_HITS = 1 << 13
_SEED = 7


def _hash_strings(vectors: np.ndarray) -> np.ndarray:
    """A row of hash strings, as numbers, for each tree."""
    planes = np.random.default_rng(_SEED).standard_normal((vectors.shape[1], TREES * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def candidate_rows(rows: np.ndarray, queries: np.ndarray, hits: int):
    """For each query, a mask over ``rows`` of the candidates that the forest finds."""
    codes, wanted = _hash_strings(rows), _hash_strings(queries)
    order = np.argsort(codes, axis=1, kind="stable")
    codes = np.take_along_axis(codes, order, axis=1)
    low = np.zeros((TREES, len(queries)), np.int64)
    high = np.zeros_like(low)
    climbing = np.arange(len(queries))
    for free in range(BITS + 1):  # bits below the matching prefix
        for t in range(TREES):
            prefix = wanted[t, climbing] >> free
            low[t, climbing] = np.searchsorted(codes[t], prefix << free)
            high[t, climbing] = np.searchsorted(codes[t], (prefix + 1) << free)
        climbing = climbing[(high - low)[:, climbing].sum(axis=0) < hits]
        if not len(climbing):
            break
    for q in range(len(queries)):
        found = np.zeros(len(rows), bool)
        for t in range(TREES):
            found[order[t, low[t, q] : high[t, q]]] = True
        yield found


def _search(k: int):
    def nearest(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            ids = rows["vec_id"].to_numpy()
            hits = max(MIN_HITS, int(HITS_SHARE * len(rows)))
            for own, vector, mask in zip(queries["vec_id"], asked, candidate_rows(vectors, asked, hits)):
                near = np.flatnonzero(mask & (ids != own))
                # Summed row by row, so that equal vectors have equal scores.
                scores = (vectors[near] * vector).sum(axis=1)
                if len(near) > k:
                    best = scores >= np.partition(scores, -k)[-k]
                    near, scores = near[best], scores[best]
                top = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near[top]], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return nearest


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query.

    ``vectors`` has ``vec_id, embedding``; the SQL condition ``is_query`` picks
    the queries.  Nearness is the inner product in double precision, ties go to
    the smaller id.  Rows without an id, and vectors that are null, empty or
    zero or hold a null or non-finite number, take no part.  Vectors meet only
    those of their own length.  Of rows that share an id the smallest vector
    counts.
    """
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    usable = vectors.filter(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min("embedding").alias("vector"))
    usable = usable.withColumn("size", F.size("vector"))
    asked = usable.filter(is_query)
    total = vectors.select("vec_id").agg(F.count(F.lit(1)), F.count(F.when(F.expr(is_query), 1))).first()
    row_blocks, query_blocks = -(-total[0] // BLOCK_ROWS) or 1, -(-total[1] // BLOCK_QUERIES) or 1
    block = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    rows = usable.withColumn("rows", block(row_blocks, 1)).withColumn("queries", every(query_blocks))
    asked = asked.withColumn("queries", block(query_blocks, 2)).withColumn("rows", every(row_blocks))
    keys = ["size", "rows", "queries"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        _search(k), "query_id bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read(spark, base_dir, "embeddings"), "vec_id % 20 = 0")
