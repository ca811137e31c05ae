"""Exact top-k search by inner product without random access.

Every block of candidates keeps one list per dimension, sorted by value.  For
a query the lists are read in step from the end that suits the sign of the
query's component.  After each depth a candidate's score has a lower bound
(values read so far, the worst value for the rest) and an upper bound (values
read so far, the last value read for the rest).  Reading stops when the few
candidates whose upper bound still reaches the k-th best lower bound are all
that can qualify; their scores are then computed in full.  The bounds of a
whole block of queries are two matrix products each.

Rows are dealt into blocks by the hash of their id; each block of queries meets
each block of candidates once, and only the k best per block leave a task.

Defined cases: vectors that are NULL or hold a NULL or non-finite component
take no part; only vectors of equal length are compared; rows that repeat an id
count once, with the smallest vector; a query never finds its own id; with
fewer candidates than k all are returned; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 1024
FEW = 4


def top_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray,
                 row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of one block for each query: query position, row position, score."""
    n = len(rows)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0))
    exact = np.float64 if largest * rows.shape[1] < 2.0**52 else np.int64
    queries, rows = queries.astype(exact), rows.astype(exact)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(rows, axis=0)
    own = query_ids[:, None] == row_ids[None, :]
    least = np.iinfo(np.int64).min // 2
    open_, found = np.arange(len(queries)), []
    depth = max(k, n // 4)
    while len(open_):
        depth = min(depth, n)
        high, low = lists[n - depth], lists[depth - 1]
        top, bottom = rows >= high, rows <= low
        upper = (up[open_] @ np.where(top, rows, high).T
                 + down[open_] @ np.where(bottom, rows, low).T)
        lower = upper if depth == n else (
            up[open_] @ np.where(top, rows, lists[0]).T
            + down[open_] @ np.where(bottom, rows, lists[-1]).T)
        upper, lower = (np.where(own[open_], least, bound) for bound in (upper, lower))
        reach = np.partition(lower, max(n - k, 0), axis=1)[:, max(n - k, 0)]
        alive = (upper >= reach[:, None]) & ~own[open_]
        done = (alive.sum(axis=1) <= FEW * k) | (depth == n)
        at, row = np.nonzero(alive & done[:, None])
        found.append((open_[at], row))
        open_ = open_[~done]
        depth *= 2
    query, row = (np.concatenate(part) for part in zip(*found, strict=True))
    score = np.einsum("ij,ij->i", queries[query], rows[row]).astype(np.int64)
    order = np.lexsort((row_ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k], score[rank < k]


def _matrix(column: pa.ListArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids and vectors of each block in a column of lists of (id, vector)."""
    ids, matrices = [], []
    for block in column:
        ids.append(block.values.field("id").to_numpy())
        vectors = block.values.field("vector")
        matrices.append(vectors.flatten().to_numpy().reshape(len(vectors), -1))
    return ids, matrices


def exact_top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                          & F.forall("vector", lambda x: x.isNotNull()))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min("vector").alias("vector")).where(F.size("vector") > 0))
    n_rows, n_queries = vectors.agg(F.count("vec_id"), F.count_if(is_query)).first()

    def blocks(part: DataFrame, count: int, name: str) -> DataFrame:
        return (part.groupBy(F.size("vector").alias("length"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(f"{name}_block"))
                .agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "vector")).alias(name)))

    n_blocks = max(1, ceil(n_rows / CANDIDATES_PER_BLOCK))
    candidates = blocks(rows, n_blocks, "candidates")
    queries = blocks(rows.where(is_query), max(1, ceil(n_queries / QUERIES_PER_BLOCK)),
                     "queries")
    every_block = F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))
    queries = queries.select("length", "queries",
                             F.explode(every_block).alias("candidates_block"))
    # Spark's size estimate leaves out the copies of each query block, so it would broadcast them.
    pairs = (queries.join(candidates.hint("merge"), ["length", "candidates_block"])
             .select("queries", "candidates"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_rows, ids, found in zip(
                    *_matrix(batch.column(0)), *_matrix(batch.column(1)), strict=True):
                query, row, score = top_in_block(query_rows, query_ids, found, ids, k)
                yield pa.record_batch([pa.array(query_ids[query]), pa.array(ids[row]),
                                       pa.array(score)], names=["query_id", "vec_id", "score"])

    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_to_integers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x), x taken as a double.

    A vector with a NULL or non-finite component becomes NULL.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.select("vec_id", F.when(finite, scaled).alias("vector"))
