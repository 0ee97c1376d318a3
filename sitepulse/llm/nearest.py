"""Nearest neighbours of a set of query vectors among all vectors.

Queries and candidates are dealt into blocks, and every pair of blocks is one
task. There the vectors are rounded to 8-bit integers; one matrix product of the
integers gives all distances of the tile to within the known rounding errors.
Only pairs whose smallest possible distance can still be among a query's nearest
are recomputed from the original vectors, so the result is exact. Each tile
reports its best few, which are then merged per query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors of a block. A block of queries is compared with one of candidates in
#: one task, so each vector is sent once per block of the other side.
BLOCK_ROWS = 20_000
#: Queries whose distances to a whole block are held at once.
ROWS_AT_ONCE = 128
#: Up to this many dimensions a sum of 8-bit products is exact in a 32-bit float.
EXACT_IN_SINGLE = (1 << 24) // (127 * 127)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Rounded:
    """Vectors as 8-bit integers with a scale each, and the length of what rounding lost."""

    def __init__(self, vectors: np.ndarray):
        scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        codes = np.rint(vectors / scale).astype(np.int8)
        self.scale = scale[:, 0]
        self.lost = np.linalg.norm(vectors - codes * scale, axis=1)
        kind = np.float32 if vectors.shape[1] <= EXACT_IN_SINGLE else np.float64
        self.codes = codes.astype(kind)
        self.squares = (codes.astype(np.float64) ** 2).sum(axis=1) * self.scale**2


def _one_per_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order with their vectors; of a repeated id, the smallest vector."""
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = values.astype(np.float64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return ids[order], vectors[order]


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """Rows (query id, vector id, distance) of each query's ``k`` nearest in one block."""
    a, b, found = Rounded(queries), Rounded(vectors), []
    for start in range(0, len(queries), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        products = (a.codes[rows] @ b.codes.T).astype(np.float64)
        products *= a.scale[rows, None] * b.scale
        squares = a.squares[rows, None] + b.squares - 2 * products
        about = np.sqrt(np.maximum(squares, 0))
        # Subtracting nearly equal squares leaves an error of this order in the root.
        slack = a.lost[rows, None] + b.lost + 1e-7 * np.sqrt(a.squares[rows, None] + b.squares)
        own = ids == query_ids[rows, None]
        most = np.where(own, np.inf, about + slack)
        limit = np.partition(most, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(most), np.inf)
        survives = (about - slack <= limit[:, None]) & ~own
        for row, query in enumerate(query_ids[rows]):
            near = np.flatnonzero(survives[row])
            exact = np.sqrt(((vectors[near] - queries[start + row]) ** 2).sum(axis=1))
            best = heapq.nsmallest(k, zip(exact.tolist(), ids[near].tolist()))
            found.extend((int(query), vector, distance) for distance, vector in best)
    return found


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors, by Euclidean distance, of every row that ``is_query`` picks.

    Rows ``(query_id, rank, vec_id, score)``, nearest first, ties to the smaller
    id; fewer than ``k`` if there are fewer candidates. A query is no candidate
    for itself. Rows with a null id and vectors that are null, empty, zero or hold a
    null or non-finite component take no part; vectors of different lengths are
    not compared. A repeated id stands for one vector, the smallest of its own.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).filter(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))
    counted = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).first()
    candidate_blocks = max(1, -(-counted["n"] // BLOCK_ROWS))
    query_blocks = max(1, -(-counted["queries"] // BLOCK_ROWS))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return df.select(
            "id", "vector", "size",
            F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        ).groupBy("size", "query_block", "block")

    def tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            found = nearest_in_tile(*_one_per_id(queries), *_one_per_id(candidates), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({
            "query_id": pa.array(columns[0], pa.int64()),
            "vec_id": pa.array(columns[1], pa.int64()),
            "score": pa.array(columns[2], pa.float64()),
        })

    best = (
        dealt(rows.filter("is_query"), "query_block", query_blocks, "block", candidate_blocks)
        .cogroup(dealt(rows, "block", candidate_blocks, "query_block", query_blocks))
        .applyInArrow(tile, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
