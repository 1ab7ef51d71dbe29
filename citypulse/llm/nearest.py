"""Nearest neighbours by block matrix join: int8 tiles bound every distance, floats settle the rest."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = 20
QUERY_ROWS = 4096
TILE_ROWS = 1024
MAX_CANDIDATE_ROWS = 65_536
#: So many int8 products add up exactly in a 32-bit float.
_EXACT_TERMS = 1024


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, their scales, and the lengths of the vectors and of what is lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    lost = np.linalg.norm(vectors - whole * scale[:, None], axis=1)
    return whole, scale, np.linalg.norm(vectors, axis=1), lost


def _tile(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of int8 rows, exactly."""
    out = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], _EXACT_TERMS):
        out += a[:, i:i + _EXACT_TERMS].astype(np.float32) @ b[:, i:i + _EXACT_TERMS].T.astype(np.float32)
    return out


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of its ``k`` best candidates as (inner product, -id), exact and complete.

    A product of the quantised vectors differs from the true one by at most the length of one
    vector times what the other has lost, both ways. A pair is computed in double precision only
    if it could still be among the ``k`` best by that bound.
    """
    q, q_scale, q_size, q_lost = _quantised(queries)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for start in range(0, len(ids), TILE_ROWS):
        tile, vecs = ids[start:start + TILE_ROWS], vectors[start:start + TILE_ROWS]
        c, c_scale, c_size, c_lost = _quantised(vecs)
        near = _tile(q, c) * q_scale[:, None] * c_scale
        error = (q_size[:, None] * c_lost + q_lost[:, None] * (c_size + c_lost)) * (1 + 1e-9) + 1e-300
        own = query_ids[:, None] == tile
        near[own] = -np.inf
        # What a candidate has to reach: the worst of the best so far, or what k others of this tile reach for sure.
        least = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
        _, once = np.unique(tile, return_index=True)  # repeated rows of one id count once
        if len(once) > k:
            least = np.maximum(least, np.partition((near - error)[:, once], -k, axis=1)[:, -k])
        rows, columns = np.nonzero((near + error >= least[:, None]) & ~own)
        for i in range(0, len(rows), 1 << 16):
            row, column = rows[i:i + (1 << 16)], columns[i:i + (1 << 16)]
            exact = (queries[row] * vecs[column]).sum(axis=1)
            for r, score, vec in zip(row.tolist(), exact.tolist(), tile[column].tolist(), strict=True):
                heap, found = heaps[r], (score, -vec)
                if len(heap) < k:
                    if found not in heap:
                        heapq.heappush(heap, found)
                elif found > heap[0] and found not in heap:
                    heapq.heapreplace(heap, found)
    return heaps


def _vectors(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(table), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, as query_id, rank, vec_id, score.

    Queries are the rows for which ``is_query`` holds; candidates are all rows but the query's own.
    Equal scores are ordered by id. The result is exact: queries and candidates are dealt into
    blocks of bounded size, every pair of blocks is compared in a task of its own, and the blocks'
    best are merged.

    Rows take no part if their id or vector is null, or the vector is empty, all zero or holds a
    null or non-finite value. Only vectors of equal dimension are compared. Repeated rows count
    once. Other columns are ignored.
    """
    vector = F.col(vector_col)
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & vector.isNotNull()).where(
        ~odd & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("dim"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking")).first()
    # Blocks and their number both grow with the root of the table, until a block is as large as may be.
    across = max(1, int(sizes["all"] ** 0.5 / 16), -(-sizes["all"] // MAX_CANDIDATE_ROWS))
    down = max(1, -(-sizes["asking"] // QUERY_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = rows.where("asks").select("dim", dealt(down).alias("down"), every(across).alias("across"), "id", "vector")
    found = rows.select("dim", every(down).alias("down"), dealt(across).alias("across"), "id", "vector")

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps: list[list[tuple[float, int]]] = []
        ids = queries.column("id").to_numpy()
        if len(queries) and len(candidates):
            heaps = nearest_in_block(ids, _vectors(queries), candidates.column("id").to_numpy(), _vectors(candidates), k)
        best = [(int(i), -vec, score) for i, heap in zip(ids, heaps) for score, vec in heap]
        return pa.table({"query_id": pa.array([b[0] for b in best], pa.int64()),
                         "vec_id": pa.array([b[1] for b in best], pa.int64()),
                         "score": pa.array([b[2] for b in best], pa.float64())})

    keys = ("dim", "down", "across")
    best = asking.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInArrow(
        compare, "query_id long, vec_id long, score double").distinct()
    return best.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank",
                           "vec_id", "score").where(F.col("rank") <= k)
