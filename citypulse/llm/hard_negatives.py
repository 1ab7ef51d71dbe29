"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Scores are inner products of whole numbers. The anchors of a block form a spanning tree of short
edges. What a candidate scores at an anchor differs from its score at the anchor's parent by at most
the length of the edge times that of the candidate. So most scores need no computing: only
candidates whose bounds reach into what is asked for are scored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.sources.workspace import materialize

POSITIVES = 5
NEGATIVES = 5
#: Scores of negatives lie between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 80, 100
SCALE = 256
ANCHOR_ROWS = 1024
TILE_ROWS = 2048
#: About so many bytes of vectors are compared with a block of anchors at once.
BLOCK_BYTES = 1 << 24

Best = tuple[np.ndarray, np.ndarray]


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """Every row with its parent (-1: none) and their distance, parents first, edges as short as possible."""
    sizes = (vectors * vectors).sum(axis=1)
    near = np.full(len(vectors), np.inf)
    parent = np.full(len(vectors), -1)
    out, now = [(0, -1, 0.0)], 0
    near[0] = np.nan
    for _ in range(len(vectors) - 1):
        squares = sizes + sizes[now] - 2 * (vectors @ vectors[now])
        closer = squares < near
        near[closer], parent[closer] = squares[closer], now
        now = int(np.nanargmin(near))
        near[now] = np.nan
        out.append((now, int(parent[now]), float(np.linalg.norm(vectors[now] - vectors[parent[now]]))))
    return out


def _better(best: Best, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
    scores, ids = np.concatenate([best[0], scores]), np.concatenate([best[1], ids])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def best_in_windows(anchors: tuple[np.ndarray, np.ndarray, np.ndarray], windows: list[list[tuple[int, int]]],
                    candidates: tuple[np.ndarray, np.ndarray, np.ndarray], same_label: bool, k: int) -> list[list[Best]]:
    """For each window of each anchor the ``k`` highest scores inside it, with their ids, smaller ids first.

    ``anchors`` and ``candidates`` are ids, labels and whole-number vectors. Only candidates of the
    anchor's label count, or only those of others. Scores are exact.
    """
    (anchor_ids, anchor_labels, anchor_vectors), (ids, labels, vectors) = anchors, candidates
    most = [int(np.abs(v).max(initial=0)) for v in (anchor_vectors, vectors)]
    exact = np.float64 if most[0] * most[1] * vectors.shape[1] < 1 << 53 else np.int64
    tree = spanning_tree(anchor_vectors.astype(float))
    anchor_vectors = anchor_vectors.astype(exact)
    none = np.zeros(0, np.int64)
    best = [[(none, none) for _ in own] for own in windows]
    for start in range(0, len(ids), TILE_ROWS):
        tile = slice(start, start + TILE_ROWS)
        tile_ids, tile_labels, tile_vectors = ids[tile], labels[tile], vectors[tile].astype(exact)
        # A little more than the length, so that rounding never makes a bound too tight.
        lengths = np.linalg.norm(tile_vectors.astype(float), axis=1) * (1 + 1e-9) + 1e-9
        low, high = (np.full((len(tree), len(tile_ids)), way) for way in (-np.inf, np.inf))
        for at, parent, edge in tree:
            if parent >= 0:
                reach = edge * lengths * (1 + 1e-9)
                low[at], high[at] = low[parent] - reach, high[parent] + reach
            asked = np.zeros(len(tile_ids), bool)
            least = []
            for (first, last), (scores, _) in zip(windows[at], best[at], strict=True):
                least.append(max(first, int(scores[-1])) if len(scores) == k else first)
                asked |= (high[at] >= least[-1]) & (low[at] <= last)
            asked &= ((tile_labels == anchor_labels[at]) == same_label) & (tile_ids != anchor_ids[at])
            rows = np.flatnonzero(asked)
            if not len(rows):
                continue
            found = tile_vectors[rows] @ anchor_vectors[at]
            low[at, rows], high[at, rows] = found - np.abs(found) * 1e-15, found + np.abs(found) * 1e-15
            found = found.astype(np.int64)
            for i, (_, last) in enumerate(windows[at]):
                inside = (found >= least[i]) & (found <= last)
                if inside.any():
                    best[at][i] = _better(best[at][i], found[inside], tile_ids[rows[inside]], k)
    return best


def _columns(*tables: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels (as numbers that all tables share) and vectors."""
    labels = pa.chunked_array([c for t in tables for c in t.column("label").chunks], pa.string()).combine_chunks()
    codes = labels.dictionary_encode().indices.to_numpy()
    out, start = [], 0
    for table in tables:
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(np.int64)
        out.append((table.column("id").to_numpy(), codes[start:start + len(table)], vectors))
        start += len(table)
    return out


def _whole_rows(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """The rows that take part, as id, label, vector of whole numbers, dim and asks."""
    whole = F.transform(vectors[f"`{vector_col}`"], lambda x: F.floor(x.cast("double") * scale))
    size = F.aggregate(vectors[f"`{vector_col}`"], F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2)))
    rows = vectors.select(vectors[f"`{id_col}`"].cast("long").alias("id"), vectors[f"`{label_col}`"].cast("string").alias("label"),
                          F.when(size < 2.0 ** 60, whole).cast("array<int>").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    once = rows.where("id is not null and label is not null and size(vector) > 0").groupBy("id").agg(
        F.min(F.struct("label", "vector", "asks")).alias("r"))
    return once.select("id", "r.*", F.size("r.vector").alias("dim"))


def mine(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
         least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    Components are multiplied by ``scale`` and rounded down; a score is an inner product of such
    vectors. The positives of an anchor are the ``positives`` other rows of its label with the
    highest scores. For each, the ``negatives`` rows of other labels are returned that score
    highest from ``least_percent`` to ``most_percent`` percent of it, as anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score. Equal scores are ordered by id. A positive
    without such rows, a negative score among them, has no rows.

    The result is exact: anchors and candidates are dealt into blocks of bounded size, every pair of
    blocks is a task of its own, and the blocks' best are merged. Rows take no part if id, label or
    vector is null, or the vector is empty, longer than 2^30 once scaled, or holds a null or
    non-finite value. Only vectors of equal dimension are compared. Of rows that repeat an id, the
    first by label and vector counts. Other columns are ignored.
    """
    rows = materialize(_whole_rows(vectors, is_anchor, id_col, vector_col, label_col, scale))
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking"),
                     F.sum(4 * F.col("dim").cast("long")).alias("bytes")).first()
    across = max(1, int(sizes["all"] ** 0.5 / 16), -(-(sizes["bytes"] or 0) // BLOCK_BYTES))
    down = max(1, -(-sizes["asking"] // ANCHOR_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ("dim", "down", "across")
    found = rows.select("dim", every(down).alias("down"), dealt(across).alias("across"), "id", "label", "vector")

    def search(asking: DataFrame, same_label: bool, k: int, window: Callable[[int | None], tuple[int, int]]) -> DataFrame:
        """The ``k`` best for every anchor and each of its ``targets``, in the window around it."""
        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            out: list[tuple] = []
            if len(left) and len(right):
                targets = left.column("targets").to_pylist()
                anchors, candidates = _columns(left.drop_columns(["targets"]), right)
                best = best_in_windows(anchors, [[window(t) for t in own] for own in targets], candidates, same_label, k)
                out = [(int(a), t, int(i), int(s)) for a, own, bests in zip(anchors[0], targets, best, strict=True)
                       for t, (scores, ids) in zip(own, bests, strict=True) for s, i in zip(scores, ids, strict=True)]
            return pa.table({name: pa.array([o[i] for o in out], pa.int64())
                             for i, name in enumerate(("anchor_id", "target", "id", "score"))})

        # Under new names, as both sides may stem from one table.
        blocks = asking.select(*[F.col(c).alias(c) for c in ("dim", "id", "label", "vector", "targets")],
                               dealt(down).alias("down"), every(across).alias("across"))
        best = blocks.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInArrow(
            compare, "anchor_id long, target long, id long, score long")
        order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = rows.where("asks")
    everything = (-(1 << 62), 1 << 62)
    near = materialize(search(anchors.withColumn("targets", F.array(F.lit(None).cast("long"))), True, positives,
                              lambda _: everything).select("anchor_id", F.col("id").alias("positive_id"),
                                                           F.col("score").alias("positive_score")))
    targets = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("targets"))
    hard = search(anchors.join(targets, "id"), False, negatives,
                  lambda score: (-(-least_percent * score // 100), most_percent * score // 100))
    return near.join(hard.withColumnRenamed("target", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
