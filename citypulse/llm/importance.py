"""Importance resampling: draw the documents that look most like a target, by hashed features.

Every bucket of features has a gain: how much more often the target has it than all documents do. A
document weighs as much as its features gain on average. Adding Gumbel noise to the weights and
taking the highest sums draws documents in proportion to their weights, without replacement. Where
the cut lies is found by a distributed quickselect, so only the winners are ever sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import islice, tee
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from citypulse.sources.workspace import materialize

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Keys that one round of the quickselect compares all remaining rows with.
PIVOTS = 16

#: A-Z lower-cased; every other ASCII character but digits and a-z parts words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def _features(text: str | None, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a whole text, and the bucket of every run of 1 to ``longest_run`` words."""
    plain = (text or "").encode().translate(_PLAIN)
    found = []
    for n in range(1, longest_run + 1):
        words = tee(map(itemgetter(0), _WORD.finditer(plain)), n)
        runs = map(b" ".join, zip(*(islice(w, i, None) for i, w in enumerate(words))))
        found.append(np.fromiter(map(crc32, runs), np.uint32) % buckets)
    return len(found[0]), np.concatenate(found)


def _bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features all ``texts`` (one column) have in each bucket, added up in every task first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(_features(text.as_py(), longest_run, buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(some, pa.int32()), "n": total[some]})

    sums = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, smoothed by one feature each."""
    all_own, all_target = float(own.sum() + len(own)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_own / ((s + 1.0) * all_target)))
                     for s, t in zip(own.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(id_: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256), 1, 8)
    part = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(part))).cast("long")


def kth_key(rows: DataFrame, columns: list[str], k: int, pivots: int = PIVOTS) -> Row | None:
    """The ``k``-th smallest (from 1) of the keys that ``columns`` make up, repeated ones counting each time.

    Each round picks pivots at random among the keys left, counts exactly how many keys lie before,
    at and behind each, and goes on between the two pivots that the ``k``-th lies between. None if
    there are fewer than ``k`` rows.
    """
    key = F.struct(*columns)
    types = dict(rows.dtypes)
    fixed = lambda pivot: F.struct(*[F.lit(pivot[c]).cast(types[c]).alias(c) for c in columns])
    left, skipped, turn = rows.select(*columns), 0, 0
    while drawn := {tuple(r): r for r in left.orderBy(F.xxhash64(*columns, F.lit(turn)), *columns).limit(pivots).collect()}:
        picked = list(drawn.values())
        counts = left.agg(*[f for p in picked for f in (F.count_if(key < fixed(p)), F.count_if(key == fixed(p)))]).first()
        after = before = None
        for pivot, less, same in sorted(zip(picked, counts[::2], counts[1::2], strict=True), key=itemgetter(1)):
            if skipped + less >= k:
                before = pivot
                break
            if skipped + less + same >= k:
                return pivot
            after, passed = pivot, less + same
        if after is not None:
            left, skipped = left.where(key > fixed(after)), skipped + passed
        if before is not None:
            left = left.where(key < fixed(before))
        turn += 1
    return None


def _ranked(winners: DataFrame, order: list[str]) -> DataFrame:
    """``winners`` with their ``rank`` from 1 by descending score, then ``order``, without a sort in one task.

    The rows of each score are numbered on their own, behind all those of higher scores. Noise
    spreads the scores, so that none has more than about one row in 2,700 of equal weight.
    """
    sizes = winners.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("score", F.coalesce(higher, F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("score").orderBy(*order))
    return winners.join(starts, "score").withColumn("rank", (F.col("start") + number).cast("long")).drop("start")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, id_col: str = "doc_id",
             text_col: str = "text", target_text_col: str = "text", least_words: int = LEAST_WORDS,
             longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Every row's id with n_features, weight, score and ``rank`` among those drawn (null for the others).

    Of the documents with at least ``least_words`` words, ``percent`` percent (rounded down) are
    drawn. Equal scores are ordered by id, a missing id first; of rows that repeat an id, each
    counts. Null and empty texts have no features and weigh 0. An empty target makes common
    features weigh less. Other columns are ignored.
    """
    gains = bucket_gains(_bucket_counts(docs.select(docs[f"`{text_col}`"].cast("string")), longest_run, buckets),
                         _bucket_counts(target.select(target[f"`{target_text_col}`"].cast("string")), longest_run, buckets))
    rows = docs.select(docs[f"`{id_col}`"].alias("id"), docs[f"`{text_col}`"].cast("string").alias("text"))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                words, features = _features(text.as_py(), longest_run, buckets)
                found.append((words, len(features), int(gains[features].sum()) // max(1, len(features))))
            table = np.array(found, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T)],
                                             names=["id", "n_words", "n_features", "weight"])

    schema = rows.select("id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    scored = materialize(rows.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + _noise(F.col("id"), seed)))
    order = ["id", "n_features", "weight"]
    eligible = scored.where(F.col("n_words") >= least_words).withColumn("behind", -F.col("score"))
    wanted = eligible.count() * percent // 100
    last = kth_key(eligible, ["behind", *order], wanted) if wanted else None
    won = F.lit(False)
    if last is not None:
        types = dict(eligible.dtypes)
        won = (F.col("n_words") >= least_words) & (F.struct((-F.col("score")).alias("behind"), *order) <= F.struct(
            *[F.lit(last[c]).cast(types[c]).alias(c) for c in ("behind", *order)]))
    winners = _ranked(scored.where(won), order)
    # Only rows that are the same in every column can lie beyond the number wanted.
    winners = winners.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return winners.select(*columns).union(scored.where(~won).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def drawn_documents(docs: DataFrame, ranks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The whole rows of ``docs`` that ``resample`` has drawn."""
    return docs.join(ranks.where("rank is not null").select(id_col), id_col, "left_semi")
