"""Quality rules for documents: plain limits first, then robust outliers of their kind.

What is usual differs by language and source, so the second rule learns it from the documents
themselves: a few figures a word (its length, capitals, punctuation, words said again at once, line
breaks) form a vector for each document, and the minimum covariance determinant gives the middle and
spread of the three quarters of a group that lie closest together. Junk can't pull these towards
itself. A document far outside in the Mahalanobis distance is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.sources.workspace import materialize

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
#: Groups with fewer documents are judged together with others of their language.
LEAST_GROUP = 200
#: Share of a group that the estimates rest on.
CORE_SHARE = 0.75
#: How rarely a document of a normally distributed group would be rejected.
REJECTED_SHARE = 1e-12
#: A document counts as if it had so many more words with the usual figures, so that few words prove little.
_USUAL_WORDS = 60
_MOST_STEPS = 30
_BINS = 16

_SPACES = b" \t\n\v\f\r"
_WORD = re.compile(rb"[^ \t\n\v\f\r]+")
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FIGURES = ("word_chars", "n_capitals", "n_marks", "n_said_again", "n_breaks")
_OTHER = tuple(f for f in _FIGURES if f not in COUNTS)
_PAIRS = [(i, j) for i in range(len(_FIGURES)) for j in range(i, len(_FIGURES))]
_rng = np.random.default_rng(8)
_FACTORS = _rng.integers(1 << 62, size=WINDOW) * 2 + 1


def _having(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def _repeated(words: np.ndarray) -> int:
    """How many words lie in windows that occur twice or more; words are given by 64-bit hashes."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = words[:n] * _FACTORS[0]
    for i in range(1, WINDOW):
        windows += words[i:n + i] * _FACTORS[i]
    order = np.argsort(windows)
    same = np.flatnonzero(np.diff(windows[order]) == 0)
    if not len(same):
        return 0
    change = np.zeros(len(words) + 1, np.int32)
    twice = np.zeros(n, bool)
    twice[order[same]] = twice[order[same + 1]] = True
    change[:n] += twice
    change[WINDOW:] -= twice
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def count_text(text: bytes) -> tuple[int, ...]:
    """The figures ``COUNTS`` and then the others of ``_FIGURES`` of a whole UTF-8 text."""
    words = np.fromiter(map(hash, map(itemgetter(0), _WORD.finditer(text))), np.int64)
    again = np.zeros(len(words), bool)
    for back in range(1, min(WINDOW, len(words))):
        again[back:] |= words[back:] == words[:-back]
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip():
            seen.add(line)
    return (len(words), len(text.translate(None, _SPACES + _CONTINUED)), _having(text, _SYMBOLS), repeated_lines,
            _repeated(words), _having(text, _CAPITALS), _having(text, _MARKS), int(again.sum()), text.count(b"\n"))


def _counted(docs: DataFrame, keys: list[Column], text_col: str) -> DataFrame:
    """``keys`` of every row with the counts of its text."""
    rows = docs.select(*keys, docs[f"`{text_col}`"].cast("string").alias("text"))
    names = [c for c in rows.columns if c != "text"]
    schema = reduce(lambda s, c: s.add(c, "long"), (*COUNTS, *_OTHER), rows.drop("text").schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_text((t.as_py() or "").encode()) for t in batch.column(len(names))]
            table = np.array(found, np.int64).reshape(-1, len(COUNTS) + len(_OTHER))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *map(pa.array, table.T)], names=schema.names)

    return rows.mapInArrow(count, schema)


def _kinds(usable: DataFrame) -> DataFrame:
    """Every language and source with the ``pool`` of documents it is judged with, and their usual figures a word.

    A source with too few documents in a language joins the other small ones of that language; if
    these are too few together, they join the small rest of all languages. A pool that is still
    too small is left out.
    """
    sums = (*_FIGURES, "n_words")
    kinds = usable.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in sums])
    alone = F.col("n") >= LEAST_GROUP
    together = F.sum(F.when(~alone, F.col("n"))).over(Window.partitionBy("lang")) >= LEAST_GROUP
    kinds = kinds.withColumn("pool", F.when(alone, F.xxhash64(F.lit("source"), "lang", "source"))
                             .when(together, F.xxhash64(F.lit("language"), "lang")).otherwise(0))
    pools = kinds.groupBy("pool").agg(F.sum("n").alias("n"), *[
        ((F.sum(c) + 1) / F.sum("n_words")).alias(f"usual{i}") for i, c in enumerate(_FIGURES)])
    return kinds.select("lang", "source", "pool").join(pools.where(F.col("n") >= LEAST_GROUP).drop("n"), "pool")


def _with_kind(counted: DataFrame, kinds: DataFrame, how: str) -> DataFrame:
    """Every document with its kind and its vector ``x0, x1 ...``: logarithms of figures a word."""
    both = counted.join(kinds, counted["lang"].eqNullSafe(kinds["lang"]) & counted["source"].eqNullSafe(kinds["source"]),
                        how).drop(kinds["lang"]).drop(kinds["source"])
    return both.withColumns({
        f"x{i}": F.log((F.col(c) + _USUAL_WORDS * F.col(f"usual{i}")) / (F.col("n_words") + _USUAL_WORDS))
        for i, c in enumerate(_FIGURES)})


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x0 ...`` from ``middle`` under ``inverse``."""
    away = [F.col(f"x{i}") - F.col("middle")[i] for i in range(len(_FIGURES))]
    return sum(away[i] * away[j] * F.col("inverse")[k] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS))


_ESTIMATE = "pool long, start int, middle array<double>, inverse array<double>, size double, unit double"


def _estimate(pool: int, start: int, middle: np.ndarray, spread: np.ndarray, unit: float = 1.0) -> dict:
    """A row of estimates; figures that don't vary get a little spread, so that the inverse exists."""
    spread = spread + np.eye(len(middle)) * 1e-6
    inverse = np.linalg.inv(spread)
    return {"pool": pool, "start": start, "middle": middle.tolist(), "inverse": [float(inverse[i, j]) for i, j in _PAIRS],
            "size": float(np.linalg.slogdet(spread)[1]), "unit": unit}


def _moments(columns: list[Column]) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)],
            *[F.sum(columns[i] * columns[j]).alias(f"q{i}_{j}") for i, j in _PAIRS]]


def _middle_and_spread(weights: np.ndarray, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance from weighted sums of ``_moments``."""
    total = float(weights @ rows["n"])
    mean = np.array([weights @ rows[f"s{i}"] for i in range(len(_FIGURES))]) / total
    spread = np.zeros((len(mean), len(mean)))
    for i, j in _PAIRS:
        spread[i, j] = spread[j, i] = weights @ rows[f"q{i}_{j}"] / total - mean[i] * mean[j]
    return mean, spread


def _first_estimates(figures: DataFrame) -> DataFrame:
    """Two starts for each group: plain moments, and those of directions from the medians, where nothing weighs much."""
    xs = [F.col(f"x{i}") for i in range(len(_FIGURES))]
    medians = figures.groupBy("pool").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(xs)])
    away = [x - F.col(f"m{i}") for i, x in enumerate(xs)]
    length = F.greatest(F.sqrt(sum(a * a for a in away)), F.lit(1e-9))
    sums = figures.join(medians, "pool").groupBy("pool", *[f"m{i}" for i in range(len(xs))])
    plain = sums.agg(*_moments(away)).withColumn("start", F.lit(0))
    signs = sums.agg(*_moments([a / length for a in away])).withColumn("start", F.lit(1))

    def estimate(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for at in range(len(batch)):
                row = batch.iloc[at:at + 1]
                middle = row[[f"m{i}" for i in range(len(_FIGURES))]].to_numpy(float)[0]
                mean, spread = _middle_and_spread(np.ones(1), row)
                found.append(_estimate(int(row["pool"].iloc[0]), int(row["start"].iloc[0]),
                                       middle + (mean if row["start"].iloc[0] == 0 else 0), spread))
            yield pd.DataFrame(found, columns=["pool", "start", "middle", "inverse", "size", "unit"])

    return plain.unionByName(signs).mapInPandas(estimate, _ESTIMATE)


def _concentrate(rows: pd.DataFrame) -> pd.DataFrame:
    """From sums by distance to the moments of the closest ``CORE_SHARE`` of the group."""
    rows = rows.sort_values("bin")
    n = rows["n"].to_numpy(float)
    before = np.cumsum(n) - n
    weights = np.clip((CORE_SHARE * n.sum() - before) / n, 0, 1)
    mean, spread = _middle_and_spread(weights, rows)
    half = int(np.searchsorted(before + n, n.sum() / 2))
    median = 2 ** ((rows["bin"].iloc[half] + (n.sum() / 2 - before[half]) / n[half]) / _BINS)
    first = rows.iloc[0]
    found = _estimate(int(first["pool"]), int(first["start"]), np.array(first["middle"]) + mean, spread, float(median))
    return pd.DataFrame([found])


def chi_square(share: float, degrees: int) -> float:
    """The value that a chi-square variable exceeds with probability ``share``, after Wilson and Hilferty."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part - NormalDist().inv_cdf(share) * part ** 0.5) ** 3


def robust_estimates(figures: DataFrame) -> DataFrame:
    """Minimum covariance determinant of every group: pool, middle, inverse (of the scaled covariance).

    Each step takes the closest part of a group under the last estimate and estimates anew from
    it, which never makes the determinant larger. Rows are only summed up by group and distance,
    so a group can be as large as it likes. The steps end when no determinant falls any more.
    """
    now, last = materialize(_first_estimates(figures)), None
    for _ in range(_MOST_STEPS):
        away = [F.col(f"x{i}") - F.col("middle")[i] for i in range(len(_FIGURES))]
        near = F.greatest(F.least(_distance(), F.lit(2.0 ** 60)), F.lit(2.0 ** -20))
        sums = (figures.join(now.select("pool", "start", "middle", "inverse"), "pool")
                .groupBy("pool", "start", "middle", F.floor(F.log2(near) * _BINS).alias("bin")).agg(*_moments(away)))
        now = materialize(sums.groupBy("pool", "start").applyInPandas(_concentrate, _ESTIMATE))
        size = now.agg(F.sum("size")).first()[0]
        if size is None or last is not None and last - size < 1e-3:
            break
        last = size
    # "unit" is the median distance under the estimate before, which hardly differs at the end.
    best = now.groupBy("pool").agg(F.min_by(F.struct("middle", "inverse", "unit"), F.struct("size", "start")).alias("e"))
    scale = chi_square(0.5, len(_FIGURES)) / F.col("e.unit")
    return best.select("pool", "e.middle", F.transform("e.inverse", lambda v: v * scale).alias("inverse"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Counts and verdict for every row: the id, ``COUNTS``, base_failed, distance and kept.

    A document fails at once with fewer than ``LEAST_WORDS`` words, or if more than
    ``MOST_REPEATED_PERCENT`` percent of its words lie in repeated windows. All others are compared
    with those of their language and source; ``distance`` is the squared Mahalanobis distance over
    its limit, so above 1 a document is rejected. Null texts count as empty; null languages and
    sources form groups of their own; repeated rows are judged one by one. If there are too few
    documents to learn from (``LEAST_GROUP``), only the first rule holds and distance is null.
    """
    named = ((id_col, "id"), (lang_col, "lang"), (source_col, "source"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = materialize(_counted(docs, [docs[f"`{c}`"].alias(name) for c, name in named], text_col)
                          .withColumn("base_failed", failed))
    usable = counted.where("not base_failed")
    kinds = materialize(_kinds(usable))
    vectors = [f"x{i}" for i in range(len(_FIGURES))]
    estimates = robust_estimates(materialize(_with_kind(usable, kinds, "inner").select("pool", *vectors)))
    limit = chi_square(REJECTED_SHARE, len(_FIGURES))
    return _with_kind(counted, kinds.join(estimates, "pool"), "left").select(
        F.col("id").alias(id_col), *COUNTS, "base_failed",
        F.when(~F.col("base_failed"), _distance() / limit).alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= 1))
