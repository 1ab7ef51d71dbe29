"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

All words of the examples count. What a word weighs is its TF-IDF times how surely it is more
frequent in one class than in the other, so that a single insult in a long text isn't lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: At most so many labelled examples of each class are learned from.
EXAMPLES = 3000
NEIGHBOURS = 15
THRESHOLD = 0.7
_BLOCK = 64
#: A term that more than one in so many examples has keeps a weight for every example, 0 where it is missing.
_OFTEN = 16
#: Frequent terms that could add no more than this to a cosine, taken together, are bounded before they are read.
_BOUNDED = 0.1
_WORDS = re.compile(r"[^\W\d_]+")

Vector = tuple[np.ndarray, np.ndarray]
#: How often terms occur in a text, by their number, or as one array of numbers and one of how often.
Counts = dict[int, float] | tuple[np.ndarray, np.ndarray]


def _arrays(counts: Counts) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(counts, tuple):
        return counts
    return np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), float, len(counts))


def _numbers(terms: pa.Array) -> dict[str, int]:
    return {t: i for i, t in enumerate(terms.to_pylist())}


def _evidence(counts: list[np.ndarray], labels: np.ndarray, terms: int) -> np.ndarray:
    """Squared z-value of each term: how surely its share of toxic examples differs from that of the others."""
    sizes = [int((labels == c).sum()) for c in (0, 1)]
    if not all(sizes):
        return np.ones(terms)
    having = [np.bincount(np.concatenate([t for t, c in zip(counts, labels, strict=True) if c == label]), minlength=terms)
              for label in (0, 1)]
    share = (having[0] + having[1]) / sum(sizes)
    spread = share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])
    return (having[1] / sizes[1] - having[0] / sizes[0]) ** 2 / np.maximum(spread, 1e-12)


def _within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in all the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class ExampleIndex:
    """Labelled examples as unit vectors of terms, in blocks that know their largest weights."""

    def __init__(self, terms: dict[str, float], examples: list[tuple[int, float, int, Counts]]):
        """``terms``: inverse document frequencies. ``examples``: id, weight of its class, label, term counts."""
        self.idf = np.array(list(terms.values()), float)
        self.number = {t: i for i, t in enumerate(terms)}
        known = [_arrays(counts)[0] for *_, counts in examples]
        self.weights = self.idf * _evidence(known, np.array([e[2] for e in examples], int), len(terms))
        vectors = [(self.vector(counts), key, share, label) for key, share, label, counts in examples]
        empty = [(share, label) for v, _, share, label in vectors if not len(v[0])]
        everyone = [(share, label) for _, _, share, label in vectors]
        self.prior = self._rate(everyone, 0.0)
        #: Share of toxic ones among examples without any term.
        self.silent = self._rate(empty, self.prior)
        # Examples with the same strongest term come to lie in the same blocks.
        told = sorted(((int(v[0][v[1].argmax()]), key, share, label, v) for v, key, share, label in vectors if len(v[0])),
                      key=lambda t: t[:4])
        self.ids = np.array([t[1] for t in told], np.int64)
        self.shares = np.array([t[2] for t in told])
        self.labels = np.array([t[3] for t in told])
        # By rare term: the examples that have it, in order, and its weights in them.
        found = np.concatenate([np.zeros(0, np.int64), *(t[4][0] for t in told)])
        weights = np.concatenate([np.zeros(0), *(t[4][1] for t in told)]).astype(np.float32)
        having = np.repeat(np.arange(len(told)), [len(t[4][0]) for t in told])
        often = np.bincount(found, minlength=len(terms)) * _OFTEN > len(told)
        rare = np.flatnonzero(~often[found])
        rare = rare[np.argsort(found[rare], kind="stable")]
        self.having, self.strength = having[rare].astype(np.int32), weights[rare]
        self.lists = np.searchsorted(found[rare], np.arange(len(terms) + 1))
        #: The row of each frequent term in ``dense``, which holds its weights by block and example; -1 for rare terms.
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        self.dense = np.zeros((int(often.sum()), -(-len(told) // _BLOCK), _BLOCK), np.float32)
        frequent = np.flatnonzero(often[found])
        self.dense[self.row[found[frequent]], having[frequent] // _BLOCK, having[frequent] % _BLOCK] = weights[frequent]
        self.most = self.dense.max(axis=2, initial=0)
        self.peak = self.most.max(axis=1, initial=0)
        self._calibrate(told)

    @staticmethod
    def _rate(found: list[tuple[float, int]], prior: float) -> float:
        total = sum(share for share, _ in found)
        return (sum(share * label for share, label in found) + prior) / (total + 1)

    def __getstate__(self) -> dict:
        # As one Arrow array the words take a fraction of the memory that pickling each of them does.
        return vars(self) | {"number": pa.array([*self.number], pa.string())}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, number=_numbers(state["number"]))

    def vector(self, counts: Counts) -> Vector:
        """Unit vector of term counts: the terms that weigh anything, and their weights."""
        terms, often = _arrays(counts)
        weights = (1 + np.log(often)) * self.weights[terms]
        told = weights > 0
        return terms[told], weights[told] / np.sqrt((weights * weights).sum() or 1)

    def counts(self, text: str) -> dict[int, float]:
        """How often the known terms occur in the whole text."""
        number = self.number.get
        return {t: n for w, n in Counter(_WORDS.findall(text.lower())).items() if (t := number(w)) is not None}

    def _read(self, rows: np.ndarray, weights: np.ndarray, blocks: np.ndarray | slice) -> np.ndarray:
        """What the frequent terms in ``rows`` add to the cosines of the examples in ``blocks``."""
        part = self.dense[rows] if isinstance(blocks, slice) else self.dense[rows[:, None], blocks]
        return (weights @ part.reshape(len(rows), part.shape[1] * _BLOCK)).reshape(part.shape[1:])

    def nearest(self, vector: Vector, k: int = NEIGHBOURS, without: int = -1) -> list[tuple[float, int]]:
        """The ``k`` examples with the largest cosine above 0, as (cosine, example), the first given first on ties.

        Rare terms and the weightiest frequent ones are looked up first. What the other terms could
        add is bounded by their largest weights in each block. They are read only in the blocks that
        could still hold one of the ``k`` nearest by that bound.
        """
        terms, weights = vector
        if not len(terms) or not len(self.ids):
            return []
        row = self.row[terms]
        rare = row < 0
        starts = self.lists[terms[rare]]
        sizes = self.lists[terms[rare] + 1] - starts
        at = _within(starts, sizes)
        cosines = np.bincount(self.having[at], self.strength[at] * np.repeat(weights[rare], sizes),
                              self.most.shape[1] * _BLOCK).reshape(-1, _BLOCK)
        rows, asked = row[~rare], weights[~rare].astype(np.float32)
        could = asked * self.peak[rows]
        order = np.argsort(could)
        split = int(np.searchsorted(np.cumsum(could[order]), _BOUNDED, side="right"))
        later, now = order[:split], order[split:]
        cosines = cosines + self._read(rows[now], asked[now], slice(None))
        if without >= 0:
            cosines[without // _BLOCK, without % _BLOCK] = -np.inf
        near = np.arange(len(cosines))
        if len(later):
            least = np.partition(cosines, -k, axis=None)[-k] if k < cosines.size else 0.0
            bounds = cosines.max(axis=1) + asked[later] @ self.most[rows[later]]
            near = np.flatnonzero(bounds >= max(0.0, least) - 1e-6)
            cosines = cosines[near] + self._read(rows[later], asked[later], near)
        cosines = cosines.ravel()
        least = np.partition(cosines, -k)[-k] if k < len(cosines) else 0.0
        best = np.flatnonzero((cosines > 0) & (cosines >= least))
        best = best[np.argsort(-cosines[best], kind="stable")][:k]
        return [(float(cosines[i]), int(near[i // _BLOCK]) * _BLOCK + int(i % _BLOCK)) for i in best]

    def _vote(self, found: list[tuple[float, int]]) -> float:
        """Share of toxic neighbours, nearer ones counting more, drawn to the prior if they are far away."""
        force = [(cosine * cosine * self.shares[i], self.labels[i]) for cosine, i in found]
        return (sum(f for f, label in force if label) + 0.1 * self.prior) / (sum(f for f, _ in force) + 0.1)

    def _calibrate(self, told: list[tuple]) -> None:
        """Fit rising steps from votes to the share that is toxic, each example voted on by the others."""
        votes = sorted((self._vote(self.nearest(v, without=i)), share, label)
                       for i, (_, _, share, label, v) in enumerate(told))
        steps: list[list[float]] = []
        for vote, share, label in votes:
            steps.append([vote * share, share * label, share])
            while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
                last = steps.pop()
                steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
        self.votes = np.array([0.0, *(s[0] / s[2] for s in steps), 1.0])
        rates = [(s[1] + 0.1 * self.prior) / (s[2] + 0.1) for s in steps]
        self.rates = np.array([rates[0] if rates else self.prior, *rates, rates[-1] if rates else self.prior])

    def score(self, text: str) -> tuple[float, list[dict]]:
        """Probability of being toxic, and the examples that speak for or against it."""
        vector = self.vector(self.counts(text))
        found = self.nearest(vector)
        if not found:
            return self.silent, []
        score = float(np.clip(np.interp(self._vote(found), self.votes, self.rates), 0, 1))
        return score, [{"example": int(self.ids[i]), "cosine": c, "label": int(self.labels[i])} for c, i in found]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", examples: int = EXAMPLES) -> ExampleIndex:
    """Learn from at most ``examples`` labelled texts of each class, chosen by a hash of their id.

    All words of these texts are terms. What a term weighs depends on how many of all documents have
    it, labelled or not, and on the classes of the examples that do. Null labels and null texts teach
    nothing. Without examples every text gets the same score, 0.
    """
    docs = docs.select(docs[f"`{id_col}`"].alias("_doc"), docs[f"`{text_col}`"].alias("_text"))
    known = labels.select(labels[f"`{id_col}`"].alias("_id"), labels[f"`{label_col}`"].cast("int").alias("_label")).where(
        F.col("_label").isin(0, 1) & F.col("_id").isNotNull())
    sizes = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [known.where(F.col("_label") == c).orderBy(F.xxhash64("_id"), "_id").limit(examples) for c in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), F.col("_doc") == F.col("_id")).where(
        F.col("_text").isNotNull()).select("_id", "_label", "_text")

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(_WORDS.findall(t.as_py().lower())) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(1).cast(pa.int32()),
                 pa.array([list(f) for f in found], pa.list_(pa.string())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))],
                names=["id", "label", "words", "counts"])

    rows = sample.mapInArrow(words, "id long, label int, words array<string>, counts array<int>").toArrow()
    # Terms are numbered within Arrow, as a dict of counts for every text would take many times the memory.
    ids, classes, own, often = (c.combine_chunks() for c in rows.columns)
    del rows
    if not len(ids):
        return ExampleIndex({}, [])
    cuts = own.offsets.to_numpy()[1:-1] - own.offsets[0].as_py()
    numbered, often = own.flatten().dictionary_encode(), often.flatten().to_numpy().astype(float)
    terms = numbered.dictionary
    learned = [*zip(ids.to_pylist(), classes.to_pylist(), zip(
        np.split(numbered.indices.to_numpy(), cuts), np.split(often, cuts), strict=True), strict=True)]
    del own, often, numbered

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _numbers(terms)
        having = np.zeros(len(number) + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for text in batch.column(0):
                found = {number.get(w, -1) for w in set(_WORDS.findall(text.as_py().lower()))}
                having[[*(found - {-1}), -1]] += 1
        seen = np.flatnonzero(having)
        yield pa.RecordBatch.from_pydict({"term": seen.astype(np.int32), "n": having[seen]})

    counted = (docs.where(F.col("_text").isNotNull()).select("_text").mapInArrow(frequencies, "term int, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    having = np.ones(len(terms) + 1)
    having[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    idf = 1 + np.log(having[-1] / having[:-1])
    taught = Counter(label for _, label, _ in learned)
    weight = {c: sizes[c] / taught[c] for c in taught}
    least = min(weight.values())
    return ExampleIndex(dict(zip(terms.to_pylist(), idf.tolist(), strict=True)), [
        (doc, weight[label] / least, label, counts) for doc, label, counts in sorted(learned, key=lambda e: e[:2])])


def score_documents(docs: DataFrame, index: ExampleIndex, text_col: str = "text",
                    keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with ``toxicity`` (0 to 1) and its ``evidence``.

    The evidence lists the nearest examples with their cosine and label. Texts without known
    terms, null and empty ones among them, get the share of toxic ones among such examples, and no
    evidence. Other columns are ignored.
    """
    kept = list(keep)
    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    evidence = pa.list_(pa.struct([("example", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.score(t.as_py() or "") for t in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], evidence)], names=[*kept, "toxicity", "evidence"])

    schema = rows.drop("_text").schema.add("toxicity", "double").add(
        "evidence", ArrayType(StructType().add("example", "long").add("cosine", "double").add("label", "integer")))
    return rows.mapInArrow(score, schema)


def probability(index: ExampleIndex, text: Column) -> Column:
    """How likely ``text`` is toxic, as ``score_documents`` tells it; only the text itself passes through Python."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([index.score(t.as_py() or "")[0] for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text)
