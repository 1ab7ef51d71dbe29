"""Language identification by prediction by partial matching: who would write this text shortest?

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the counts of the bytes
that follow. A byte is coded in the longest context that has seen it; every context passed over on
the way down costs an escape (method C: as likely as the context has different followers). The
counts are frozen after training, so the code length of a text is a plain sum over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.text_bytes import byte_runs

ORDER = 3
#: About so many documents of each language are learned from.
TRAINING_DOCS = 1500
UNKNOWN = "und"
_RUN_BYTES = 1 << 20
_SPACE = 32

#: Bytes as they are modelled: A-Z lower-cased, all other ASCII but a-z as a space.
_PLAIN = np.full(256, _SPACE, np.uint8)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def _plain(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to model, with single spaces, and where each text now begins."""
    plain = _PLAIN[data]
    space = plain == _SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    first = starts[:-1][starts[:-1] < starts[1:]]
    keep[first] = True
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def _grams(plain: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``ORDER`` + 1, the numbers spelled by the byte strings within texts."""
    gram = plain.astype(np.int64)
    for length in range(1, ORDER + 2):
        if length > 1:
            gram = (gram[:-1] << 8) | plain[length - 1:]
        inside = np.ones(len(gram), bool)
        for back in range(1, length):
            cut = starts[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(gram))]] = False
        yield length, gram[inside]


class ContextTrees:
    """The trees of all languages, laid over each other: one node for each byte string seen in any."""

    def __init__(self, counts: dict[tuple[int, int], np.ndarray], languages: list[str]):
        """``counts``: by length and number of a byte string, how often each language has it."""
        self.languages = languages
        width = len(languages)
        levels = [sorted(g for n, g in counts if n == length) for length in range(1, ORDER + 2)]
        levels[0] = list(range(256))
        node = {(length, g): i for i, (length, g) in enumerate(
            ((n, g) for n, level in enumerate(levels, 1) for g in level), 1)}
        inner = 1 + sum(map(len, levels[:-1]))
        self.child = np.zeros((inner, 256), np.int32)
        #: Bits that an escape from a string as context costs, and bits for its last byte after the others.
        self.escape = np.zeros((inner, width), np.float32)
        self.cost = np.zeros((len(node) + 1, width), np.float32)
        seen, kinds = np.zeros((inner, width)), np.zeros((inner, width))
        none = np.zeros(width)
        for (length, gram), i in node.items():
            if length > 1:
                parent = node[length - 1, gram >> 8]
                self.child[parent, gram & 255] = i
                own = counts[length, gram]
                seen[parent] += own
                kinds[parent] += own > 0
        with np.errstate(divide="ignore", invalid="ignore"):
            self.escape[:] = np.where(seen > 0, np.log2((seen + kinds) / kinds), 0)
        top = [counts.get((1, b), none) for b in range(256)]
        total, different = np.sum(top, axis=0), np.sum([t > 0 for t in top], axis=0)
        for (length, gram), i in node.items():
            own = counts.get((length, gram), none)
            if length == 1:
                context, ways, shorter = total, different, np.log2(total + different) - np.log2(different) + 8
            else:
                parent = node[length - 1, gram >> 8]
                context, ways = seen[parent], kinds[parent]
                shorter = self.escape[parent] + self.cost[node[length - 1, gram & ((1 << 8 * (length - 1)) - 1)]]
            self.cost[i] = np.where(own > 0, np.log2(np.maximum(context + ways, 1) / np.maximum(own, 1)), shorter)

    def code_lengths(self, plain: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits that each language takes for each text, contexts starting anew with every text."""
        nodes = [plain.astype(np.int32) + 1]
        for length in range(2, ORDER + 2):
            longer = np.zeros(len(plain), np.int32)
            longer[1:] = self.child[nodes[-1][:-1], plain[1:]]
            for after in range(length - 1):
                at = starts[:-1] + after
                longer[at[at < starts[1:]]] = 0
            nodes.append(longer)
        bits = self.cost[nodes[-1]]
        missing = np.flatnonzero(nodes[-1] == 0)
        begins = np.zeros(len(plain), bool)
        begins[starts[:-1][starts[:-1] < starts[1:]]] = True
        for shorter in reversed(nodes[:-1]):
            # What is here unseen has been coded in a shorter context, after an escape from the longer one.
            context = np.where(begins[missing], 0, shorter[missing - 1])
            bits[missing] += self.escape[context] + self.cost[shorter[missing]]
            missing = missing[shorter[missing] == 0]
        filled = starts[:-1] < starts[1:]
        out = np.zeros((len(starts) - 1, len(self.languages)))
        if filled.any():
            out[filled] = np.add.reduceat(bits, starts[:-1][filled], axis=0, dtype=np.float64)
        return out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          training_docs: int = TRAINING_DOCS) -> ContextTrees:
    """Learn every language that ``lang_col`` names, from about ``training_docs`` whole texts of each.

    The texts are chosen by a hash of their id. Rows without language or text teach nothing.
    """
    known = docs.select(docs[f"`{id_col}`"].alias("id"), docs[f"`{lang_col}`"].alias("lang"), docs[f"`{text_col}`"].alias("text"))
    known = known.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees({}, [])
    shares = known.sparkSession.createDataFrame(
        [(lang, min(1.0, training_docs / n), i) for i, (lang, n) in enumerate(sorted(sizes.items()))],
        "_lang string, _share double, _number int")
    chosen = (known.join(F.broadcast(shares), F.col("lang") == F.col("_lang"))
              .where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000)
              .select("_number", "text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for number in np.unique(numbers):
                texts = batch.column(1).filter(pa.array(numbers == number))
                for _, _, data, starts in byte_runs(texts, 4 * _RUN_BYTES):
                    for length, grams in _grams(*_plain(data, starts)):
                        found, n = np.unique(grams, return_counts=True)
                        yield pa.RecordBatch.from_pydict({
                            "number": pa.array(np.full(len(found), number, np.int32)),
                            "length": pa.array(np.full(len(found), length, np.int32)), "gram": found, "n": n})

    totals = (chosen.mapInArrow(count, "number int, length int, gram long, n long")
              .groupBy("length", "gram", "number").agg(F.sum("n").alias("n")).toArrow())
    counts: dict[tuple[int, int], np.ndarray] = {}
    for length, gram, number, n in zip(*(c.to_pylist() for c in totals.columns), strict=True):
        counts.setdefault((length, gram), np.zeros(len(languages)))[number] = n
    return ContextTrees(counts, languages)


def _predicted(texts: pa.Array, trees: ContextTrees) -> tuple[np.ndarray, np.ndarray]:
    """Number of the language (-1: unknown) and score of every text."""
    run_bytes = max(1 << 16, 4 * _RUN_BYTES // max(1, len(trees.languages)))
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    for first, last, data, starts in byte_runs(texts, run_bytes) if trees.languages else ():
        letters = np.concatenate([[0], np.cumsum((_PLAIN[data] != _SPACE) & (data < 128))])[starts]
        spoken = letters[1:] > letters[:-1]
        for i in np.flatnonzero(~spoken & (starts[1:] > starts[:-1])):
            spoken[i] = any(map(str.isalpha, texts[first + int(i)].as_py()))
        bits = trees.code_lengths(*_plain(data, starts))
        shortest = bits.argmin(axis=1)
        more = bits - bits[np.arange(len(bits)), shortest][:, None]
        best[first:last] = np.where(spoken, shortest, -1)
        score[first:last] = np.where(spoken, 1 / np.exp2(-more).sum(axis=1), 0)
    return best, score


def identify(docs: DataFrame, trees: ContextTrees, text_col: str = "text", keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score``, from the whole text alone.

    The predicted language is the one with the shortest code; the score is its probability if all
    languages were equally frequent. Null texts and texts without any letter are ``und`` with score
    0, as is every text if no language was learned. Other columns are ignored.
    """
    kept = list(keep)
    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    names = np.array([*trees.languages, UNKNOWN], object)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _predicted(batch.column(len(kept)), trees)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(names[best], pa.string()), pa.array(score)],
                                             names=[*kept, "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)


def certainty(trees: ContextTrees, text: Column) -> Column:
    """The score that ``identify`` gives ``text``, 0 if unknown; only the text itself passes through Python."""
    return F.arrow_udf(lambda texts: pa.array(_predicted(texts, trees)[1]), "double")(text)
