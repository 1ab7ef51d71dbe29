"""Byte-pair encoding and decoding by an automaton over tokens that is compiled from the merges."""

from __future__ import annotations

import functools
import json
import math
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
_END = " "  # stands for WORD_END inside the automaton; words have no spaces
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SHORT = (3, 2, 1)
_SPACES = regex.compile(r"\s+")
_ROWS_AT_ONCE = 256
#: Words whose encoding a worker remembers, and as many arcs; each takes about 200 bytes.
REMEMBERED_WORDS = 120_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeAutomaton:
    """States are tokens, and an arc leads from a token to each one that may come after it.

    At first only single letters have arcs, each to all others. The merges are then taken in their
    order. The gadget of a merge ``a b`` adds a state for the joined token in place of the path
    through ``a`` and ``b``, and removes every arc over which ``a`` and ``b`` would meet while both
    are still whole. What is left spells each word in one way only: the way in which the merges,
    applied in order, would have joined it.

    The removed arcs aren't listed. For every state are kept the tokens on its left and right edge
    with the merges between which each of them is whole; whether an arc is left follows from the
    edges of its ends, and is looked up in a table once it is known.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        own = {self._inner(t): i for t, i in vocab.items()}
        self.after: dict[int, dict[int, int]] = {}
        self.left: dict[int, list[tuple[int, float, float]]] = {}
        self.right: dict[int, list[tuple[int, float, float]]] = {}
        self.ids: dict[str, int] = {}
        self.sizes: dict[int, int] = {}
        self.arcs: dict[int, bool] = {}
        for text, i in own.items():
            if len(text.removesuffix(_END)) == 1:
                self.left[i] = self.right[i] = [(i, -1, math.inf)]
                self._add_state(text, i)
        for rank, (a, b) in enumerate(merges):
            a, b = self._inner(a), self._inner(b)
            x, y, joined = own[a], own[b], own[a + b]
            self.after.setdefault(x, {}).setdefault(y, rank)
            if x in self.left and y in self.left and joined not in self.left and self._first_merge(x, y) == rank:
                self.left[joined] = [(joined, rank, math.inf)] + [(t, s, min(e, rank)) for t, s, e in self.left[x]]
                self.right[joined] = [(joined, rank, math.inf)] + [(t, s, min(e, rank)) for t, s, e in self.right[y]]
                self._add_state(a + b, joined)
        #: How long the tokens are that begin with the same letters, the longest first: six letters or more, and fewer.
        self.long: dict[str, tuple[int, ...]] = {}
        self.short: dict[str, tuple[int, ...]] = {}
        for text in sorted(self.ids, key=len, reverse=True):
            table, start = (self.long, text[:6]) if len(text) > 5 else (self.short, text[:4])
            if len(text) > 3 and len(text) not in table.get(start, ()):
                table[start] = (*table.get(start, ()), len(text))
        self.short = {start: own + _SHORT for start, own in self.short.items()}
        #: For each token the next shorter one that it begins with, or -1.
        self.shorter = {i: next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
                        for text, i in self.ids.items()}

    @staticmethod
    def _inner(token: str) -> str:
        return token.removesuffix(WORD_END) + _END if token.endswith(WORD_END) and token != WORD_END else token

    def _add_state(self, text: str, i: int) -> None:
        self.ids[text] = i
        self.sizes[i] = len(text)

    def _first_merge(self, u: int, v: int) -> float:
        """The first merge that joins the end of ``u`` with the start of ``v``; infinite if none does.

        Equal merges are done from left to right: over the border before they are inside ``v``, but
        inside ``u`` before over the border.
        """
        first = math.inf
        for x, made, gone in self.right[u]:
            ranks = self.after.get(x)
            if ranks:
                for y, made_y, gone_y in self.left[v]:
                    r = ranks.get(y, math.inf)
                    if r < first and made < r < gone and made_y < r <= gone_y:
                        first = r
        return first

    def _arc(self, u: int, v: int) -> bool:
        key = u << 32 | v
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= REMEMBERED_WORDS:
                self.arcs.clear()
            known = self.arcs[key] = self._first_merge(u, v) == math.inf
        return known

    def _longest(self, word: str, at: int) -> int:
        """The longest token that the rest of the word begins with; -1 if only the end mark is left."""
        ids = self.ids
        start = word[at:at + 6]
        if start in self.long:
            for length in self.long[start]:
                token = ids.get(word[at:at + length])
                if token is not None:
                    return token
        for length in self.short.get(start[:4], _SHORT):
            token = ids.get(word[at:at + length])
            if token is not None:
                return token
        return -1

    def encode(self, letters: str) -> list[int]:
        """The tokens of a word, given in the vocabulary's letters without its end mark.

        From each state the longest arc is tried first. Where the rest can't be spelled from there,
        which the states found dead tell, the next shorter one follows.
        """
        word = letters + _END
        token = self.ids.get(word)
        if token is not None:
            return [token]
        arcs, sizes, size = self.arcs, self.sizes, len(word)
        token, path, dead = self._longest(word, 0), [], set()
        at, last = 0, -1
        while True:
            while token >= 0:
                if last < 0 or ((known := arcs.get(last << 32 | token)) is None and self._arc(last, token)) or known:
                    end = at + sizes[token]
                    if not dead or (end, token) not in dead:
                        break
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                if end == size:
                    return path
                at, last = end, token
                token = self._longest(word, at)
            else:
                dead.add((at, last))
                token = path.pop()
                at -= sizes[token]
                last = path[-1] if path else -1
                token = self.shorter[token]


class Tokenizer:
    """Encodes and decodes texts as a ``tokenizers`` file of this kind says.

    The kind is byte-level BPE with word ends over normalised (NFC), lower-cased text, which is
    split by the file's own pattern. Any other settings raise ValueError. Characters are letters,
    digits or symbols as the installed Unicode tables say; the newest letters can differ by library.
    """

    def __init__(self, config: str):
        spec = json.loads(config)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splitting = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (steps != _NORMALIZERS or spec["model"]["end_of_word_suffix"] != WORD_END or spec["decoder"]
                or [s.get("type") for s in splitting] != ["Split", "ByteLevel"]):
            raise ValueError("this tokenizer file has settings that are not supported")
        self.pattern = regex.compile(splitting[0]["pattern"]["Regex"])
        vocab = spec["model"]["vocab"]
        self.automaton = MergeAutomaton(vocab, [tuple(m) for m in spec["model"]["merges"]])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.labels = {i: t for t, i in (vocab | self.added).items()}
        self.letters = _byte_letters()
        #: What was encoded lately. Full tables become the old ones, from which only what is met again is kept.
        self.chunks: dict[str, bytes] = {}
        self.old_chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.old_words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            found = self.old_words.get(word)
            if found is None:
                # Printable ASCII stands for itself.
                letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
                found = array("I", self.automaton.encode(letters)).tobytes()
            if len(self.words) >= REMEMBERED_WORDS // 2:
                self.old_words, self.words = self.words, {}
            self.words[word] = found
        return found

    def _chunk(self, chunk: str) -> bytes:
        """Tokens of text without white space. No word of the split pattern goes over white space."""
        found = self.chunks.get(chunk)
        if found is None:
            found = self.old_chunks.get(chunk)
            if found is None:
                plain = chunk.lower()
                if not chunk.isascii():
                    # Letters are lowered one by one, so a last sigma is lowered like any other.
                    plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
                found = self._word(plain) if plain.isascii() and plain.isalpha() else b"".join(
                    map(self._word, self.pattern.findall(plain)))
            if len(self.chunks) >= REMEMBERED_WORDS // 4:
                self.old_chunks, self.chunks = self.chunks, {}
            self.chunks[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if self.specials and "<|" in text:
            parts = self.specials.split(text)
            return b"".join(array("I", [self.added[p]]).tobytes() if i % 2 else self._plain(p)
                            for i, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self._chunk, _SPACES.split(text)))

    def decode(self, ids: bytes) -> str:
        """The labels of all tokens, special ones included, with spaces between them."""
        return " ".join(map(self.labels.__getitem__, array("I", ids)))


@functools.lru_cache(maxsize=1)
def _compiled(config: str) -> Tokenizer:
    return Tokenizer(config)


def tokenize(docs: DataFrame, config: str, text_col: str = "text", keep: Iterable[str] = ("doc_id",),
             decoded: bool = False) -> DataFrame:
    """The columns ``keep`` of every row with ``token_ids``: little-endian unsigned 32-bit numbers.

    ``config`` is the content of the tokenizer's JSON file. ``decoded`` adds the text that the ids
    spell. Null and empty texts have no tokens. Other columns are ignored.
    """
    kept = list(keep)
    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    schema = rows.drop("_text").schema.add("token_ids", "binary")
    names = [*kept, "token_ids"]
    if decoded:
        schema, names = schema.add("decoded", "string"), [*names, "decoded"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _compiled(config)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                ids = [tokenizer.encode(t.as_py() or "") for t in part.column(len(kept))]
                columns = [*part.columns[:len(kept)], pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(tokenizer.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(encode, schema)


def decode_tokens(ids: Column, config: str) -> Column:
    """The text that a column of ``token_ids`` spells; empty for null or no tokens."""
    @F.pandas_udf("string")
    def decode(tokens: pd.Series) -> pd.Series:
        return tokens.map(_compiled(config).decode)

    return decode(F.coalesce(ids, F.lit(b"")))
