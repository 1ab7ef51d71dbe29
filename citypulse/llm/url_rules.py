"""Allow and block rules for URLs, all matched at once by a bit-parallel wildcard automaton."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ROWS_AT_ONCE = 2048


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        # '#' can't occur in a host or a path, so it keeps the two parts of the rule apart.
        return f"*.{self.host}#{self.path}*"


class GlobAutomaton:
    """Shift-And over many patterns; ``*`` in a pattern stands for any bytes.

    Each pattern takes one bit for its start and one for each byte that is not ``*``.
    The bits of all patterns lie side by side in 64-bit words, so one step of shifts
    and masks moves every pattern over a byte; a ``*`` lets the bit before it stay set.
    """

    def __init__(self, globs: Sequence[str]):
        takes: list[int] = []
        stays: list[bool] = []
        starts, self.ends = [], []
        for glob in globs:
            starts.append(len(takes))
            takes.append(-1)
            stays.append(False)
            for byte in glob.encode():
                if byte == ord("*"):
                    stays[-1] = True
                else:
                    takes.append(byte)
                    stays.append(False)
            self.ends.append(len(takes) - 1)
        self.words = max(1, -(-len(takes) // 64))
        self.on_byte = np.zeros((256, self.words), np.uint64)
        for bit, byte in enumerate(takes):
            if byte >= 0:
                self.on_byte[byte] |= self._mask([bit])
        self.start = self._mask(starts)
        self.stay = self._mask([bit for bit, loop in enumerate(stays) if loop])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row for each text and a column for each pattern: does it match the whole text?"""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        at = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        ascending = lengths[order][::-1]
        for i in range(int(lengths.max(initial=0))):
            running = len(texts) - int(np.searchsorted(ascending, i, side="right"))
            now = state[:running]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:running] = (moved & self.on_byte[data[at[:running] + i]]) | (now & self.stay)
        found = np.empty((len(texts), len(self.ends)), bool)
        for k, bit in enumerate(self.ends):
            found[order, k] = (state[:, bit // 64] >> np.uint64(bit % 64)) & one
        return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path goes on from there up to ``?``, ``#`` or the end. Among the rules that
    fit, the longest wins, then the first given. A URL that no rule fits gets ``default`` and a
    null rule. A null URL or one without ``://`` has an empty host and path, which no rule fits.
    Repeated rows are judged each; other columns are ignored.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    globs = [r.glob for r in ranked]

    @F.pandas_udf("int")
    def deciding(canonical: pd.Series) -> pd.Series:
        automaton = GlobAutomaton(globs)
        texts = [t.encode() for t in canonical]
        out = np.full(len(texts), len(globs), np.int32)
        for i in range(0, len(texts), _ROWS_AT_ONCE):
            found = automaton.matches(texts[i:i + _ROWS_AT_ONCE])
            if globs:
                out[i:i + len(found)] = np.where(found.any(axis=1), found.argmax(axis=1), len(globs))
        return pd.Series(out)

    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col),
                         F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER).alias("host"),
                         F.regexp_extract(url, _URL, 2).alias("path"))
    canonical = F.concat(F.lit("."), F.col("host"), F.lit("#"), F.col("path"))
    names = F.array(*[F.lit(r.name) for r in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked], F.lit(default))
    return (parts.withColumn("found", deciding(canonical))
            .select(id_col, "host", "path", names[F.col("found")].alias("rule"),
                    verdicts[F.col("found")].alias("verdict")))
