"""Shards of equal size by histogram sort: count exact bytes below probe keys, refine, exchange once."""

from __future__ import annotations

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.sources.workspace import materialize

SHARDS = 16
TOLERANCE = 0.001
PART_BYTES = 128 << 20
FIRST_BITS, MORE_BITS, KEY_BITS = 12, 10, 64
SLICES = 64


class Bin(NamedTuple):
    """Rows whose sort key begins with the ``bits`` bits ``prefix``."""

    prefix: int
    bits: int
    size: int
    rows: int

    @property
    def low(self) -> int:
        """The smallest key of the bin, as an unsigned number."""
        return (self.prefix % (1 << self.bits)) << (KEY_BITS - self.bits)


def _sort_key(id_col: str, text_col: str) -> Column:
    """The upper half hashes the text, the lower half the id."""
    upper = F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).bitwiseAND(F.lit(-1 << 32))
    lower = F.xxhash64(F.col(id_col), F.lit(1)).bitwiseAND(F.lit((1 << 32) - 1))
    return upper.bitwiseOR(lower)


def size_and_checksum(text_col: str = "text") -> tuple[Column, Column]:
    """``size``, the bytes of a row's text plus one, and ``text_crc32``. A null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, size, checksum and sort key."""
    return docs.select(F.col(id_col), *size_and_checksum(text_col), _sort_key(id_col, text_col).alias("sort_key"))


def _counts(keyed: DataFrame, bits: int) -> list[Bin]:
    """Exact bytes and rows between neighbouring probes, which are ``bits`` bits long."""
    prefix = F.shiftright("sort_key", KEY_BITS - bits)
    found = keyed.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return [Bin(r["prefix"], bits, r["size"], r["n"]) for r in found.collect()]


def histogram(keyed: DataFrame, shards: int, tolerance: float) -> list[Bin]:
    """Bins in key order, each so small that a boundary beside it is as near as is asked for.

    The first probes lie evenly over all keys. Bins that hold more than ``tolerance`` of a shard's
    bytes are counted again with more probes inside them, until none is left that can be split.
    At most ``shards / tolerance`` bins can be that large, which bounds every list kept here.
    """
    bits, done = FIRST_BITS, []
    bins = _counts(keyed, bits)
    most = max(1.0, sum(b.size for b in bins) / shards * tolerance)
    while True:
        large = [b for b in bins if b.size > most and b.rows > 1 and bits < KEY_BITS]
        split = {b.prefix for b in large}
        done += [b for b in bins if b.prefix not in split]
        if not large:
            return sorted(done, key=lambda b: b.low)
        inside = keyed.sparkSession.createDataFrame([(b.prefix,) for b in large], "prefix long")
        rest = keyed.join(F.broadcast(inside), F.shiftright("sort_key", KEY_BITS - bits) == F.col("prefix"), "left_semi")
        bits = min(KEY_BITS, bits + MORE_BITS)
        bins = _counts(rest, bits)


def _signed(key: int) -> int:
    return key - (1 << KEY_BITS) if key >> (KEY_BITS - 1) else key


def splitters(bins: list[Bin], shards: int, part_bytes: int) -> list[tuple[int, int, int]]:
    """Parts as (first key, shard, rows of the shard before the part), in key order.

    A shard begins at the bin boundary that is nearest to its equal share of the bytes. A shard is
    cut into parts of about ``part_bytes``, and into ``SLICES`` at least, which are numbered apart.
    """
    below = [0]
    for b in bins:
        below.append(below[-1] + b.size)
    total, starts = below[-1], []
    for k in range(shards):
        i = bisect_right(below, k * total / shards) - 1
        near = i + 1 if i + 1 < len(below) and below[i + 1] - k * total / shards < k * total / shards - below[i] else i
        starts.append(max(near, starts[-1] if starts else 0))
    cut = min(part_bytes, total / shards / SLICES)
    parts: list[tuple[int, int, int]] = []
    for k, start in enumerate(starts):
        rows, filled = 0, cut
        for b in bins[start:starts[k + 1] if k + 1 < shards else len(bins)]:
            if filled >= cut:
                parts.append((b.low, k, rows))
                filled = 0
            rows, filled = rows + b.rows, filled + b.size
    return parts


def _index(keyed: DataFrame, shards: int, tolerance: float, part_bytes: int) -> DataFrame:
    """Which keys belong to which part and shard: a small table, without rows if ``keyed`` has none."""
    parts = splitters(histogram(keyed, shards, tolerance), shards, part_bytes)
    lows = [low for low, _, _ in parts]
    # Which part holds a key depends on its first bits alone, but for bins that were split further.
    spans = [(p, bisect_right(lows, p << (KEY_BITS - FIRST_BITS)) - 1,
              bisect_right(lows, ((p + 1) << (KEY_BITS - FIRST_BITS)) - 1)) for p in range(1 << FIRST_BITS)]
    return keyed.sparkSession.createDataFrame(
        [(_signed(p << (KEY_BITS - FIRST_BITS)) >> (KEY_BITS - FIRST_BITS), i, _signed(lows[i]) if i > first else None,
          _signed(lows[i + 1]) if i + 1 < last else None, *parts[i][1:])
         for p, first, last in spans for i in range(max(first, 0), last)],
        "prefix long, part int, low long, high long, shard int, before long")


def _placed(rows: DataFrame, index: DataFrame, id_col: str) -> DataFrame:
    """``rows``, which have a sort key, with ``shard``, ``part`` and ``slot``, exchanged once and in slot order."""
    key = F.col("sort_key")
    found = rows.join(F.broadcast(index), (F.shiftright(key, KEY_BITS - FIRST_BITS) == F.col("prefix"))
                      & (F.col("low").isNull() | (key >= F.col("low")))
                      & (F.col("high").isNull() | (key < F.col("high"))))
    return found.selectExpr(
        *(f"`{c}`" for c in rows.columns), "shard", "part",
        f"before + row_number() over (partition by shard, part order by sort_key, `{id_col}`) - 1 as slot")


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  tolerance: float = TOLERANCE, part_bytes: int = PART_BYTES) -> DataFrame:
    """Id, ``size``, ``text_crc32``, ``shard``, ``part`` and ``slot`` of every row.

    A row's size is the bytes of its text plus one. All shards get nearly the same number of bytes:
    a boundary is off by ``tolerance`` of a shard or by half a row, whichever is more. Shards are
    ranges of a hash of text and id, so equal texts lie side by side, mostly in one shard; only a
    group of copies that is larger than the tolerance can be cut by a boundary. ``slot`` numbers
    the rows of a shard from 0 without gaps, in that order.

    A null text is empty. Rows of one text and id (repeated rows, or null ids) stay together.
    An empty table gives no rows. Other columns are ignored.
    """
    keyed = materialize(_keyed(docs, id_col, text_col))
    return _placed(keyed, _index(keyed, shards, tolerance, part_bytes), id_col).drop("sort_key")


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                 tolerance: float = TOLERANCE, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write every row to the shard that ``assign_shards`` gives it; returns the rows as written.

    ``folder`` gets a sub-folder ``shard=`` for each shard, with files in slot order. The rows keep
    all their columns and get ``slot`` and ``shard``, in place of columns of these names. Only sort
    keys and sizes are read to find the boundaries; whole rows are exchanged once. Ids may be null
    or repeated.
    """
    index = _index(materialize(_keyed(docs, id_col, text_col).select("size", "sort_key")), shards, tolerance, part_bytes)
    kept = docs.drop("shard", "slot")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"), F.col(id_col).alias("id"),
                       _sort_key(id_col, text_col).alias("sort_key"))
    _placed(rows, index, "id").select("row.*", "slot", "shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(kept.schema.add("slot", "long").add("shard", "integer")).parquet(folder)
