"""Near-duplicate documents: an exact Jaccard join over word shingles.

If two sets are similar enough, they share a token among the first few of each under *any* order
of all tokens, and few other tokens come before the first that they share. Documents are first
grouped by what they share so early under one order. Within a group, a
pair is compared only if it passes the same test under every further order too. All orders begin
with the shingles that hold a rare word, so neither common phrases nor lines that many documents
share bring documents together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.graph import connected_components
from citypulse.llm.text_bytes import byte_runs
from citypulse.sources.workspace import materialize

SHINGLE_WORDS = 5
PERCENT = 80
ORDERS = 3
BLOCK_SETS = 1000
#: So many words are told apart by their frequency, which only decides how fast the join is, not what it finds.
FREQUENT_WORDS = 1_000_000
#: So many tokens, at most, are looked through at a time for those that several sets have.
PART_TOKENS = 2_000_000
#: Tokens are told apart by so many of their 8 bytes while groups form. Two that look alike only make a group larger.
_TOKEN_BYTES = 5
#: So many texts are cut up at a time, as their shingles take more memory than they do.
_TEXTS = 1000
_IN_BATCH = 2
_RUN_BYTES = 1 << 17
_COLUMNS = 4096
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))

_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well spread 64-bit numbers from any, another way for each seed."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@cache
def _run_powers(base: np.uint64) -> np.ndarray:
    return _powers(base, 2 * _RUN_BYTES)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2 to the 64."""
    found = np.full(count, base)
    found[:1] = 1
    return np.cumprod(found, out=found)


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z lower-cased, and where each text begins among them."""
    solid = np.concatenate([[False], ~_SPACE[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    begins = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    size = len(data) + 1
    powers, inverse = ((_run_powers(b)[:size] if size <= 2 * _RUN_BYTES else _powers(b, size)) for b in (_BASE, _BACK))
    sums = np.zeros(size, np.uint64)
    np.cumsum(_LOWER[data] * powers[:-1], out=sums[1:])
    return _mixed((sums[ends] - sums[begins]) * inverse[begins]), np.searchsorted(begins, starts)


class Shingler:
    """Cuts texts into sets of shingles of ``words`` words, each with the rank of its rarest word.

    ``common`` holds the hashes of frequent words, sorted, and ``ranks`` their places by rising
    frequency, from 1; all other words have rank 0.
    """

    def __init__(self, words: int, common: np.ndarray | None = None, ranks: np.ndarray | None = None):
        self.words = words
        self.common = np.zeros(0, np.uint64) if common is None else common
        self.ranks = np.zeros(0, np.uint64) if ranks is None else ranks

    def _rank(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.zeros(len(hashes), np.uint64)
        near = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        return np.where(self.common[near] == hashes, self.ranks[near], np.uint64(0))

    def sets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its sorted distinct shingles, as 64-bit hashes, and their ranks.

        A text of fewer words, but not none, has them all as one shingle.
        """
        for _, _, data, starts in byte_runs(texts, _RUN_BYTES):
            hashes, at = _word_hashes(data, starts)
            rank = self._rank(hashes)
            size = max(0, len(hashes) - self.words + 1)
            joined, rarest = np.zeros(size, np.uint64), rank[:size]
            for i in range(self.words):
                joined = _mixed(joined * _BASE + hashes[i:i + size])
                rarest = np.minimum(rarest, rank[i:i + size])
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                if b - a >= self.words:
                    tokens, first = np.unique(joined[a:b - self.words + 1], return_index=True)
                    yield tokens, rarest[a:b - self.words + 1][first]
                else:
                    one = np.zeros(min(1, b - a), np.uint64)
                    for h in hashes[a:b]:
                        one = _mixed(one * _BASE + h)
                    yield one, np.zeros(len(one), np.uint64)


def _few_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for start in range(0, len(batch), _TEXTS):
            yield batch.slice(start, _TEXTS)


def _first_tokens(tokens: np.ndarray, ranks: np.ndarray, percent: int, order: int) -> np.ndarray:
    """The tokens of a set one of which any set with ``percent`` similarity must share under this order, in this order."""
    count = len(tokens) + percent * len(tokens) // -100 + 1
    place = (ranks << np.uint64(40)) | (_mixed(tokens, order + 1) >> np.uint64(24))
    first = np.argpartition(place, count - 1)[:count] if count < len(tokens) else np.arange(len(tokens))
    return tokens[first[np.argsort(place[first])]]


def _lateness(count: int, size: int, percent: int) -> np.ndarray:
    """How late each of the first ``count`` tokens of a set comes, rounded down.

    All tokens before the first that two sets share are missing in the other set. Sets of a and b
    tokens with ``percent`` similarity differ in at most (100 - percent) / (100 + percent) * (a + b).
    So the latenesses of the first token that they share add up to 0 at most.
    """
    late = np.arange(count) - (100 - percent) / (100 + percent) * size
    with np.errstate(over="ignore"):  # beyond the range of the type nothing is ruled out
        return np.nextafter(late.astype(np.float16), np.float16(-np.inf))


def _set_key(tokens: np.ndarray) -> int:
    """One number for equal sets; two different ones share it with a probability of 2 to the -64."""
    total = _mixed(tokens, 99).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(_mixed(np.array([total]), 98).view(np.int64)[0])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each pair of sets shares."""
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    useful = often > 1
    number = np.cumsum(useful) - 1
    row, column = row[useful[column]], number[column[useful[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(useful.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        part = np.zeros((len(sets), min(_COLUMNS, int(useful.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def similar_pairs(sets: list[tuple[np.ndarray, np.ndarray]], percent: int) -> np.ndarray:
    """Which pairs of a ``Shingler``'s sets have at least ``percent`` similarity, as a symmetric matrix."""
    sizes = np.array([len(tokens) for tokens, _ in sets])
    likely = 100 * np.minimum(sizes, sizes[:, None]) >= percent * np.maximum(sizes, sizes[:, None])
    np.fill_diagonal(likely, False)
    for order in range(ORDERS):
        rows = np.flatnonzero(likely.any(axis=1))
        if not len(rows):
            return likely
        likely[np.ix_(rows, rows)] &= _shared(
            [_first_tokens(*sets[i], percent, order) for i in rows]) > 0
    rows = np.flatnonzero(likely.any(axis=1))
    if len(rows):
        common = _shared([sets[i][0] for i in rows]).astype(np.int64)
        union = sizes[rows] + sizes[rows][:, None] - common
        likely[np.ix_(rows, rows)] &= 100 * common >= percent * union
    return likely


def _bands(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Bands of size: sets can only be similar enough if they lie in the same or in neighbouring ones."""
    step = 1.001 * max(math.log(100 / percent), 1e-6)
    return np.floor(np.round(np.log(np.maximum(sizes, 1)) / step, 9)).astype(np.int32)


def _dealt(sets: list[tuple[np.ndarray, np.ndarray]], percent: int, parts: int) -> Iterator[dict]:
    """The first tokens of distinct sets, dealt over ``parts``: for each part the sets with tokens in it, and these tokens."""
    unique = {_set_key(tokens): (tokens, ranks) for tokens, ranks in sets if len(tokens)}
    if not unique:
        return
    keys = np.fromiter(unique, np.int64, len(unique))
    sizes = [len(tokens) for tokens, _ in unique.values()]
    bands = _bands(np.array(sizes), percent)
    first = [_first_tokens(*s, percent, 0) for s in unique.values()]
    tokens, owner = np.concatenate(first), np.repeat(np.arange(len(first)), [len(f) for f in first])
    late = np.concatenate([_lateness(len(f), size, percent) for f, size in zip(first, sizes, strict=True)])
    part = (tokens % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    tokens, owner, late, part = tokens[order], owner[order], late[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        having, counts = np.unique(owner[a:b], return_counts=True)
        yield {"part": int(part[a]), "keys": keys[having].tobytes(), "bands": bands[having].tobytes(),
               "counts": counts.astype(np.int32).tobytes(), "late": late[a:b].tobytes(),
               "tokens": tokens[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES].tobytes()}


def _meeting(part: pa.Table) -> pa.Table:
    """Sets of one part that share a token within a window of two bands, each with the set that has it earliest.

    A token that comes too late even for that set is too late for all others, and brings none of
    them together. Every set stands in two windows. A window's upper band is left to the next window if no set of
    the lower one has the token.
    """
    read = lambda name, kind: np.frombuffer(b"".join(part.column(name).to_pylist()), kind)
    counts = read("counts", np.int32)
    keys, bands = np.repeat(read("keys", np.int64), counts), np.repeat(read("bands", np.int32), counts)
    tokens = np.zeros((len(keys), 8), np.uint8)
    tokens[:, :_TOKEN_BYTES] = read("tokens", np.uint8).reshape(-1, _TOKEN_BYTES)
    tokens, late = tokens.view("<u8").ravel(), read("late", np.float16)
    order = np.argsort(tokens)
    same = np.diff(tokens[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    keys, bands, tokens, late = (np.concatenate([x[order]] * 2) for x in (keys, bands, tokens, late.astype(np.float32)))
    windows = bands - np.repeat(np.array([0, 1], np.int32), len(order))
    order = np.lexsort((keys, late, windows, tokens))
    keys, bands, tokens, windows, late = keys[order], bands[order], tokens[order], windows[order], late[order]
    begins = np.flatnonzero(np.append(True, (np.diff(tokens) != 0) | (np.diff(windows) != 0))[:len(keys)])
    sizes = np.diff(begins, append=len(keys))
    lowest = np.repeat(np.minimum.reduceat(bands, begins) if len(begins) else bands, sizes)
    earliest = np.repeat(keys[begins], sizes)
    useful = (keys != earliest) & (lowest == windows) & (late + np.repeat(late[begins], sizes) <= 0)
    return pa.table({"set_key": keys[useful], "earliest": earliest[useful], "window": windows[useful]}).group_by(
        ["set_key", "earliest", "window"]).aggregate([])


def _perhaps_among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that every id of the one column ``ids`` passes and few others do, so that most rows needn't be exchanged."""
    size = 1 << max(15, (16 * ids.count()).bit_length())
    place = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(size)) + 1
    at = place(ids[ids.columns[0]])
    found = ids.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for bucket, own in zip(found.column("bucket").to_pylist(), found.column("bits").to_pylist(), strict=True):
        bits[bucket - 1] = np.frombuffer(own, np.uint8)
    bits = bits.ravel()

    def known(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False) - 1
        return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda c: F.arrow_udf(known, "boolean")(place(c))


def _shingler(docs: DataFrame, words: int) -> Shingler:
    """A shingler that knows the most frequent words of all documents."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [np.unique(np.concatenate([np.zeros(0, np.uint64), *(
                _word_hashes(data, starts)[0] for _, _, data, starts in byte_runs(few.column(0), _RUN_BYTES))]),
                return_counts=True) for few in _few_texts([batch])]
            found, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in counted)]), return_inverse=True)
            n = np.bincount(at, np.concatenate([np.zeros(0), *(c for _, c in counted)]), len(found))
            often = n >= _IN_BATCH
            yield pa.RecordBatch.from_pydict({"word": found[often].view(np.int64), "n": n[often].astype(np.int64)})

    found = (docs.select("_text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow())
    common = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(common)
    return Shingler(words, common[order], (len(common) - order).astype(np.uint64))


def find_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """For every document ``n_shingles``, ``n_links`` and ``component_id``.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent``
    percent of what they have together. ``component_id`` is the smallest id that links lead to from
    the document, its own included; ``n_links`` counts the documents it is linked with. Equal sets
    are compared once for all copies.

    Texts without words, and null ones, have no shingles and no links. Rows without an id are left
    out. Repeated rows count as copies of each other. Other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    shingler = _shingler(texts, words)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            sets = [*shingler.sets(batch.column(1))]
            sizes = np.array([len(s) for s, _ in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array([_set_key(s) if len(s) else None for s, _ in sets], pa.int64()),
                 pa.array(_bands(sizes, percent))], names=["id", "n_shingles", "set_key", "band"])

    described = materialize(texts.mapInArrow(describe, "id long, n_shingles long, set_key long, band int"))
    tokens = described.agg(F.sum(F.col("n_shingles") * (100 - percent) / 100 + 1)).first()[0] or 0
    parts = 1 + int(tokens) // PART_TOKENS

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            if rows := [*_dealt([*shingler.sets(batch.column(0))], percent, parts)]:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "bands", "counts", "late", "tokens"))]))

    # The texts are cut up once more here, as storing all tokens would take far more disk than time.
    meeting = (texts.select("_text").mapInArrow(deal, "part int, keys binary, bands binary, counts binary, late binary, tokens binary")
               .groupBy("part").applyInArrow(_meeting, "set_key long, earliest long, window int"))
    groups = connected_components(meeting.select(
        F.xxhash64("set_key", "window").alias("u"), F.xxhash64("earliest", "window").alias("v")))

    # Groups are cut into blocks, and each pair of blocks makes a cell. Small groups share cells.
    copies = described.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.max("band").alias("band"))
    windows = F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("window")
    placed = materialize(copies.select("*", windows).withColumn("node", F.xxhash64("set_key", "window")).join(groups, "node")
                         .select("set_key", "root", "first_id", "copies", (F.col("band") == F.col("window")).alias("low")))
    sizes = materialize(placed.groupBy("root").agg(F.count(F.lit(1)).alias("size")))
    small = sizes.where(F.col("size") <= BLOCK_SETS).agg(F.sum("size")).first()[0] or 0
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    members = (placed.join(sizes, "root")
               .withColumn("block", F.pmod(F.xxhash64("set_key"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("set_key", "root", "low", "first_id", "copies", "block",
                       F.when(F.col("size") <= BLOCK_SETS, F.pmod(F.xxhash64("root"), F.lit(1 + small // BLOCK_SETS)))
                       .otherwise(F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")))
                       .alias("cell"), (F.col("block") != F.col("other")).alias("across")))

    def compare(cell: pa.Table) -> pa.Table:
        known: dict[int, dict[int, tuple]] = {}
        names = zip(*(cell.column(c).to_pylist() for c in ("root", "set_key", "copies", "block", "low")), strict=True)
        for (root, key, *rest), own in zip(names, shingler.sets(cell.column("_text")), strict=True):
            if len(own[0]) and _set_key(own[0]) == key:  # else another text under the same id
                known.setdefault(root, {})[key] = own, *rest
        across = len(cell) > 0 and cell.column("across")[0].as_py()
        out: list[tuple[int, int, int]] = []
        for found in known.values():
            keys = [*found]
            sets, n, block, low = zip(*found.values(), strict=True)
            linked = similar_pairs([*sets], percent)
            linked &= np.array(low) | np.array(low)[:, None]  # two of the upper band meet in the next window
            if across:
                linked &= np.array(block) != np.array(block)[:, None]
            label, before = np.arange(len(keys)), None
            while before is None or (label != before).any():
                before = label
                label = np.minimum(label, np.where(linked, label, len(keys)).min(axis=1))
            links = linked @ np.array(n)
            out += [(keys[i], keys[label[i]], int(links[i])) for i in np.flatnonzero(links)]
        return pa.table({c: pa.array([o[i] for o in out], pa.int64()) for i, c in enumerate(("u", "v", "links"))})

    needed = _perhaps_among(placed.select("first_id").distinct())
    links = materialize(members.join(texts.where(needed(F.col("_id"))), F.col("first_id") == F.col("_id")).select(
        "cell", "root", "low", "set_key", "copies", "block", "across", "_text")
        .groupBy("cell").applyInArrow(compare, "u long, v long, links long"))
    components = connected_components(links.select("u", "v"))
    partners = links.groupBy("u").agg(F.sum("links").alias("links"))
    whole = (copies.join(components, copies["set_key"] == F.col("node"), "left").join(partners, copies["set_key"] == F.col("u"), "left")
             .select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = whole.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = whole.join(smallest, "root").select("set_key", "n_links", "component_id")
    return described.select("id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows without an id stay, and so do all rows that repeat the id that stays.
    """
    groups = find_groups(docs, id_col=id_col, **options)
    others = materialize(groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_copy")).distinct())
    doubtful = _perhaps_among(others)(docs[id_col])
    return docs.where(~doubtful).unionAll(docs.where(doubtful).join(others, docs[id_col] == others["_copy"], "left_anti"))
