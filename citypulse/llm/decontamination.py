"""Benchmark passages in training documents: found by word windows, then cut out.

Runs on Spark's own expressions only. Both sides are cut into windows of ``WINDOW`` words. A
window of a document can only be one of a benchmark's if the words in its middle are, so documents
are scanned in strides of half a window: each stride asks a broadcast set for one short key, and
only the few that it knows are compared window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Benchmarks of up to this many words are broadcast, which takes about 100 bytes a word.
MAX_BROADCAST_WORDS = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _normal(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, with single spaces between them."""
    return F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _GAP + "+", " "))


def _count(normal: Column) -> Column:
    return F.when(normal == "", 0).otherwise(F.octet_length(normal) - F.octet_length(F.replace(normal, F.lit(" "))) + 1)


def _stride(length: int) -> int:
    return max(1, length // 2)


def _contexts(normal: Column, length: int) -> Column:
    """At every stride, the words of all windows of ``length`` that start before the next one."""
    step = _stride(length)
    pattern = f"(?=((?:[^ ]++ ){{{length - 1}}}[^ ]++(?: [^ ]++){{0,{step - 1}}}))(?:[^ ]++(?: |$)){{{step}}}"
    return F.transform(F.regexp_extract_all(normal, F.lit(pattern), F.lit(1)), lambda found, i: F.struct(
        F.lit(length).alias("length"), (i * step).alias("start"), found.alias("words")))


def _key(words: Column, length: int) -> Column:
    """Hash of the words that every window of a context shares."""
    step = _stride(length)
    shared = words if length == 1 else F.substring_index(F.substring_index(words, " ", 2 * step), " ", -step)
    return F.xxhash64(F.lit(length), shared)


def _by_length(lengths: list[int], length: Column, value) -> Column:
    out = F.lit(0).cast("long")
    for n in lengths:
        out = F.when(length == n, value(n)).otherwise(out)
    return out


def _windows(words: Column, length: Column) -> Column:
    """All windows of ``length`` among the given words, in order."""
    return F.transform(F.array(F.split(words, " ")), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(w, i, length), " ")))[0]


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Every distinct window of the benchmark with its ``length`` and the ids of its ``items``.

    An item with fewer words than a window, but not none, is one window of its own length.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), _normal(F.col(text_col)).alias("words"))
    items = items.where("words <> ''").withColumn("length", F.least(_count(F.col("words")), F.lit(window)))
    return (items.select("item", "length", F.explode(_windows(F.col("words"), F.col("length"))).alias("window"))
            .groupBy("window", "length").agg(F.collect_set("item").alias("items")))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: id, ``text_hash``, ``n_words``, ``hit_words`` and ``items``.

    ``hit_words`` are the positions of the words that lie inside a window of the benchmark, and
    ``items`` the sorted ids of the items that such windows come from. Documents without words, a
    null text included, have none of either. Rows that agree in id and text are judged once. Null
    item ids are not listed, though their words are hit. Other columns are ignored.
    """
    known = benchmark_windows(benchmark, item_col, item_text_col, window)
    seen = known.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()
    lengths = sorted(r["length"] for r in seen)
    small = sum(r["n"] for r in seen) <= MAX_BROADCAST_WORDS
    held = F.broadcast if small else (lambda df: df)

    # The windows of an item, seen as contexts: the shared words sit where the window's start puts them.
    def keys_of(n: int) -> Column:
        step = _stride(n)
        w = F.split("window", " ")
        if n == 1:
            return F.array(F.xxhash64(F.lit(1), F.col("window")))
        return F.array(*[F.xxhash64(F.lit(n), F.array_join(F.slice(w, step - i + 1, step), " ")) for i in range(step)])

    header = F.xxhash64(F.lit(0))
    keys = known.sparkSession.range(1).select(header.alias("key"))
    for n in lengths:
        keys = keys.union(known.where(F.col("length") == n).select(F.explode(keys_of(n)).alias("key")))
    none = known.sparkSession.range(1).select(F.lit("").alias("window"), F.lit(0).alias("length"),
                                              F.array().cast("array<string>").alias("items"))

    # Each document also sends one header row, which carries its word count past the filters.
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        _normal(F.col(text_col)).alias("normal"))
    head = F.array(F.struct(F.lit(0).alias("length"), _count(F.col("normal")).alias("start"), F.lit("").alias("words")))
    scanned = words.select("id", "text_hash", F.explode(
        F.concat(head, *[_contexts(F.col("normal"), n) for n in lengths])).alias("at")).select("id", "text_hash", "at.*")
    key = F.when(F.col("length") == 0, header).otherwise(
        _by_length(lengths, F.col("length"), lambda n: _key(F.col("words"), n)))
    likely = scanned.withColumn("key", key).join(held(keys.distinct()), "key", "left_semi")
    opened = likely.select("id", "text_hash", "length", "start", F.posexplode(
        F.when(F.col("length") == 0, F.array(F.lit(""))).otherwise(_windows(F.col("words"), F.col("length"))))
        .alias("offset", "window"))
    found = opened.join(held(known.union(none.select("window", "length", "items"))), ["window", "length"])
    start = F.col("start") + F.col("offset")
    by_doc = found.groupBy("id", "text_hash").agg(
        F.max(F.when(F.col("length") == 0, F.col("start"))).alias("n_words"),
        F.collect_set(F.when(F.col("length") > 0, F.struct(start.alias("start"), "length"))).alias("spans"),
        F.collect_set("items").alias("item_sets"))
    return by_doc.select(
        F.col("id").alias(id_col), "text_hash", F.col("n_words").cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
            s["start"], s["start"] + s["length"] - 1)))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("item_sets"))).alias("items"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    most_hit: float = 0.5, **options) -> DataFrame:
    """``docs`` without the benchmark's passages: hit words go, each with the gap after it.

    A document of which more than ``most_hit`` of the words are hit goes as a whole. Documents
    without hits stay exactly as they are; columns and their order are kept.
    """
    hits = find_passages(docs, benchmark, id_col, text_col, **options).where(F.size("hit_words") > 0).select(
        F.col(id_col).alias("_hit_id"), F.col("text_hash").alias("_hit_hash"), F.col("hit_words").alias("_hit_words"),
        (F.size("hit_words") > most_hit * F.col("n_words")).alias("_hit_most"))
    text, words, most = docs[text_col], hits["_hit_words"], hits["_hit_most"]
    pieces = F.regexp_extract_all(text, F.lit(f"{_WORD}++{_GAP}*+"), F.lit(0))
    rest = F.concat(F.regexp_extract(text, f"^{_GAP}*+", 0), F.array_join(
        F.filter(pieces, lambda _, i: ~F.array_contains(words, i)), ""))
    joined = docs.join(hits, docs[id_col].eqNullSafe(hits["_hit_id"]) & (F.xxhash64(text) == hits["_hit_hash"]), "left")
    left = F.when(words.isNull(), text).otherwise(rest).alias(text_col)
    return joined.where(~F.coalesce(most, F.lit(False))).select(
        *(left if c == text_col else docs[f"`{c.replace('`', '``')}`"] for c in docs.columns))
