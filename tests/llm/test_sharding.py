import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq

from citypulse.llm.reports import document_shards
from citypulse.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, slot string, size string"


def placed(spark, rows, shards=16):
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)
    return assign_shards(docs, shards=shards).collect()


def test_equal_bytes_whole_rows_and_gapless_slots(spark):
    rnd = random.Random(1)
    rows = [(i, "é" * rnd.choice([0, 10, 200, 900])) for i in range(4000)]
    rows += [(10_000 + i, "the same text again and again") for i in range(6000)] + [(99_999, None)]
    out, texts = placed(spark, rows), dict(rows)
    assert sorted(r["doc_id"] for r in out) == sorted(texts)
    shards = {}
    for r in out:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        shards.setdefault(r["shard"], []).append(r)
    assert sorted(shards) == list(range(16))
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * 1801
    for s in shards.values():
        assert sorted(r["slot"] for r in s) == list(range(len(s)))


def test_small_groups_of_copies_stay_whole(spark):
    out = placed(spark, [(i, f"text {i // 5} " * 50) for i in range(5000)], shards=4)
    where = {}
    for r in out:
        where.setdefault(r["doc_id"] // 5, set()).add(r["shard"])
    assert sum(len(s) > 1 for s in where.values()) <= 3


def test_few_repeated_and_no_rows(spark):
    assert placed(spark, []) == []
    assert [r["slot"] for r in placed(spark, [(5, "a")])] == [0]
    out = placed(spark, [(None, None)] * 3 + [(1, "b")] * 3)
    assert len({(r["shard"], r["slot"]) for r in out}) == len(out) == 6


def test_written_shards_hold_every_row(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string")
    write_shards(docs, f"{scratch}/out", shards=4)
    back = spark.read.parquet(f"{scratch}/out")
    assert back.select("doc_id", "text").exceptAll(docs).count() == 0 and back.count() == 500
    assert back.select("shard").distinct().count() == 4


def test_written_rows_are_whole_and_in_their_places(spark, scratch):
    rows = [(i if i % 9 else None, f"text {i % 400} " * (i % 5) or None, "old") for i in range(2000)] + [(1, "twice", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    back = write_shards(docs, f"{scratch}/out", shards=4)
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.drop("slot").collect()))
    by_shard = {}
    for r in back.select("shard", "slot").collect():
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(by_shard) == [0, 1, 2, 3]
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    known = lambda found: sorted(map(tuple, found.where("doc_id > 1").select("doc_id", "shard", "slot").collect()))
    assert known(back) == known(assign_shards(docs, shards=4))
    for file in Path(scratch, "out").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)
    assert write_shards(docs.limit(0), f"{scratch}/none").collect() == []


def test_document_shards_are_those_written(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(300)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = document_shards(spark, scratch)
    assert found.count() == 300 and found.inputFiles() and all("/shard=" in f for f in found.inputFiles())
