import hashlib
import math
import random
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from citypulse.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _features(text, longest=1):
    words = WORD.findall(_lower(text))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _brute(docs, target, percent, least_words, longest=1, buckets=importance.BUCKETS):
    """The definition, one document after the other."""
    number = lambda f: crc32(f.encode()) % buckets
    count = lambda texts: [number(f) for t in texts for f in _features(t, longest)]
    own, wanted = count(t for _, t in docs), count(target)
    gain = lambda b: math.floor(1000 * math.log((wanted.count(b) + 1) * (len(own) + buckets)
                                                / ((own.count(b) + 1) * (len(wanted) + buckets))))
    rows = []
    for i, text in docs:
        features = _features(text, longest)
        weight = sum(gain(number(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{importance.SEED}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([i, len(features), weight, score, len(_features(text))])
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_definition(spark, longest):
    rnd = random.Random(2)
    words = ["Alpha", "beta", "épsilon", "ÉTÉ", "x1", "2", "the", "of", "KK"]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 12))) + rnd.choice(["", "...", "-x", "\n"])) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "!?")]
    target = ["the alpha of the x1", "beta", None]
    found = importance.resample(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("taken")).withColumn("a.b", F.lit(1)),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=4, longest_run=longest)
    assert sorted(tuple(r) for r in found.collect()) == _brute(docs, target, 30, 4, longest)


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d"
    rows = [(1, text)] * 7 + [(None, text)] * 2 + [(2, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance.resample(docs, docs.limit(0), percent=50, least_words=4)
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == [1, 2, 3, 4, 5]
    assert found.count() == 10
    assert importance.resample(docs.limit(0), docs).collect() == []


@pytest.mark.parametrize("k", [1, 2, 499, 500, 777, 1000])
def test_kth_key(spark, k):
    rows = spark.range(1000).select((F.col("id") % 37).alias("a"), (F.col("id") % 10).alias("b"))
    ordered = sorted((i % 37, i % 10) for i in range(1000))
    assert tuple(importance.kth_key(rows, ["a", "b"], k, pivots=3)) == ordered[k - 1]
    assert importance.kth_key(rows, ["a", "b"], 1001) is None


def test_drawn_documents_are_whole_rows(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 30, "kept") for i in range(40)], "doc_id long, text string, more string")
    ranks = importance.resample(docs, docs.where("doc_id < 4"), percent=25)
    assert sorted(r["rank"] for r in ranks.collect() if r["rank"]) == list(range(1, 11))
    assert importance.drawn_documents(docs, ranks).where("more = 'kept' and text like 'w%'").count() == 10
