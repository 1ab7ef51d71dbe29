import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypulse.llm import quality

SPACES = "[^\x20\x09-\x0d]+"


def _brute(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows, by the definition."""
    words = re.findall(SPACES, text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    hit = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(SPACES, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit))


def test_counts_equal_the_definition():
    rnd = random.Random(4)
    for _ in range(600):
        pool = rnd.choices(["a", "bé", "#c|", " x", "日本", "w"], k=rnd.randint(1, 4))
        text = "".join(rnd.choice(pool) + rnd.choice([" ", " ", "\n", "\t", "\r\n", "  "]) for _ in range(rnd.randint(0, 60)))
        assert quality.count_text(text.encode())[:5] == _brute(text)


def _documents(n, seed=0):
    rnd = random.Random(seed)
    words = "the of and a in to was on with by river stone garden window morning letter answer people".split()
    return [" ".join(rnd.choice(words) for _ in range(rnd.randint(30, 200))).capitalize() + "." for _ in range(n)]


def test_outliers_of_each_group_are_rejected(spark):
    clean = [(i, t, "en", "a" if i % 2 else "b") for i, t in enumerate(_documents(800))]
    # Made up for this test: documents in capitals and with marks behind every word.
    loud = [(1000 + i, t.upper().replace(" ", "!! "), "en", "a") for i, t in enumerate(_documents(90, 1))]
    docs = spark.createDataFrame(clean + loud, "doc_id long, text string, lang string, source string").withColumn(
        "pool", F.lit("clash")).withColumn("x0", F.lit("clash")).withColumn("a.b", F.lit(0))
    found = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert len(found) == 890
    assert all(found[i]["kept"] for i, *_ in clean)
    assert not any(found[i]["kept"] or found[i]["base_failed"] for i, *_ in loud)


def test_estimates_ignore_a_fifth_of_outliers(spark):
    rng = np.random.default_rng(3)
    middle, mix = np.arange(5.0), rng.normal(size=(5, 5)) / 3
    rows = np.concatenate([middle + rng.normal(size=(4000, 5)) @ mix.T, 9 + rng.normal(size=(1000, 5)) / 9])
    figures = spark.createDataFrame([(7, *map(float, r)) for r in rows], "pool long, " + ", ".join(f"x{i} double" for i in range(5)))
    found = quality.robust_estimates(figures).first()
    assert np.abs(np.array(found["middle"]) - middle).max() < 0.15
    inverse = np.zeros((5, 5))
    for value, (i, j) in zip(found["inverse"], quality._PAIRS, strict=True):
        inverse[i, j] = inverse[j, i] = value
    true = mix @ mix.T
    away = rows[:4000] - np.array(found["middle"])
    got, wanted = (np.einsum("ni,ij,nj->n", away, m, away) for m in (inverse, np.linalg.inv(true)))
    assert 0.6 < np.median(got) / np.median(wanted) < 1.5


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string"
    rows = [(1, None, None, None), (2, "", "en", None), (3, "one two", None, "a"), (3, "one two", None, "a"),
            (None, " ".join(map(str, range(40))), None, None), (5, "a b c d e f g h " * 5, "en", "a")]
    found = [tuple(r) for r in quality.judge_documents(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, 0, 0, 0, 0, True, None, False), (2, 0, 0, 0, 0, 0, True, None, False), (3, 2, 6, 0, 0, 0, True, None, False),
        (3, 2, 6, 0, 0, 0, True, None, False), (None, 40, 70, 0, 0, 0, False, None, True),
        (5, 40, 40, 0, 0, 40, True, None, False)], key=str)
    assert quality.judge_documents(spark.createDataFrame([], schema)).collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    return quality.judge_documents(docs).join(labels, "doc_id").where("not base_failed").toPandas()


def test_labelled_documents(labelled):
    assert labelled[labelled.quality == 1].kept.mean() > 0.99
    assert labelled[labelled.quality == 0].kept.mean() < 0.05
