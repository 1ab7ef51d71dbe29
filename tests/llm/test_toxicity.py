import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from citypulse.llm import toxicity
from citypulse.llm.toxicity import ExampleIndex, fit, score_documents


@pytest.mark.parametrize("bounded", [0, 0.03, 0.5])
def test_nearest_examples_are_exact(monkeypatch, bounded):
    monkeypatch.setattr(toxicity, "_BOUNDED", bounded)
    rnd = random.Random(3)
    examples = [(i, 1.0, rnd.randint(0, 1), {min(int(rnd.expovariate(0.03)), 199): rnd.randint(1, 5)
                                             for _ in range(rnd.randint(0, 12))}) for i in range(900)]
    index = ExampleIndex({f"t{i}": 1 + i / 9 for i in range(200)}, examples)
    dense = np.zeros((900, 200))
    for i, _, _, counts in examples:
        terms, weights = index.vector(counts)
        dense[i, terms] = weights
    for _ in range(100):
        query = index.vector({rnd.randrange(200): 1.0 for _ in range(12)})
        cosines = dense[:, query[0]] @ query[1]
        found = index.nearest(query, k=10)
        assert np.allclose([c for c, _ in found], np.sort(cosines[cosines > 0])[::-1][:10], atol=1e-6)
        assert np.allclose([cosines[index.ids[i]] for _, i in found], [c for c, _ in found], atol=1e-6)


def test_frequent_terms_are_read_in_likely_blocks_only(monkeypatch):
    # Every example has the common term 0, which says next to nothing; the others tell five kinds apart.
    examples = [(i, 1.0, int(i % 5 == 0), {0: 1 + i % 2, 1 + i % 5: 1}) for i in range(1000)]
    index = ExampleIndex({f"t{i}": 1.0 for i in range(6)}, [*examples, (1000, 1.0, 0, {2: 1})])
    read = []
    whole = ExampleIndex._read
    monkeypatch.setattr(ExampleIndex, "_read", lambda *a: read.append(a[3]) or whole(*a))
    found = index.nearest(index.vector({0: 1, 1: 1}), k=5)
    assert {index.ids[i] % 5 for _, i in found} == {0}
    assert len(read) == 2 and 0 < len(read[1]) <= 5 < len(index.most[0])


def test_held_out_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    index = fit(docs, labels.where(~held))
    found = score_documents(docs.join(labels.where(held), "doc_id"), index, keep=("lang", "toxic")).collect()
    # Other languages than English have only a few dozen toxic examples to learn from at this size.
    for lang, least in (("en", 0.88), ("de", 0.6), ("es", 0.6), ("fr", 0.75)):
        toxic = [r["toxicity"] >= 0.7 for r in found if r["toxic"] == 1 and r["lang"] == lang]
        assert len(toxic) > 10 and np.mean(toxic) > least
    assert np.mean([r["toxicity"] >= 0.7 for r in found if r["toxic"] == 0]) < 0.01


@pytest.fixture(scope="module")
def made_up(spark):
    # Made-up labelled lines; the rude ones share a word.
    rows = [(i, f"a {'nasty ' * (i % 4 == 0)}line about thing number {i % 7}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, 1)], "doc_id long, text string, toxic int")
    return docs, docs.select("doc_id", "toxic")


def test_evidence_and_odd_texts(spark, made_up):
    index = fit(made_up[0].drop("toxic"), made_up[1])
    rows = [(1, "What a NASTY thing", "x"), (2, "A line about it", "x"), (3, None, "x"), (4, "", "x"),
            (5, "calm words " * 100_000 + "nasty", "x"), (5, "nasty", "x"), (None, "nasty", "x")]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string, evidence string"), index).collect()
    scores = [r["toxicity"] for r in found]
    assert all(0 <= s <= 1 for s in scores)
    assert [s >= 0.7 for s in scores] == [True, False, False, False, True, True, True]
    assert found[0]["evidence"] and all(e["label"] == 1 for e in found[0]["evidence"]) and found[2]["evidence"] == []


def test_weights_count_all_documents(spark, made_up):
    docs, labels = made_up
    # Made-up lines without labels, most of which have the telling word too.
    more = spark.createDataFrame([(1000 + i, "nasty nasty weather" if i % 6 else "weather") for i in range(600)],
                                 "doc_id long, text string")
    index = fit(docs.drop("toxic").union(more), labels)
    assert index.idf[index.number["nasty"]] == pytest.approx(1 + np.log(1000 / (100 + 500)))


def test_nothing_to_learn_or_score(spark, made_up):
    docs, labels = made_up
    index = fit(docs.drop("toxic"), labels.limit(0))
    assert {r["toxicity"] for r in score_documents(docs, index).collect()} == {0.0}
    assert score_documents(docs.limit(0), index).collect() == []


def test_learning_takes_little_memory_for_each_text(spark):
    # Made-up texts of 3000 words each; the words themselves are few, so the texts' counts take the memory.
    texts = spark.range(800).selectExpr(
        "id as doc_id", "cast(id % 2 as int) as toxic",
        "concat_ws(' ', transform(sequence(1, 3000), i -> translate(cast(1000 + (i + id) % 4000 as string), '0123456789', 'abcdefghij'))) as text")
    tracemalloc.start()
    try:
        index = fit(texts, texts)
        taken = tracemalloc.get_traced_memory()[1]
        sent = cloudpickle.loads(cloudpickle.dumps(index))
    finally:
        tracemalloc.stop()
    assert taken < 800 * 3000 * 45
    text = texts.where("doc_id = 7").first()["text"]
    assert sent.number == index.number and sent.score(text) == index.score(text)
