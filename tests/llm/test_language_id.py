import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from citypulse.llm import language_id
from citypulse.llm.language_id import identify, train


def bits_by_hand(text, corpus):
    """Code length of a normalised text after a normalised corpus, byte by byte."""
    followers = {}
    for doc in corpus:
        for i in range(len(doc)):
            for n in range(min(i, language_id.ORDER) + 1):
                followers.setdefault(doc[i - n:i], Counter())[doc[i]] += 1
    total = 0.0
    for i in range(len(text)):
        for n in range(min(i, language_id.ORDER), -2, -1):
            if n < 0:
                total += 8
                break
            seen = followers.get(text[i - n:i])
            if seen is None:
                continue
            size = sum(seen.values()) + len(seen)
            if text[i] in seen:
                total += math.log2(size / seen[text[i]])
                break
            total += math.log2(size / len(seen))
    return total


def test_code_lengths_are_exact(spark):
    rnd = random.Random(6)
    make = lambda letters: ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 60))) for _ in range(30)]
    corpora = {"x": make("abc é"), "y": make("bcdö ")}
    rows = [(i, t, lang) for lang, texts in corpora.items() for i, t in enumerate(texts)]
    trees = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tidy = lambda t: b" ".join(t.encode().split(b" ")) if "  " not in t else tidy(t.replace("  ", " "))
    texts = [tidy(t) for t in make("abcdéö z")]
    data = np.frombuffer(b"".join(texts), np.uint8)
    found = trees.code_lengths(data, np.cumsum([0, *map(len, texts)]))
    for text, bits in zip(texts, found, strict=True):
        want = [bits_by_hand(text, map(tidy, corpora[lang])) for lang in trees.languages]
        assert np.allclose(bits, want, rtol=1e-4)


def test_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs.where(held), train(docs.where(~held)), keep=("doc_id", "lang", "text")).where(
        "lang is not null and length(text) > 30").collect()
    assert len(found) > 150
    assert sum(r["lang"] == r["lang_pred"] for r in found) / len(found) > 0.97


def test_odd_texts(spark):
    # Short made-up texts in two languages.
    taught = spark.createDataFrame([(1, "the cat and the dog " * 9, "en"), (2, "der Hund und die Katze " * 9, "de"),
                                    (3, None, "en"), (4, "nobody's", None)], "doc_id long, text string, lang string")
    trees = train(taught)
    rows = [(1, "THE DOG", 1), (2, "und die", 1), (3, None, 1), (4, "", 1), (5, "12 -- 😀١", 1), (6, "ж", 1),
            (7, "the dog " * 300_000, 1), (7, "the dog " * 300_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = [(r["doc_id"], r["lang_pred"]) for r in identify(docs, trees).collect()]
    assert [p for _, p in found[:5]] == ["en", "de", "und", "und", "und"]
    assert found[5][1] in ("en", "de") and found[6:] == [(7, "en")] * 2
    assert identify(docs.limit(0), trees).collect() == []
    untaught = identify(docs, train(taught.limit(0))).collect()
    assert {(r["lang_pred"], r["score"]) for r in untaught} == {("und", 0.0)}
