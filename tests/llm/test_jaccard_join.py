import random
import re

import numpy as np
import pyarrow as pa
import pytest

from citypulse.llm import jaccard_join
from citypulse.llm.graph import connected_components
from citypulse.llm.jaccard_join import drop_near_duplicates, find_groups

SCHEMA = "doc_id long, text string, component_id string, set_key string, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, n, percent):
    """Shingles, links and smallest connected id of every document, by comparing all pairs."""
    sets = {}
    for i, (doc, text) in enumerate(docs):
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    links = {i: [j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
             for i in sets}
    out = []
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in links[todo.pop()] if j not in seen]
            seen.update(new)
            todo += new
        out.append((docs[i][0], len(sets[i]), len(links[i]), min(docs[j][0] for j in seen)))
    return sorted(out)


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in docs], SCHEMA)


def found(spark, docs, **options):
    return sorted(tuple(r) for r in find_groups(frame(spark, docs), **options).collect())


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 1000), (5, 80, 7)])
def test_agrees_with_comparing_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rnd = random.Random(words)
    letters = [f"w{i}" for i in range(400)]
    base = [[rnd.choice(letters) for _ in range(rnd.randint(20, 120))] for _ in range(12)]
    line = "this very line is in every document of the first kind and more".split()
    docs = []
    for i in range(260):
        own = list(base[i % 12])
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, 6])):
            own[rnd.randrange(len(own))] = rnd.choice(letters).upper()
        docs.append((i, rnd.choice([" ", "\n", "\t "]).join((line if i % 2 else []) + own)))
    docs += [(500, None), (501, ""), (502, " \n"), (503, "Two words"), (504, "two  WORDS"), (505, "É word"), (506, "é word"),
             (507, "one"), (3, docs[3][1]), (508, "a b c d"), (509, "long " * 50_000)]
    assert found(spark, docs, words=words, percent=percent) == expected(docs, words, percent)


@pytest.mark.parametrize(("place", "met"), [(0, 1), (10, 1), (20, 0)])
def test_sets_meet_only_where_similar_ones_can(place, met):
    ranks = np.arange(100, dtype=np.uint64)
    sets = [(np.where(ranks == place, 7, first + ranks).astype(np.uint64), ranks) for first in (1000, 2000)]
    dealt = pa.Table.from_pylist([*jaccard_join._dealt(sets, 80, 1)])
    assert len(jaccard_join._meeting(dealt)) == met


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(100))
    docs = [(9, text), (4, text + " more"), (5, "something else entirely, of course"), (None, text), (6, None), (7, None)]
    kept = drop_near_duplicates(frame(spark, docs))
    assert kept.columns == ["doc_id", "text", "component_id", "set_key", "id"]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["4", "5", "6", "7", "None"]
    assert found(spark, []) == []
    clashing = frame(spark, docs).withColumnsRenamed({"id": "_copy", "set_key": "a.b"})
    assert drop_near_duplicates(clashing).columns == ["doc_id", "text", "component_id", "a.b", "_copy"]
    assert drop_near_duplicates(clashing).count() == 5


def test_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    out = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["root"] for r in out} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_only_rows_of_documents_are_stored(spark, monkeypatch):
    # Made-up texts: each shares most of its words with the next, so many documents have the same shingles.
    docs = [(i, " ".join(f"w{n}" for n in range(i, i + 200))) for i in range(40)]
    stored = []

    def counted(df, keep=jaccard_join.materialize):
        stored.append(keep(df))
        return stored[-1]

    monkeypatch.setattr(jaccard_join, "materialize", counted)
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame([*docs, (None, docs[0][1])], "doc_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {0, None}
    assert max(df.count() for df in stored) <= 2 * len(docs)
