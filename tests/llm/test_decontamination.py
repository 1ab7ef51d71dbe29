import random
import re

from citypulse.llm.decontamination import find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def frames(spark, docs, items):
    return (spark.createDataFrame([(i, t, "a", 1) for i, t in docs], "doc_id long, text string, items string, n_words int"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_agrees_with_comparing_all_windows(spark):
    rnd = random.Random(2)
    text = lambda n: "".join(rnd.choice(["Ab", "b", "É", "d1"]) + rnd.choice([" ", ", ", "\n_"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([10, 11, 14, 25, 60, 9, 8, 7, 6, 5])] + [(20, None), (21, " .. "), (22, "")]
    docs = [(i, text(rnd.randint(0, 40))) for i in range(60)]
    docs += [(100 + i, text(i) + t + text(9)) for i, (_, t) in enumerate(items) if t]
    docs += [(200, None), (201, ""), (202, "...")]
    found = {r["doc_id"]: r for r in find_passages(*frames(spark, docs, items)).collect()}
    assert len(found) == len(docs)
    for i, t in docs:
        r = found[i]
        assert (r["n_words"], sorted(r["hit_words"]), r["items"]) == expected(t, items)


def test_very_short_items(spark):
    items = [(1, "one"), (2, "two words"), (3, "just three words"), (4, "and these are four")]
    docs = [(1, "One two words"), (2, "see just three words and these are four"), (3, "none here"), (4, "two")]
    for r in find_passages(*frames(spark, docs, items)).collect():
        assert (r["n_words"], sorted(r["hit_words"]), r["items"]) == expected(dict(docs)[r["doc_id"]], items)


def test_only_the_passage_is_cut_out(spark):
    passage = "What is, in THE end, the answer to all of these questions?"
    clean = "This text is about something else, and it goes on for quite a while. "
    docs = [(1, clean + passage + " " + clean), (2, clean), (3, passage), (4, None), (2, clean)]
    left = remove_passages(*frames(spark, docs, [(5, passage.lower())]))
    assert left.columns == ["doc_id", "text", "items", "n_words"]
    assert sorted((r["doc_id"], r["text"]) for r in left.collect() if r["text"]) == [
        (1, clean + clean), (2, clean), (2, clean)]
    assert left.count() == 4
    docs, items = frames(spark, docs, [(5, passage.lower())])
    clashing = remove_passages(docs.withColumnsRenamed({"items": "_hit_words", "n_words": "a.b"}), items)
    assert clashing.columns == ["doc_id", "text", "_hit_words", "a.b"]
    assert sorted(map(str, clashing.collect())) == sorted(
        str(r) for r in left.withColumnsRenamed({"items": "_hit_words", "n_words": "a.b"}).collect())


def test_long_text_and_empty_tables(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs, items = frames(spark, [(1, "filler words " * 30_000 + passage)], [(1, passage)])
    assert find_passages(docs, items).first()["hit_words"] == list(range(60_000, 60_012))
    assert find_passages(docs, items.limit(0)).first()["n_words"] == 60_012
    assert find_passages(docs.limit(0), items).collect() == []
