import fnmatch
import random

import pytest

from citypulse.llm.url_rules import GlobAutomaton, Rule, judge_urls

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]


def test_automaton_agrees_with_plain_glob_matching():
    rnd = random.Random(5)
    globs = ["".join(rnd.choice("ab*") for _ in range(rnd.randint(0, 9))) for _ in range(60)]
    texts = ["".join(rnd.choice("ab") for _ in range(rnd.randint(0, 14))) for _ in range(200)]
    found = GlobAutomaton(globs).matches([t.encode() for t in texts])
    for i, text in enumerate(texts):
        assert list(found[i]) == [fnmatch.fnmatchcase(text, g) for g in globs]


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("https://m.Example.NET/en/25#top", "m.example.net", "/en/25", "example.net/en/", "allow"),
    ("http://example.net/fr/?q=/en/", "example.net", "/fr/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("http://a.org/x.net/", "a.org", "/x.net/", None, "allow"),
    ("http://example.com/de/é" + "x" * 50_000, "example.com", "/de/é" + "x" * 50_000, "example.com/de/", "block"),
    ("//example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x", "y")], "page_id long, url string, host string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, RULES).collect()] == [(1, host, path, rule, verdict)]


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages, [], default="block").collect()[0]["verdict"] == "block"
    assert judge_urls(pages.limit(0), RULES).collect() == []
