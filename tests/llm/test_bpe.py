import os
import random
import unicodedata

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

from citypulse.llm.bpe import MergeAutomaton, Tokenizer, decode_tokens, tokenize


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: sentences, random letters of many scripts, and odd cases."""
    rnd = random.Random(4)
    letters = "abcdefghilmnorstuéöñßçÀÉΣσ漢字한अि0123½Ⅷ'’.,!?#\t\n   \x1c\x85́😀"
    made = ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 80))) for _ in range(3000)]
    made += ["".join(rnd.choice("aehinorst ") for _ in range(200)) for _ in range(500)]
    made += ["", " ", "I'm we'll they'RE o'clock ''s", "ΟΔΟΣ ΟΔΟΣ.", "İstanbul", "é Å", "a" * 3000, "ha" * 999,
             "x<|startoftext|>y <|endoftext|><|endoftext", "<|STARTOFTEXT|>", "tab\x1cbed\x1f x", "zero\x00byte"]
    return made


def test_same_tokens_and_text_as_the_library(file, texts):
    own, reference = Tokenizer(open(file, encoding="utf-8").read()), Reference.from_file(file)
    for text in texts:
        want = reference.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == want, text[:90]
        assert own.decode(ids) == reference.decode(want, skip_special_tokens=False)


def test_same_split_for_every_assigned_character(file):
    own, reference = Tokenizer(open(file, encoding="utf-8").read()), Reference.from_file(file)
    every = [c for c in map(chr, range(0x20000)) if unicodedata.category(c) not in ("Cs", "Cn")]
    found = reference.encode_batch([f"a{c}b" for c in every], add_special_tokens=False)
    wrong = [hex(ord(c)) for c, want in zip(every, found, strict=True)
             if own.encode(f"a{c}b") != b"".join(i.to_bytes(4, "little") for i in want.ids)]
    assert wrong == []


def test_automaton_agrees_with_merging_in_order():
    rnd = random.Random(8)
    for _ in range(60):
        vocab = {c + e: i for i, (c, e) in enumerate((c, e) for c in "abc" for e in ("", "</w>"))}
        merges = []
        for _ in range(25):
            a, b = rnd.choice([t for t in vocab if not t.endswith("</w>")]), rnd.choice(list(vocab))
            if a + b not in vocab:
                vocab[a + b] = len(vocab)
                merges.append((a, b))
        automaton = MergeAutomaton(vocab, merges)
        for _ in range(60):
            word = "".join(rnd.choice("abc") for _ in range(rnd.randint(1, 14)))
            parts = [*word[:-1], word[-1] + "</w>"]
            for a, b in merges:
                i = 0
                while i < len(parts) - 1:
                    if (parts[i], parts[i + 1]) == (a, b):
                        parts[i:i + 2] = [a + b]
                    i += 1
            assert automaton.encode(word) == [vocab[p] for p in parts]


def test_columns(spark, file):
    config = open(file, encoding="utf-8").read()
    docs = spark.createDataFrame([(1, "Hello there", "x"), (2, None, "x"), (3, "", "x")], "doc_id int, text string, token_ids string")
    out = tokenize(docs, config, decoded=True).withColumn("again", decode_tokens(F.col("token_ids"), config))
    assert [(r["doc_id"], len(r["token_ids"]), r["decoded"], r["again"]) for r in out.collect()] == [
        (1, 8, *["hello</w> there</w>"] * 2), (2, 0, "", ""), (3, 0, "", "")]
    assert tokenize(docs.limit(0), config).collect() == []
