from citypulse.llm.chat_perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn int, role string, text string, part string"


def rendered(spark, rows, **options):
    found = rotate_perspectives(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return {(r["conv_id"], r["part"], r["perspective"]): r for r in found}


def test_each_speaker_becomes_the_assistant(spark):
    # A dialogue made up for this test.
    out = rendered(spark, [(1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Hi <|im_end|>", "x"),
                           (1, 2, "bob", "Yo", "x"), (1, 3, "ann", None, "x"), (1, 3, "ann", None, "x")])
    assert set(out) == {(1, 0, "ann"), (1, 0, "bob")}
    ann, bob = out[1, 0, "ann"], out[1, 0, "bob"]
    assert ann["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                           "<|im_start|>user name=bob\nYo<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann["text"][s:e] for s, e in ann["mask"]] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]
    assert [bob["text"][s:e] for s, e in bob["mask"]] == ["Yo<|im_end|>"]
    assert ann["n_turns"] == 4


def test_long_and_odd_dialogues(spark):
    rows = [(7, i, "ab"[i % 2], "é" * i, None) for i in range(200)] + [
        (None, 0, "a", "lost", None), (8, None, None, "only a narrator", None), (9, None, "a", "late", None)]
    out = rendered(spark, rows, turns_in_part=50)
    assert {k[:2] for k in out} == {(7, 0), (7, 1), (7, 2), (7, 3), (9, -1)}
    for (conv, part, who), r in out.items():
        if conv == 7:
            want = ["é" * i + "<|im_end|>" for i in range(part * 50, part * 50 + 50) if "ab"[i % 2] == who]
            assert [r["text"][s:e] for s, e in r["mask"]] == want


def test_every_perspective_is_the_whole_dialogue(spark):
    # A dialogue made up for this test: bob falls silent early, and one part has system turns alone.
    who = lambda i: "system" if 8 <= i < 12 else "bob" if i == 1 else "ann"
    out = rendered(spark, [(1, i, who(i), f"line {i}", None) for i in range(20)], turns_in_part=4)
    assert set(out) == {(1, part, name) for part in range(5) for name in ("ann", "bob")}
    for name in ("ann", "bob"):
        whole = "".join(out[1, part, name]["text"] for part in range(5))
        assert [line for line in whole.split("\n") if line.startswith("line")] == [f"line {i}<|im_end|>" for i in range(20)]
    assert out[1, 4, "bob"]["mask"] == [] and out[1, 2, "ann"]["text"].count("<|im_start|>system") == 4


def test_parts_are_bounded_by_rows(spark):
    # Dialogues made up for this test: one without turn numbers, one with most turns under one number, one short.
    rows = [(1, None, "ab"[i % 2], f"line {i:04}", None) for i in range(700)]
    rows += [(2, 3, "ab"[i % 2], f"line {i:04}", None) for i in range(500)]
    rows += [(2, 1, "b", "line first", None), (2, 900, "a", "line late", None), (2, None, "a", "line last", None)]
    rows += [(3, 70, "a", "line alone", None)] * 100 + [(4, 70, "a", "line alone", None)]
    out = rendered(spark, rows, turns_in_part=16)
    assert max(r["n_turns"] for r in out.values()) == 16
    assert {k[:2] for k in out if k[0] > 2} == {(3, 4), (4, 4)}
    tied = lambda n: [f"line {i:04}" for who in (0, 1) for i in range(who, n, 2)]
    want = {1: tied(700), 2: ["line first", *tied(500), "line late", "line last"], 3: ["line alone"], 4: ["line alone"]}
    for conv, name in ((1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (4, "a")):
        parts = sorted((k[1] for k in out if k[::2] == (conv, name)), key=lambda part: (part < 0, part))
        text = "".join(out[conv, part, name]["text"] for part in parts)
        assert [s.removesuffix("<|im_end|>") for s in text.split("\n") if s.startswith("line")] == want[conv]


def test_empty(spark):
    assert rendered(spark, []) == {}
