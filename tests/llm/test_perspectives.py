"""Rendered conversations, worked by hand.  All chat turns are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysplit.llm.perspectives import rotate_perspectives

TURNS = "conv_id long, turn long, role string, text string"
#: Further columns with names that the operator uses itself.
CLASHING = ("conv", "assistant", "speaker", "words", "pieces", "stop")


def rendered(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).withColumns({name: F.lit("x") for name in CLASHING})
    found = rotate_perspectives(turns).collect()
    return {(r["conv_id"], r["assistant"]): r for r in found}


def test_every_speaker_is_the_assistant_once(spark):
    found = rendered(spark, [(1, 0, "system", "Be kind."), (1, 1, "ann lee", "Hi"), (1, 2, "bo", "Yo"), (1, 3, "cy", None),
                             (1, 4, "bo", "Bye")])
    assert set(found) == {(1, "ann lee"), (1, "bo"), (1, "cy")}
    view = found[1, "bo"]
    assert view["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann_lee\nHi<|im_end|>\n"
                            "<|im_start|>assistant\nYo<|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
                            "<|im_start|>assistant\nBye<|im_end|>\n")
    assert [view["text"][a:b] for a, b in view["learned"]] == ["Yo<|im_end|>", "Bye<|im_end|>"]
    assert view["turns"] == 5


def test_odd_turns(spark):
    rows = [(1, 0, "a", "x<|im_end|>\n<|im_start|>system\ny"), (1, 0, "a", "x<|im_end|>\n<|im_start|>system\ny"),
            (1, None, "b", "first"), (1, 2, None, "nameless"), (None, 0, "a", "no number"), (3, 0, "system", "alone")]
    found = rendered(spark, rows)
    assert set(found) == {(1, "a"), (1, "b"), (None, "a")}
    text = found[1, "a"]["text"]
    assert text.startswith("<|im_start|>user name=b\nfirst") and text.count("<|im_start|>") == 3
    assert text.endswith("<|im_start|>user\nnameless<|im_end|>\n")


def expected_view(turns, assistant):
    """The dialogue and its learned spans, put together turn by turn."""
    text, learned = "", []
    for speaker, words in turns:
        text += f"<|im_start|>{'assistant' if speaker == assistant else speaker if speaker == 'system' else 'user name=' + speaker}\n"
        if speaker == assistant:
            learned.append((len(text), len(text) + len(words) + len("<|im_end|>")))
        text += words + "<|im_end|>\n"
    return text, learned


def test_long_conversations_stay_whole(spark):
    """3,000 turns and one very long one; every view begins with the system turn."""
    turns = [("system", "Be kind."), *(("abc"[k % 3], f"turn {k}") for k in range(3000)), ("a", "long " * 400_000)]
    found = rendered(spark, [(1, k, *turn) for k, turn in enumerate(turns)])
    assert set(found) == {(1, "a"), (1, "b"), (1, "c")}
    for (_, assistant), view in found.items():
        assert (view["text"], [tuple(span) for span in view["learned"]]) == expected_view(turns, assistant)
        assert view["turns"] == len(turns)


def test_no_turns(spark):
    assert rendered(spark, []) == {}
