"""Small made-up documents for the tests, odd ones included."""

from __future__ import annotations

import random
import re

DOCS = "doc_id long, text string, lang string, source string"

#: Made-up rows: null and empty texts, white space only, one letter, marks, other scripts, repeats and control bytes.
ODD = [None, "", "   \n\t ", "a", "1234 5678", "!!! ???", "你好 世界", "x" * 3000, "ha ha ha ha ha ha ha ha",
       "one line\none line\none line\n", "café über niño", "\x0bone\x0ctwo\x1cthree four", "\U0001f600 smile <|endoftext|> now"]


def words(text: str | None) -> list[str]:
    """Runs of characters other than the six ASCII white-space characters."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int) -> str:
    """Made-up words without repeats to speak of."""
    chance = random.Random(seed)
    syllables = ["ba", "re", "ti", "mo", "lu", "sen", "dor", "kip", "fa", "ne", "ro", "gu"]
    return " ".join("".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(length))


def odd_rows(spark, start: int = 0):
    rows = [(start + k, text, [None, "en", "de"][k % 3], [None, "a", "b"][k % 3]) for k, text in enumerate(ODD)]
    return spark.createDataFrame(rows, DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)
