"""Tokenizer alignment against token-by-token alignment of whole texts."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paysplit.llm import alignment
from tests.llm.texts import DOCS, ODD, empty, prose

FILES = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
FIRST, SECOND = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
FIRST.encode_special_tokens = True
ALIGNER = alignment.Aligner(alignment.Tokenizers(*FILES), digests=True)
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE = {chr(b): b for b in PRINTABLE} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
ENTRIES = {k: bytes(map(BYTE.__getitem__, entry)) for entry, k in json.loads(FIRST.to_str())["model"]["vocab"].items()
           if all(c in BYTE for c in entry)}


def piece_bytes(k):
    piece = SECOND.id_to_piece(k)
    return bytes([int(piece[3:5], 16)]) if SECOND.is_byte(k) else piece.replace("▁", " ").encode()


def groups(text):
    """Lists of ids of both vocabularies between the bytes where tokens of both end."""
    if not text:
        return []
    sides = [[(k, ENTRIES[k]) for k in FIRST.encode(f" {text}", add_special_tokens=False).ids],
             [(k, piece_bytes(k)) for k in SECOND.encode(text)]]
    if any(b"".join(data for _, data in side) != f" {text}".encode() for side in sides):
        return []
    ends = [np.cumsum([len(data) for _, data in side]).tolist() for side in sides]
    found, at = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        stop = [ends[k].index(cut) + 1 for k in (0, 1)]
        found.append(tuple([k for k, _ in side[a:b]] for side, a, b in zip(sides, at, stop, strict=True)))
        at = stop
    return found


def expected(docs):
    cut = [(doc_id, groups(text)) for doc_id, text in docs]
    counts = Counter(pair for _, found in cut for pair in {(a, b) for first, second in found for a in first for b in second})
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    rows = Counter()
    for doc_id, found in cut:
        links = [(a, b) for first, second in found for a in first for b in second]
        text = ";".join(",".join(map(str, first)) + "|" + ",".join(map(str, second)) for first, second in found)
        rows[(doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
              sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links),
              hashlib.sha256(text.encode()).hexdigest() if found else "")] += 1
    return rows


MADE_UP = [*ODD, " two  spaces ", "▁ marked", "tabs\tand \t mixed \n\n lines\n", "it's we'll <s> </s> <0x41>", "nul\x00l",
           "no\u00a0break \u00a0space", "soft \u180e\u200b \u3000wide", "naıve \u2028 line", " ", "  ", "trailing ", "\n"]


def test_equal_to_aligning_whole_texts(spark, monkeypatch):
    chance = random.Random(3)
    docs = [(k, text) for k, text in enumerate(MADE_UP)] + [(100 + k, prose(k % 20, 50)) for k in range(40)]
    docs += [(None, "null id"), (7, MADE_UP[7]), (7, MADE_UP[7]), (900, "Wort, " * 5000 + "".join(chance.choices("ab \n", k=3000)))]
    table = spark.createDataFrame([(k, text, None, None) for k, text in docs], DOCS).repartition(20)
    want = expected(docs)
    assert Counter(map(tuple, alignment.align_documents(table, *FILES).collect())) == want
    # The same in several rounds, with a forgetful aligner.
    for name, value in (("SHARD_PAIRS", 100), ("HELD_SHARDS", 2), ("TREE_WIDTH", 3)):
        monkeypatch.setattr(alignment, name, value)
    assert Counter(map(tuple, alignment.align_documents(table, *FILES).collect())) == want


def test_every_text_is_aligned_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        seen.add(1)
        return text

    docs = spark.createDataFrame([(k, prose(k, 30), None, None) for k in range(40)], DOCS)
    assert len(alignment.align_documents(docs.withColumn("text", read("text")), *FILES).collect()) == 40
    assert seen.value == 40


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab' .s1\n\t\u00a0▁é你\u3000\x1c\x85\u180e\u200b\u200d") | st.characters(
    exclude_categories=["Cs"]), max_size=25), max_size=6))
def test_word_by_word_alignment_of_any_text(texts):
    numbers, rows = alignment._aligned(ALIGNER, texts)
    for row, text in enumerate(texts):
        own = numbers[rows == row]
        want = groups(text)
        digest = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in want)
        assert "".join(ALIGNER.texts[k] for k in own)[:-1] == digest, repr(text)
        pairs, _ = ALIGNER.document_links(own, np.zeros(len(own), int))
        assert sorted(pairs.tolist()) == sorted(a << 32 | b for first, second in want for a in first for b in second)


def test_words_met_again_are_not_forgotten():
    aligner = alignment.Aligner(ALIGNER.tokenizers, digests=True)
    texts = ["one two", "two \u00e9t\u00e9  three two", "\u00e9t\u00e9"]

    def written():
        numbers, _ = aligner.align(texts)
        return [aligner.texts[k] for k in numbers], aligner.document_links(numbers, numbers)[0].tolist()

    aligner.align(["two", "seldom"])
    before = written()
    aligner.forget()
    assert "two" in aligner.words and "seldom" not in aligner.words
    assert written() == before


@pytest.mark.parametrize("size", [0, 1, 63, 5000])
def test_perfect_hash_numbers_every_key_once(size):
    keys = np.random.default_rng(size).integers(-2**63, 2**63 - 1, size)
    function = alignment.PerfectHash.from_bytes(alignment.PerfectHash.of(keys).to_bytes())
    assert sorted(function.numbers(keys).tolist()) == list(range(size))
    assert function.numbers(np.arange(10)).max(initial=-1) < size


def test_no_rows_and_other_columns(spark):
    assert alignment.align_documents(empty(spark), *FILES).count() == 0
    clashing = spark.createDataFrame([(1, "one word", 5, 6, 7)], "doc_id long, text string, pair int, n int, shard int")
    assert [tuple(r)[:5] for r in alignment.align_documents(clashing, *FILES).collect()] == [(1, 2, 2, 2, 2)]
