"""Ranked search against scores worked out pair by pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from paysplit.llm import ranked_search
from tests.llm.texts import DOCS, ODD, empty, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def ranked(docs, items, places):
    """All pairs scored in whole numbers."""
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    total, size = len(bags), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 25 + 75 * sum(bag.values()) * total // size
            score = sum(int(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if t in bag)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:places])]
    return Counter(found)


def found(spark, docs, items, places=10):
    docs = spark.createDataFrame([(k, text, None, "x") for k, text in docs], DOCS).repartition(3)
    rows = ranked_search.rank_documents(docs, spark.createDataFrame(items, ITEMS), places)
    return Counter(map(tuple, rows.collect()))


def made_up():
    """Texts with shared words, large groups of copies, repeated words, long and odd texts, and a repeated row."""
    chance = random.Random(5)
    common = prose(1, 40).split()
    docs = [(k, " ".join(chance.choices(common, k=chance.randint(1, 30)))) for k in range(200)]
    docs += [(1000 - k, "Bare bare-TIMO, lu!") for k in range(40)] + [(2000 + k, text) for k, text in enumerate(ODD)]
    docs += [(None, common[0] * 2), (77, docs[77][1]), (3000, " ".join(chance.choices(common, k=300_000)))]
    items = [(k, " ".join(chance.choices(common, k=8))) for k in range(12)]
    return docs, [*items, (50, "bare timo lu lu"), (51, None), (52, "..."), (53, "café 你好 world 1234"), (54, "nowhere")]


def test_equal_to_scoring_all_pairs(spark):
    docs, items = made_up()
    assert found(spark, docs, items) == ranked(docs, items, 10)


def test_queries_in_several_blocks(spark, monkeypatch):
    docs, items = made_up()
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)
    monkeypatch.setattr(ranked_search, "STEP_SCORES", 50)
    assert found(spark, docs[:300], items, 3) == ranked(docs[:300], items, 3)


def test_no_rows_and_other_columns(spark):
    docs, items = made_up()
    asked = spark.createDataFrame(items, ITEMS)
    assert ranked_search.rank_documents(empty(spark), asked).count() == 0
    assert ranked_search.rank_documents(spark.createDataFrame(docs[:3], "doc_id long, text string"), asked.limit(0)).count() == 0
    clashing = spark.createDataFrame([(1, "bare", 5, 6, b"x", 7)], "doc_id long, text string, score int, m int, bag binary, key int")
    assert [tuple(r)[:3] for r in ranked_search.rank_documents(clashing, asked.where("item_id = 50")).collect()] == [(50, 1, 1)]
