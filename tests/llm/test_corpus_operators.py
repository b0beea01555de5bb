"""Operators that compare, count or lay out a whole corpus, against brute force and round trips."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paysplit.llm import chunks, decontamination, jobs, lattice, mixing, ngram_join, token_archive
from paysplit.llm.blocks import Block
from paysplit.llm.components import connected_components
from tests.llm.texts import DOCS, ODD, empty, odd_rows, prose, words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, texts):
    return spark.createDataFrame([(k, text, "en", "a") for k, text in enumerate(texts)], DOCS)


def joined(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Class and partners of each document, from all pairs."""
    sets = {}
    for k, text in texts.items():
        found = words((text or "").translate(LOWER))
        sets[k] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    holders = defaultdict(list)
    for k, grams in sorted(sets.items()):
        for gram in grams:
            holders[gram].append(k)
    common = Counter(pair for ids in holders.values() for pair in combinations(ids, 2))
    links, root = Counter(), {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for (a, b), n in common.items():
        if n >= 0.8 * (len(sets[a]) + len(sets[b]) - n):
            links.update((a, b))
            first, second = sorted((find(a), find(b)))
            root[second] = first
    return {k: (find(k), links[k]) for k in sets}


def changed(text: str, at: list[int]) -> str:
    found = text.split(" ")
    for place in at:
        found[place] = f"changed{place}"
    return " ".join(found)


def test_bands_reach_their_recall():
    for similarity, recall in ((0.8, 0.999), (0.9, 0.99), (0.8, 0.9)):
        bands, rows = ngram_join.choose_bands(similarity, recall)
        assert 1 - (1 - similarity ** rows) ** bands >= recall and bands * rows <= ngram_join.MOST_HASHES
    with pytest.raises(ValueError, match="recall"):
        ngram_join.choose_bands(0.01, 0.9999)


def test_similarity_join_equals_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(odd_rows(spark, 10_000_000).select("doc_id", "text"))
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngram_join.join_similar(docs).collect()}
    assert found == joined(dict(docs.collect()))


def test_a_large_family_is_compared_in_blocks(spark):
    """Over 256 different copies of one text, with exact copies of some: a family of several blocks."""
    base, chance = prose(1, 300), random.Random(5)
    texts = [changed(base, chance.sample(range(300), chance.randint(1, 7))) for _ in range(330)]
    texts += texts[:40] + [prose(k, 80) for k in range(2, 12)]
    docs = table(spark, texts)
    classes = ngram_join.join_similar(docs)
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in classes.collect()}
    assert found == joined(dict(enumerate(texts)))
    kept = ngram_join.keep_first(docs, classes)
    assert kept.columns == docs.columns and kept.count() == len({c for c, _ in found.values()})


def test_a_chain_of_versions_is_one_class(spark):
    """Each version is similar only to the ones beside it; the first and the last have the lowest ids."""
    versions = [changed(prose(1, 200), list(range(5, 5 + 40 * k, 10))) for k in range(4)]
    texts = [versions[0], versions[3], versions[2], versions[1]]
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngram_join.join_similar(table(spark, texts)).collect()}
    assert found == joined(dict(enumerate(texts))) == {0: (0, 1), 1: (0, 1), 2: (0, 2), 3: (0, 2)}


def test_similarity_join_of_no_rows(spark):
    assert ngram_join.join_similar(empty(spark)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (300, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 160)}, 300: 200}


def test_marginal_equals_the_sum_over_all_segmentations():
    size = SentencePieceProcessor(model_file=VOCABULARY).get_piece_size()
    pieces = lattice.Pieces.from_counts(VOCABULARY, np.random.default_rng(2).integers(0, 1000, size))
    texts = [" the", " banana", " é", " x" + "ab" * 200]
    known = dict(zip(pieces.hashes.tolist(), pieces.scores.tolist(), strict=True))

    def total(data: bytes) -> float:
        sums = [0.0] + [-math.inf] * len(data)
        own = Block(pa.array([data.decode()]))
        for stop in range(1, len(data) + 1):
            for start in range(stop):
                score = pieces.single[data[start]] if stop - start == 1 else known.get(
                    int(own.span_hashes(np.array([start]), np.array([stop]))[0]), -math.inf)
                sums[stop] = np.logaddexp(sums[stop], sums[start] + score)
        return sums[-1]

    assert np.allclose(pieces.marginal(Block(pa.array(texts))), [total(text.encode()) for text in texts])


@pytest.mark.parametrize("frequent", [0, 50, 1 << 19])
def test_text_scores_equal_plain_counts(spark, frequent):
    docs = odd_rows(spark, 1000).unionByName(table(spark, [prose(k % 7, 60 + k) for k in range(30)]))
    teaches = F.col("doc_id") % 3 != 0
    texts = {r["doc_id"]: [*words((r["text"] or "").translate(LOWER)), None] for r in docs.collect()}
    uses = Counter(token for k, tokens in texts.items() if k % 3 for token in tokens)
    total = sum(uses.values())
    rows = lattice.score_texts(docs, teaches, VOCABULARY, frequent_words=frequent).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = texts[row["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), total)
        assert row["n_known"] == sum(uses[t] > 0 for t in tokens)
        assert math.isclose(row["base_score"], sum(math.log10((uses[t] + 1) / (total + len(uses) + 1)) for t in tokens))
        assert -math.inf < row["score"] < 0


def test_text_scores_without_training_or_rows(spark):
    found = lattice.score_texts(odd_rows(spark), F.lit(False), VOCABULARY).collect()
    assert len(found) == len(ODD) and all(r["n_known"] == r["train_tokens"] == r["base_score"] == 0 for r in found)
    assert lattice.score_texts(empty(spark), F.lit(True), VOCABULARY).count() == 0


def test_mix_reaches_every_target(spark, odd):
    sizes = jobs.document_sizes(spark.read.parquet(f"{odd}/documents.parquet"))
    mix = mixing.mix_sources(sizes, [3.0, 1.0, 2.0]).collect()
    assert len(mix) == sizes.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in mix)
    again = mixing.mix_sources(sizes.repartition(3), [3.0, 1.0, 2.0]).collect()
    assert sorted(map(tuple, mix), key=str) == sorted(map(tuple, again), key=str)
    taken, target = Counter(), {}
    for row in mix:
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
        assert row["target"] <= 2 * row["source_size"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in mix))


def test_targets_share_what_is_over(spark):
    """Worked by hand: of 165 words ``a`` may get 20 at most; the rest is shared 1 to 2."""
    sizes = spark.createDataFrame([("a", 10), ("b", 50), (None, 50)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [3.0, 1.0, 2.0]).collect()}
    assert found["a"] == 20 and math.isclose(found["b"], 145 / 3) and math.isclose(found[None], 290 / 3)


def test_mixed_documents_keep_clashing_columns(spark):
    docs = odd_rows(spark).selectExpr("*", "doc_id AS id", "'x' AS turns", "1 AS row")
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(jobs.document_sizes(docs), [1.0]))
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() >= len(ODD) - 3
    none = empty(spark)
    assert mixing.mixed_documents(none, mixing.mix_sources(jobs.document_sizes(none), [1.0])).count() == 0


def test_archives_give_back_every_id(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").limit(300)
    docs = docs.unionByName(odd_rows(spark, 10_000_000).select("doc_id", "text")).checkpoint()
    folder, file = str(tmp_path / "archives"), jobs.tokenizer_file()
    token_archive.write_archives(docs, folder, file)
    tokenizer, start, expected, ids = Tokenizer.from_file(file), 0, [], {}
    for doc_id, text in sorted(docs.collect()):
        ids[doc_id] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_archive.END_ID]
        expected.append((doc_id, start, len(ids[doc_id]), zlib.crc32(np.array(ids[doc_id], "<u4").tobytes())))
        start += len(ids[doc_id])
    assert sorted(map(tuple, token_archive.read_archives(spark, folder).collect())) == expected
    files = [f.read_bytes() for f in sorted((tmp_path / "archives").glob("part-*")) if f.stat().st_size]
    for archive in files:
        own, _, frames = token_archive.read_table(archive)
        assert token_archive.read_document(archive, int(own[-1]))[0].tolist() == ids[int(own[-1])]
        plain = zstandard.ZstdDecompressor().stream_reader(archive, read_across_frames=True).read()
        assert np.frombuffer(plain, "<u4").tolist() == [x for k in own.tolist() for x in ids[k]]
        broken = bytearray(archive)
        broken[int(frames[0]["offset"]) + int(frames[0]["length"]) // 2] ^= 1
        with pytest.raises((ValueError, zstandard.ZstdError)):
            token_archive.read_frame(bytes(broken), frames[0])


def test_encoder_looks_up_each_word_once():
    """Made-up texts: repeated words, short forms, all kinds of white space and other scripts."""
    chance, encoder = random.Random(5), token_archive.Encoder(jobs.tokenizer_file())
    tokenizer, parts = Tokenizer.from_file(jobs.tokenizer_file()), [
        *" \n\t\r'abst12.,\xa0\x85\u3000\u00e9\u4f60\u0663\U0001f600", "'s", "'ll", "'re", "  "]
    texts = [None, "", *("".join(chance.choices(parts, k=chance.randint(1, 30))) for _ in range(3000))]
    ids, sizes = encoder.encode(Block(pa.array(texts)))
    found = [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    seen = []
    encode, encoder._encode_words = encoder._encode_words, lambda words: seen.append(words.rows) or encode(words)
    encoder.encode(Block(pa.array(["one two", " two two one"] * 1000)))
    assert seen == [3]


def test_archives_of_no_rows(spark, tmp_path):
    token_archive.write_archives(empty(spark), str(tmp_path / "none"), jobs.tokenizer_file())
    assert token_archive.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_leaks_are_found_despite_substitutions(spark):
    items = [prose(900 + k, 30) for k in range(5)] + [prose(950, 9), "too short to tell", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    filler = [prose(k, 200) for k in range(8)]
    texts = [f"{filler[0]} {items[0]} {filler[1]}", f"{filler[2]} {changed(items[1], [4, 11, 18, 25])}",
             items[2].upper(), f"{filler[3]} {' '.join(items[3].split()[8:23])} {filler[4]}", f"so {items[5]}",
             f"{filler[5]} {' '.join(items[4].split()[:6])}", filler[6], "too short to tell"]
    docs = table(spark, texts).unionByName(odd_rows(spark, 100)).selectExpr("*", "'x' AS item_id", "1 AS id")
    leaks = decontamination.find_leaks(docs, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 5), (7, 6)}
    assert leaks.where("doc_id = 0").first()["start"] == 200
    kept = decontamination.drop_leaks(docs, leaks)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 6
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(empty(spark), benchmark).count() == 0


def test_leak_search_needs_one_python_worker_a_task(spark, capsys):
    docs, items = (spark.sql(f"SELECT 1 AS {name}, 'some made-up words' AS text") for name in ("doc_id", "item_id"))
    capsys.readouterr()
    decontamination.find_leaks(docs, items).explain()
    compare, read = capsys.readouterr().out.split("MapInArrow")[1:3]
    assert "BroadcastHashJoin" in compare and "Exchange hashpartitioning(id" in compare and read


def test_short_items_are_found(spark):
    """Made-up questions of one to seven words, each repeated twice in a longer text, and all but their last words."""
    items = [prose(700 + k, k) for k in range(1, 8)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [f"{prose(k, 40)} {item.upper()} {prose(20 + k, 40)} {item}" for k, item in enumerate(items)]
    texts += [f"{prose(40 + k, 40)} {' '.join(item.split()[:-2])}" for k, item in enumerate(items)]
    found = decontamination.find_leaks(table(spark, texts), benchmark).where("item_id > 0").collect()
    assert sorted(map(tuple, found)) == [(k, k, 40, k + 1, k + 1) for k in range(1, 7)]
    word = spark.createDataFrame([(0, "Unheard-of")], "item_id int, text string")
    texts = ["it is unheard-of and again unheard-of", "heard-of", "UNHEARD-OF"]
    assert sorted(map(tuple, decontamination.find_leaks(table(spark, texts), word).collect())) == [
        (0, 0, 2, 1, 1), (2, 0, 0, 1, 1)]


def test_leaks_equal_a_comparison_at_every_place(spark):
    """Items with one to three words changed at all places, alone or within a made-up text, against all alignments."""
    items = [prose(800, 13), prose(801, 16), prose(802, 9)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [changed(items[0], places) for n in (1, 2, 3) for places in combinations(range(13), n)]
    texts += [f"{prose(k, 30)} {changed(items[1], places)} {prose(k + 1, 30)}" for k, places in enumerate(combinations(range(16), 2))]
    texts += [changed(items[2], [k]) for k in range(9)] + [" ".join(items[1].split()[2:]), " ".join(items[1].split()[:12])]

    def overlap(text, item):
        """Most equal words, at one distance, in thirteen words in a row of the item, and the first place of these."""
        doc, item = words(text.translate(LOWER)), words(item.translate(LOWER))
        width = min(13, len(item))
        return max((sum(0 <= place + k < len(doc) and doc[place + k] == item[begin + k] for k in range(width)), -max(place, 0))
                   for begin in range(len(item) - width + 1) for place in range(-width, len(doc)))

    expected = {}
    for k, text in enumerate(texts):
        for i, item in enumerate(items):
            most, start = overlap(text, item)
            if most >= 0.8 * min(13, len(item.split())):
                expected[k, i] = -start, most
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): (r["start"], r["matched"]) for r in found} == expected


def test_chunks_survive_insertions():
    passage = prose(3, 400)
    blocks = [Block(pa.array([text])) for text in (passage, f"Put before it. {passage}", f"{passage[:900]}new {passage[900:]}")]
    found = []
    for block in blocks:
        stops = chunks.chunk_ends(block)
        found.append(set(block.span_hashes(np.concatenate([[0], stops[:-1]]), stops).tolist()))
    assert all(len(found[0] & other) >= len(found[0]) - 5 for other in found[1:]) and len(found[0]) > 30


def test_repeated_passages_are_found_and_removed(spark):
    passages = [prose(500 + k, 55) for k in range(40)]
    texts = [f"{prose(k, 90)}\n{passages[k % 40]} {prose(200 + k, 70)}" for k in range(80)] + [prose(k, 150) for k in range(300, 330)]
    docs = table(spark, texts).unionByName(odd_rows(spark, 1000)).selectExpr("*", "1 AS id", "2 AS spans")
    found = chunks.repeated_passages(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == set(range(40, 80))
    for row in rows:
        assert texts[row["doc_id"]].encode()[row["start"]:row["stop"]].decode() in texts[row["first_ids"][0]]
    cleaned = chunks.remove_passages(docs, found)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    after = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert all(after[k] == texts[k] for k in range(40)) and all(len(after[k]) <= len(texts[k]) - 80 for k in range(40, 80))
    assert chunks.repeated_passages(empty(spark)).count() == 0


@pytest.mark.parametrize("script", ["Chinese", "tabs"])
def test_passages_without_spaces_are_found(spark, script):
    """Made-up texts of random characters, or of words parted by tabs; the later ten share a passage with the first."""
    def text(seed: int, length: int) -> str:
        if script == "tabs":
            return prose(seed, length // 2).replace(" ", "\t")
        return "".join(map(chr, random.Random(seed).choices(range(0x4E00, 0x9000), k=length)))

    texts = [text(k, 120) + text(100 + k % 10, 200) + text(50 + k, 120) for k in range(20)]
    docs = table(spark, texts)
    found = chunks.repeated_passages(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == set(range(10, 20))
    for row in rows:
        passage = texts[row["doc_id"]].encode()[row["start"]:row["stop"]].decode()
        assert row["first_ids"] == [row["doc_id"] - 10] and passage in text(100 + row["doc_id"] % 10, 200)
    assert chunks.remove_passages(docs, found).count() == 20
