"""Benchmark decontamination with spaced seeds.

A seed is the hash of five words at fixed places within up to eight; the words between them may differ.  Seeds of the
documents meet those of the benchmark in a join.  Every seed carries the words around it, and each hit compares those of the
document with those of the item, word by word.  However two of thirteen words were changed, one seed at least is left.  An
item with fewer than five words is a single seed, all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.llm.blocks import Block, mix, text_blocks
from paysplit.llm.filters import hash_filter, may_contain

#: Places of a seed's words; after the first ``SPACED`` masks, those for whole items of one to four words.
MASKS = np.array([(0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 4, 5, 7),
                  (0, 0, 0, 0, 0), (0, 1, 1, 1, 1), (0, 1, 2, 2, 2), (0, 1, 2, 3, 3)])
SPACED = 3
#: Words of an item that are looked at together, and the share of them that a leak repeats.
OVERLAP_WORDS = 13
LEAST_SHARE = 0.8

#: Seeds that are handed on together, with the words around them.
HANDED_ON = 1 << 11


def _seeds(block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each mask its number, the index of each seed's first word and the seeds."""
    words, row = block.words, block.word_row
    for number, places in enumerate(MASKS):
        count = len(words) - places[-1]
        if count < 1:
            continue
        hashes = np.full(count, number, np.uint64)
        for place in places:
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            hashes += words[place:place + count]
        inside = np.flatnonzero(row[:count] == row[places[-1]:])
        yield number, inside, mix(hashes[inside])


def _first_uses(row: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Index of the first use of every seed in each document."""
    order = np.lexsort((seeds, row))
    row, seeds = row[order], seeds[order]
    new = np.ones(len(order), bool)
    new[1:] = (row[1:] != row[:-1]) | (seeds[1:] != seeds[:-1])
    return order[new]


def _around(block: Block, at: np.ndarray, reach: int) -> pa.Array:
    """For each word its own hash and those of ``reach`` words on both sides, 0 beyond the text."""
    near = at[:, None] + np.arange(-reach, reach + 1)
    row = block.word_row[at]
    inside = (near >= block.first_word[row][:, None]) & (near < block.first_word[row + 1][:, None])
    words = np.where(inside, block.words[np.where(inside, near, 0)] | np.uint64(1), np.uint64(0))
    width = 8 * near.shape[1]
    return pa.Array.from_buffers(pa.binary(width), len(at), [None, pa.py_buffer(words)]).cast(pa.binary())


def _seed_rows(texts: DataFrame, filter_bits: np.ndarray | None, reach: int) -> DataFrame:
    """The seeds of the texts (``id``, ``text``) that the filter lets through: the place of their first words, and the
    hashes of the words around these.

    Without a filter the texts are items, and seeds of under five words are only taken if they are a whole item.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filter_bits)  # of a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, block in text_blocks(batches, "text", fold_case=True):
            for mask, at, seeds in _seeds(block):
                if known is not None:
                    passed = may_contain(known, seeds)
                    at, seeds = at[passed], seeds[passed]
                elif mask >= SPACED:
                    passed = block.n_words[block.word_row[at]] == MASKS[mask, -1] + 1
                    at, seeds = at[passed], seeds[passed]
                if mask >= SPACED:  # one use proves the whole item
                    first = _first_uses(block.word_row[at], seeds)
                    at, seeds = at[first], seeds[first]
                for begin in range(0, len(at), HANDED_ON):
                    some = at[begin:begin + HANDED_ON]
                    row = block.word_row[some]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(row)), pa.array((some - block.first_word[row]).astype(np.int32)),
                         pa.array(block.n_words[row].astype(np.int32)), pa.array(np.full(len(some), mask, np.int32)),
                         pa.array(seeds[begin:begin + HANDED_ON].view(np.int64)), _around(block, some, reach)],
                        ["id", "place", "n_words", "mask", "seed", "around"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, place int, n_words int, mask int, seed long, around binary")


def _best_overlap(doc: np.ndarray, item: np.ndarray, compared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most equal words in any ``compared`` words in a row of the item that hold the seed's first word, and where those begin,
    counted from that word.

    ``doc`` and ``item`` have a row per hit: the words around the seed, which stands in the middle.
    """
    reach = item.shape[1] // 2

    def sums(flags: np.ndarray) -> np.ndarray:
        total = np.zeros((len(flags), 2 * reach + 2), np.int32)
        np.cumsum(flags, axis=1, out=total[:, 1:])
        return np.take_along_axis(total, np.arange(reach + 1) + compared[:, None], axis=1) - total[:, :reach + 1]

    equal = np.where(sums(item != 0) == compared[:, None], sums((doc == item) & (item != 0)), -1)
    equal[np.arange(reach + 1) + compared[:, None] <= reach] = -1  # ends before the seed
    best = equal.argmax(axis=1)
    return equal[np.arange(len(equal)), best], best - reach


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", overlap_words: int = OVERLAP_WORDS,
               least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that repeat part of a benchmark item: a row for each document and item with a leak.

    Columns: the two ids, ``start`` (the document's word at which the best overlap begins), ``matched`` (equal words in
    it) and ``compared`` (``overlap_words``, or all words of a shorter item).  A leak has at least ``least_share``
    of the compared words, each at its place, and among them those of one seed.  That is so for all leaks of thirteen
    words with two changed; in items of 5 to 11 words some places of a change hide a leak, and those with under five
    words must be repeated whole.  Letters A to Z match in either case.
    Null texts, items without words and documents without leaks have no rows; rows that share an id are taken as one
    document.
    """
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).dropna()
    seeds = _seed_rows(items, None, overlap_words - 1)
    known = hash_filter(seeds.select("seed"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Dealt out between reading and comparing: a task with both would hold two Python workers, and their memory.
    found = _seed_rows(texts, known, overlap_words - 1).drop("n_words").repartition("id", "place")
    hits = found.join(
        seeds.select(F.col("id").alias("item"), "n_words", F.col("around").alias("item_around"), "mask", "seed"),
        ["seed", "mask"]).select("id", "item", "place", "n_words", "around", "item_around")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, item = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                         for c in ("around", "item_around"))
            compared = np.minimum(batch.column("n_words").to_numpy(), overlap_words)
            matched, begin = _best_overlap(doc, item, compared)
            start = np.maximum(batch.column("place").to_numpy() + begin, 0)
            kept = np.flatnonzero(matched >= least_share * compared)
            some = batch.take(pa.array(kept))
            yield pa.RecordBatch.from_arrays(
                [some.column("id"), some.column("item"), *(pa.array(x[kept].astype(np.int32)) for x in (start, matched, compared))],
                ["id", "item", "start", "matched", "compared"])

    kinds = [hits.schema[c].dataType.simpleString() for c in ("id", "item")]
    leaks = hits.mapInArrow(verify, f"id {kinds[0]}, item {kinds[1]}, start int, matched int, compared int")
    best = F.max(F.struct("matched", (-F.col("start")).alias("start"), "compared")).alias("best")
    return leaks.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.start")).alias("start"),
        "best.matched", "best.compared")


def drop_leaks(docs: DataFrame, leaks: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without a leak, with all their columns.  Rows with a null id are kept."""
    return docs.join(leaks.select(id_column).distinct(), id_column, "left_anti").select(docs.columns)
