"""Substring deduplication by content-defined chunking.

A gear hash rolls over the bytes of a text and looks back over the last 32.  Where it hits a pattern at a space or line
feed, a chunk ends; where those 32 bytes have neither, as in Chinese or Thai, it may end before any character.  The ends depend only on the text around them, so a passage falls into the same chunks
wherever it stands and whatever was inserted before it.  Chunks with equal digests in several documents are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysplit.llm.blocks import Block, mix, text_blocks

#: Bytes that the rolling hash sees.
WINDOW = 32
#: Every so many spaces and line feeds end a chunk, on average; a power of two.
SPACING = 4
#: The same for characters without a space or line feed in the window before them.
CHARACTER_SPACING = 8
#: A chunk doesn't end within so many bytes of the last place where one could.
LEAST_CHUNK = 12
#: Bytes that neighbouring repeated chunks must have together to count as a repeated passage.
LEAST_PASSAGE = 80

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def _rolling(data: np.ndarray) -> np.ndarray:
    """Gear hash at every byte: each byte's random number, shifted left once for every byte after it."""
    hashes, reach = _GEAR[data], 1
    while reach < WINDOW:
        longer = hashes.copy()
        longer[reach:] += hashes[:-reach] << np.uint32(reach)
        hashes, reach = longer, 2 * reach
    return hashes


def chunk_ends(block: Block) -> np.ndarray:
    """Places after the last byte of every chunk; every document with bytes ends one."""
    spaces = np.flatnonzero((block.data == 32) | (block.data == 10))
    hashes = _rolling(block.data)
    hits = spaces[hashes[spaces] >> np.uint32(32 - SPACING.bit_length() + 1) == 0] + 1
    letters = np.flatnonzero((hashes >> np.uint32(32 - CHARACTER_SPACING.bit_length() + 1) == 0)
                             & ((block.data & 0xC0) != 0x80))
    last_space = np.concatenate([[-WINDOW], spaces])[np.searchsorted(spaces, letters, side="right")]
    hits = np.sort(np.concatenate([hits, letters[letters - last_space >= WINDOW]]))
    start = block.bounds[np.searchsorted(block.bounds, hits, side="left") - 1]
    hits = hits[hits - start >= WINDOW]  # nearer to its start, the hash would see the document before
    apart = np.diff(hits, prepend=-LEAST_CHUNK) >= LEAST_CHUNK
    return np.unique(np.concatenate([hits[apart], block.bounds[1:][np.diff(block.bounds) > 0]]))


def _chunks(texts: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``stop`` (bytes in the text) and ``digest`` of every chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, "text"):
            stops = chunk_ends(block)
            row = np.searchsorted(block.bounds, stops, side="left") - 1
            starts = np.maximum(np.concatenate([[0], stops[:-1]]), block.bounds[row]) if len(stops) else stops
            digests = block.span_hashes(starts, stops).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), *(pa.array((x - block.bounds[row]).astype(np.int32))
                                                          for x in (starts, stops)), pa.array(digests)],
                ["id", "start", "stop", "digest"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, start int, stop int, digest long")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least_passage: int = LEAST_PASSAGE) -> DataFrame:
    """Passages that a document with a lower id has too: a row for each, with ``start`` and ``stop`` (bytes of the
    UTF-8 text) and ``first_ids``, the lowest ids of the documents that have its chunks.

    Neighbouring repeated chunks make one passage.  A copy of a whole document is one passage.  The edges of a passage
    lie in chunks that reach beyond it, so up to some 80 bytes at either end may be missing.  Repeats within a document
    don't count.  Null texts and rows with a null id have no passages; rows that share an id are taken as one document.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    chunks = _chunks(texts)
    owners = (chunks.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("digest", "first"))
    later = chunks.join(owners, "digest").where("id > first")
    in_text = Window.partitionBy("id").orderBy("start", "stop")
    begins = F.coalesce((F.col("start") > F.lag("stop").over(in_text)).cast("int"), F.lit(0))
    passages = (later.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(in_text))
                .groupBy("id", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                                              F.array_sort(F.collect_set("first")).alias("first_ids")))
    return passages.where(F.col("stop") - F.col("start") >= least_passage).select(
        F.col("id").alias(id_column), "start", "stop", "first_ids")


def remove_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` with the passages cut out of their texts.  A text that was all repeats is left empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("row").flatten()
            texts = []
            for text, spans in zip(columns[place].to_pylist(), batch.column("spans").to_pylist(), strict=True):
                if text is not None and spans:
                    data, at, kept = text.encode(), 0, []
                    for span in spans:
                        kept.append(data[at:span["start"]])
                        at = span["stop"]
                    text = b"".join([*kept, data[at:]]).decode()
                texts.append(text)
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    names, place = docs.columns, docs.columns.index(text_column)
    spans = passages.groupBy(F.col(id_column).alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    return rows.join(spans, "id", "left").select("row", "spans").mapInArrow(cut, docs.schema)
