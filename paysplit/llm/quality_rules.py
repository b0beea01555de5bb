"""Quality rules: counts over each document, a base rule, and boosted trees learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.llm import boosting
from paysplit.llm.blocks import Block, mix, text_blocks

#: Labelled documents that the trees are fitted to, at most.
SAMPLE_ROWS = 20_000
#: Documents whose probability of being good is lower are rejected.
LEAST_PROBABILITY = 0.2

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and whether the probability may only fall (-1) as the value rises.
FEATURES = {"symbols_per_char": -1, "repeated_words": -1, "repeated_lines": -1, "word_length": 0,
            "distinct_words": 0, "log_words": 0}
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _again(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur twice or more."""
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(len(keys), bool)
    return repeated[np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)] == keys


def _in_document(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that differ between documents, so that equal ones lie in the same document."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line, per document."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))  # a document may follow on a line break
    row = np.searchsorted(block.bounds, starts, side="right") - 1
    inside = row < block.rows  # a line break at the very end of the block starts no line in it
    starts, row = starts[inside], row[inside]
    stops = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, starts)], block.bounds[row + 1])
    wordy = np.searchsorted(block.spans[0], stops) > np.searchsorted(block.spans[0], starts)
    starts, stops, row = starts[wordy], stops[wordy], row[wordy]
    keys = _in_document(block.span_hashes(starts, stops), row)
    _, first = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return np.bincount(row[later], minlength=block.rows)


def _repeated_words(block: Block, length: int = 5) -> np.ndarray:
    """Words within runs of ``length`` words that a document has twice or more, per document."""
    runs, at = block.runs(length)
    found = at[_again(_in_document(runs, block.word_row[at]))]
    cover = np.zeros(len(block.words) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.subtract.at(cover, found + length, 1)
    return np.bincount(block.word_row[np.cumsum(cover[:-1]) > 0], minlength=block.rows)


def _statistics(block: Block) -> dict[str, np.ndarray]:
    wide = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])  # code points up to each byte
    starts, ends = block.spans
    chars = np.bincount(block.word_row, wide[ends] - wide[starts], block.rows).astype(np.int64)
    row_words = np.unique(_in_document(block.words, block.word_row), return_index=True)[1]
    return {"n_words": block.n_words, "word_chars": chars, "n_symbols": block.per_row(_SYMBOL[block.data]),
            "n_dup_lines": _repeated_lines(block), "n_repeat_words": _repeated_words(block),
            "n_distinct_words": np.bincount(block.word_row[row_words], minlength=block.rows)}


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.stack([counts["n_symbols"] / chars, counts["n_repeat_words"] / words, counts["n_dup_lines"] / words,
                     chars / words, counts["n_distinct_words"] / words ** 0.8, np.log(words)], 1)


def _mapped(docs: DataFrame, id_column: str, text_column: str, trees: boosting.Trees | None) -> DataFrame:
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, "text"):
            counts = _statistics(block)
            good = np.ones(block.rows) if trees is None else trees.probability(_features(counts))
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, counts.values()), pa.array(good)],
                                             ["id", *counts, "probability"])

    wanted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    longs = ", ".join(f"{c} long" for c in (*COUNTS, "n_distinct_words"))
    return wanted.mapInArrow(run, f"id {kind}, {longs}, probability double")


def fit_quality_trees(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> boosting.Trees | None:
    """Learn from labelled documents (label 1 good, 0 bad).

    The sample is the ``sample_rows`` labels whose ids hash lowest, so a rerun takes the same ones and only their
    documents are analysed.  Without both good and bad documents there is nothing to learn: the result is None.
    """
    key = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
    chosen = key.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.join(F.broadcast(chosen), "id")  # at most sample_rows short rows
    rows = (_mapped(found, "id", "text", None).join(F.broadcast(chosen), "id")
            .orderBy("id", "n_words").limit(sample_rows).toPandas())
    if rows["label"].nunique() < 2:
        return None
    counts = {c: rows[c].to_numpy() for c in (*COUNTS, "n_distinct_words")}
    return boosting.fit(_features(counts), rows["label"].to_numpy(float), np.array(list(FEATURES.values())))


def apply_quality_rules(docs: DataFrame, trees: boosting.Trees | None, id_column: str = "doc_id",
                        text_column: str = "text", least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """One row per document: its counts, the base rule's result, the trees' probability and the verdict.

    The base rule fails documents of under 10 words and those with over a fifth of their words in repeated runs
    of five.  A null or empty text has no words and fails.  Repeated ids are judged row by row; other columns of
    ``docs`` are not read.  Without trees only the base rule decides.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return _mapped(docs, id_column, text_column, trees).select(
        F.col("id").alias(id_column), *COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("probability") >= least_probability)).alias("kept"), "probability")
