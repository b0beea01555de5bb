"""Toxicity classifier learned from confirmed toxic documents and unlabelled text.

Nobody has to confirm that a document is harmless.  The unlabelled sample holds toxic documents too, in a known share
(the class prior), so the risk of calling a harmless document toxic is that of the unlabelled ones less the toxic part.
Where this difference falls below zero the model has begun to learn single documents by heart, and the step is undone
instead (non-negative risk).

A document's features are the terms that it has and the beginnings of these, so that endings don't matter.  A long text
has more of them by chance, so its length is a feature too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.llm.blocks import NOT_TERM, Block, text_blocks

#: Documents that the classifier is fitted to, at most.
TOXIC_ROWS = 5_000
UNLABELLED_ROWS = 30_000
#: Share of toxic documents where the labels tell nothing about it.
DEFAULT_PRIOR = 0.1
#: Beginnings of terms that count as features, in bytes.
BEGINNINGS = range(4, 11)
#: A feature must be so many standard deviations more frequent in toxic documents than in others.
LEAST_DEVIATION = 5.0
STEPS, RATE, PENALTY = 200, 0.05, 1e-3

_FILTER_BITS = 22
_WHOLE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features (by hash, in ascending order) and of the length, and the value of an empty text."""

    features: np.ndarray
    weights: np.ndarray
    length_weights: np.ndarray
    bias: float


def _features(block: Block, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every feature that a document has, each once; with ``known``, its places there for the hash."""
    starts, ends = block.spans
    rows, hashes = [], []
    if known is not None and not len(known):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    if known is not None:
        likely = np.zeros(1 << _FILTER_BITS, bool)
        likely[known >> np.uint64(64 - _FILTER_BITS)] = True
    for length in (None, *BEGINNINGS):
        if length is None:
            row, found = block.word_row, block.words ^ _WHOLE
        else:
            longer = np.flatnonzero(ends - starts > length)
            row, found = block.word_row[longer], block.span_hashes(starts[longer], starts[longer] + length)
        if known is not None:
            near = np.flatnonzero(likely[found >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(known, found[near]), len(known) - 1)
            near, place = near[known[place] == found[near]], place[known[place] == found[near]]
            row, found = row[near], place.astype(np.uint64)
        rows.append(row)
        hashes.append(found)
    row, found = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


def _lengths(n_terms: np.ndarray) -> np.ndarray:
    """What the model sees of each text's length."""
    size = np.log1p(n_terms) / 5
    return np.stack([size, size ** 3])


def _collected(texts: DataFrame, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and row and hash (or place in ``known``) of all features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches, fold_case=True, breaks=NOT_TERM):
            row, found = _features(block, known)
            width = np.dtype(np.uint64 if known is None else np.uint32)
            stops = np.searchsorted(row, np.arange(block.rows + 1)) * width.itemsize
            yield pa.RecordBatch.from_arrays([pa.BinaryArray.from_buffers(pa.binary(), block.rows, [
                None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(found.astype(width).tobytes())]),
                pa.array(block.n_words)], ["held", "n_terms"])

    table = texts.select("text").mapInArrow(run, "held binary, n_terms long").toArrow()
    held = table["held"].to_pylist()
    width = np.dtype(np.uint64 if known is None else np.uint32)
    sizes = np.array([len(one) // width.itemsize for one in held], np.int64)
    return table["n_terms"].to_numpy(), np.repeat(np.arange(len(held)), sizes), np.frombuffer(b"".join(held), width)


def _frequencies(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """How many of the texts have each known feature.  Every task counts its own; Spark adds these up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for _, block in text_blocks(batches, fold_case=True, breaks=NOT_TERM):
            total += np.bincount(_features(block, known)[1].astype(np.int64), minlength=len(known))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "n"])

    counts = texts.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(known), np.int64)
    found[counts["place"].to_numpy()] = counts["n"].to_numpy()
    return found


def _risk_slopes(values: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """How the non-negative risk changes with each document's value; ``toxic`` flags the confirmed ones."""
    chance = 1 / (1 + np.exp(-np.clip(values, -30, 30)))
    loss = np.logaddexp(0, values)  # of calling the document harmless wrongly
    n_toxic, n_others = toxic.sum(), (~toxic).sum()
    harmless = np.where(toxic, -prior * chance / n_toxic, chance / n_others)
    if loss[~toxic].mean() < prior * loss[toxic].mean():
        return -harmless
    return harmless + np.where(toxic, prior * (chance - 1) / n_toxic, 0)


def train(row: np.ndarray, feature: np.ndarray, value: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with the least non-negative risk.

    Document ``row`` has ``feature`` with ``value``; ``toxic`` flags the confirmed documents.
    """
    n_features = int(feature.max(initial=-1)) + 1
    slopes, weights = np.zeros(n_features + 1), np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        slope = _risk_slopes(np.bincount(row, value * weights[feature], len(toxic)) + weights[-1], toxic, prior)
        slopes[:-1] = np.bincount(feature, value * slope[row], n_features) + PENALTY * weights[:-1]
        slopes[-1] = slope.sum()
        mean, spread = 0.9 * mean + 0.1 * slopes, 0.99 * spread + 0.01 * slopes ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS,
                 unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``), of which ``labels`` (``doc_id``, ``toxic``) confirms some as toxic (1).

    The fit takes the documents whose ids hash lowest: ``toxic_rows`` confirmed ones and ``unlabelled_rows`` of all, so a
    rerun takes the same.  All labels of ``docs`` count for the share of toxic ones.  Without confirmed documents there is
    nothing to learn: the result is None.
    """
    known = labels.select("doc_id", "toxic").dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not share:
        return None
    prior = share if share < 0.9 else DEFAULT_PRIOR

    def sample(ids: DataFrame, rows: int) -> DataFrame:
        chosen = ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")  # at most so many ids

    toxic_terms, toxic_row, hashes = _collected(sample(known.where("toxic = 1"), toxic_rows))
    n_toxic = len(toxic_terms)
    features, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    frequent = times >= max(3, n_toxic // 1000)
    if not frequent.any():
        return None
    features, others = features[frequent], sample(docs, unlabelled_rows)
    in_toxic = (times[frequent] + 0.5) / (n_toxic + 1)
    n_others = others.count()
    in_all = (_frequencies(others, features) + 0.5) / (n_others + 1)
    telling = (in_toxic - in_all) / np.sqrt(in_all * (1 - in_all) / n_toxic) > LEAST_DEVIATION
    number = np.full(len(frequent), -1)
    number[np.flatnonzero(frequent)[telling]] = np.arange(telling.sum())
    features, scale, place = features[telling], np.log(in_toxic / in_all)[telling], number[place]
    toxic_row, place = toxic_row[place >= 0], place[place >= 0]
    terms, row, found = _collected(others, features)
    found, size = np.concatenate([place, found.astype(np.int64)]), _lengths(np.concatenate([toxic_terms, terms]))
    every = np.arange(n_toxic + len(terms))
    weights, bias = train(np.concatenate([toxic_row, row + n_toxic, *[every] * len(size)]),
                          np.concatenate([found, *(np.full(len(every), len(scale) + k) for k in range(len(size)))]),
                          np.concatenate([scale[found], *size]), every < n_toxic, prior)
    return ToxicityModel(features, weights[:len(scale)] * scale, weights[len(scale):], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is toxic.

    Null and empty texts have no terms and get the same low score as harmless ones.  Repeated rows are scored one by one;
    other columns are not read.  Without a model every score is 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, fold_case=True, breaks=NOT_TERM):
            value = np.full(block.rows, -np.inf)
            if model is not None:
                value = model.bias + model.length_weights @ _lengths(block.n_words)
            if model is not None and len(model.features):
                row, feature = _features(block, model.features)
                value += np.bincount(row, model.weights[feature.astype(np.int64)], block.rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-value)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
