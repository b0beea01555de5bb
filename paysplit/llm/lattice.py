"""Language-model scores that add up all ways to cut a text into subwords.

An existing subword vocabulary gives the pieces; how often they occur in the training words gives their
probabilities.  A word's probability is the sum over all its segmentations, found by a forward recursion in log space.
Words of the training texts are pieces too, each with a little less than its share of them; the rest is what the
subwords have to share.  No piece spans two words, so a text's log probability is the sum over its words and its end.

Every different word is counted and scored once, in a table that is as large as the corpus's vocabulary.  Documents
look up frequent words in a copy of bounded size; only the rare rest is shuffled to the table, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysplit.llm.blocks import Block, text_blocks
from paysplit.session import stored

#: Words that every task holds a copy of, at most: the most frequent ones.
FREQUENT_WORDS = 1 << 19
#: Taken from the uses of every training word, for the segmentations into smaller pieces.
DISCOUNT = 0.5
_FILTER_BITS = 22


@dataclass(frozen=True)
class Pieces:
    """Pieces of two bytes or more by their hashes, and their log probabilities; then those of single bytes.  The space
    before a word is part of its first piece."""

    hashes: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    single: np.ndarray

    @classmethod
    def from_counts(cls, vocabulary_file: str, counts: np.ndarray) -> Pieces:
        """``counts`` has the uses of each piece id; one is added to each."""
        model = SentencePieceProcessor(model_file=vocabulary_file)
        share = np.log((counts + 1.0) / (counts.sum() + len(counts)))
        single, found = np.full(256, -np.inf), {}
        for k in range(model.get_piece_size()):
            if model.is_control(k) or model.is_unknown(k):
                continue
            piece = model.id_to_piece(k)
            data = bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
            if len(data) == 1:
                single[data[0]] = np.logaddexp(single[data[0]], share[k])
            elif b" " not in data[1:]:
                found[data.decode()] = share[k]
        block = Block(pa.array(list(found)))
        hashes = block.span_hashes(block.bounds[:-1], block.bounds[1:])
        order = np.argsort(hashes)
        return cls(hashes[order], np.array(list(found.values()))[order], np.unique(np.diff(block.bounds)), single)

    def marginal(self, block: Block) -> np.ndarray:
        """Log probability of each text of the block, a word with a space before it, over all segmentations."""
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        stop = np.repeat(block.bounds[1:], np.diff(block.bounds))
        row = np.repeat(np.arange(block.rows), np.diff(block.bounds))
        every = np.arange(len(block.data))
        starts, lengths, scores = [every], [np.ones(len(every), np.int64)], [self.single[block.data]]
        for length in self.lengths:
            at = every[every + length <= stop]
            hashes = block.span_hashes(at, at + length)
            likely = seen[hashes >> np.uint64(64 - _FILTER_BITS)]
            at, hashes = at[likely], hashes[likely]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes
            starts.append(at[hit])
            lengths.append(np.full(int(hit.sum()), length))
            scores.append(self.scores[place[hit]])
        start, length, score = (np.concatenate(x) for x in (starts, lengths, scores))
        step = (start + length - block.bounds[row[start]]) * 256 + length  # one edge per word in each step
        order = np.argsort(step, kind="stable")
        start, length, score, step = start[order], length[order], score[order], step[order]
        start += row[start]  # a word of n bytes has n + 1 places
        total = np.full(len(block.data) + block.rows, -np.inf)
        total[block.bounds[:-1] + np.arange(block.rows)] = 0
        edges = np.concatenate([[0], np.flatnonzero(np.diff(step)) + 1, [len(step)]])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            here = start[a:b]
            there = here + length[a:b]
            total[there] = np.logaddexp(total[there], total[here] + score[a:b])
        return total[block.bounds[1:] + np.arange(block.rows)]


def _word_counts(texts: DataFrame) -> DataFrame:
    """Every different word with its number of uses in rows that teach; ``texts`` has ``text`` and ``teaches``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, "text", fold_case=True):
            teaches = part.column("teaches").to_numpy(zero_copy_only=False)
            _, first, place = np.unique(block.words, return_index=True, return_inverse=True)
            uses = np.bincount(place, teaches[block.word_row], len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([block.texts(first), pa.array(uses)], ["word", "uses"])

    return texts.mapInArrow(run, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


def _piece_uses(words: DataFrame, vocabulary_file: str) -> np.ndarray:
    """How often the vocabulary's own segmentation of the training words uses each piece."""
    size = SentencePieceProcessor(model_file=vocabulary_file).get_piece_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = SentencePieceProcessor(model_file=vocabulary_file), np.zeros(size)
        for batch in batches:
            found = model.encode(batch.column("word").to_pylist(), num_threads=1)
            uses = batch.column("uses").to_numpy()
            each = np.repeat(uses, np.fromiter(map(len, found), np.int64, len(found)))
            total += np.bincount(np.fromiter((k for ids in found for k in ids), np.int64, len(each)), each, size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["piece", "uses"])

    rows = words.where("uses > 0").mapInArrow(run, "piece long, uses long").groupBy("piece").agg(F.sum("uses"))
    uses = np.zeros(size, np.int64)
    for piece, n in rows.collect():  # a row per piece of the vocabulary at most
        uses[piece] = n
    return uses


def _scored_words(words: DataFrame, pieces: Pieces, train_tokens: int, different: int) -> DataFrame:
    """``word`` (its hash), ``uses`` and ``score``, its log10 probability."""
    left = np.log(DISCOUNT * different / train_tokens) if train_tokens else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, "spaced", 1 << 18):
            plain = Block(part.column("word"))
            hashes = plain.span_hashes(plain.bounds[:-1], plain.bounds[1:]).view(np.int64)
            uses = part.column("uses").to_numpy()
            score = left + pieces.marginal(block)
            seen = uses > 0
            score[seen] = np.logaddexp(score[seen], np.log((uses[seen] - DISCOUNT) / train_tokens))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), part.column("uses"), pa.array(score / np.log(10))],
                                             ["word", "uses", "score"])

    spaced = words.select("word", "uses", F.concat(F.lit(" "), "word").alias("spaced"))
    return spaced.mapInArrow(run, "word long, uses long, score double")


def _frequency(uses: str = "uses") -> Column:
    """A rank of at most some 1,000 that rises with the number of uses."""
    return F.floor(16 * F.log2(F.col(uses) + 1))


def _frequent(words: DataFrame, most: int) -> tuple[int, tuple[np.ndarray, ...]]:
    """The least frequency at which there are at most ``most`` words, and those words sorted by hash."""
    groups = words.groupBy(_frequency().alias("rank")).agg(F.count("*").alias("n")).orderBy(F.desc("rank")).collect()
    totals = np.cumsum([group["n"] for group in groups])
    within = int((totals <= most).sum())
    least = groups[within - 1]["rank"] if within else groups[0]["rank"] + 1 if groups else 0
    hashes, uses, scores = (x.to_numpy() for x in words.where(_frequency() >= least).toArrow().columns)
    order = np.argsort(hashes.view(np.uint64))
    return least, (hashes.view(np.uint64)[order], uses[order], scores[order])


def score_texts(docs: DataFrame, teaches: Column, vocabulary_file: str, id_column: str = "doc_id",
                text_column: str = "text", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """One row per document id with the log10 probability of its text.

    The model learns from the rows for which ``teaches`` is true.  Letters A to Z count as lower case.  Columns:
    ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in training), ``train_tokens`` (tokens in
    training), ``base_score`` (token frequencies with one added use per token and one unknown one) and ``score``.
    A null text is an empty one and has only its end.  Texts that share an id are scored together.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        F.coalesce(teaches, F.lit(False)).alias("teaches"))
    words = _word_counts(texts).checkpoint()
    totals = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count_if(F.col("uses") > 0)).first()
    ends = texts.where("teaches").count()
    n_train, n_different = totals[0] + ends, totals[1] + (ends > 0)
    pieces = Pieces.from_counts(vocabulary_file, _piece_uses(words, vocabulary_file))
    scored = _scored_words(words, pieces, n_train, n_different).checkpoint()
    end_score = np.log10((ends - DISCOUNT) / n_train) if ends else 0.0
    least, frequent = _frequent(scored, frequent_words)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)  # three numbers for each of frequent_words words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, uses, scores = shared.value
        logs = np.log10(uses + 1.0)
        for part, block in text_blocks(batches, "text", fold_case=True):
            different, number = np.unique(block.words, return_inverse=True)
            place = np.minimum(np.searchsorted(hashes, different), max(len(hashes) - 1, 0))
            found = hashes[place] == different if len(hashes) else np.zeros(len(different), bool)
            hit = found[number]
            place, row = place[number[hit]], block.word_row[hit]
            known = np.bincount(row, uses[place] > 0, block.rows).astype(np.int64)
            rest = np.concatenate([[0], np.cumsum(~hit)])[block.first_word].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(block.n_words + 1), pa.array(known + (ends > 0)),
                pa.array(np.bincount(row, logs[place], block.rows) + np.log10(ends + 1.0)),
                pa.array(np.bincount(row, scores[place], block.rows) + end_score),
                pa.ListArray.from_arrays(pa.array(rest), pa.array(block.words[~hit].view(np.int64)))],
                ["id", "n_tokens", "n_known", "logs", "score", "rare"])

    kind = texts.schema["id"].dataType.simpleString()
    sums = ["n_tokens", "n_known", "logs", "score"]
    looked_up = stored(texts.mapInArrow(
        run, f"id {kind}, n_tokens long, n_known long, logs double, score double, rare array<long>"), "text-scores")
    rare = looked_up.select("id", F.explode("rare").alias("word")).join(
        scored.where(_frequency() < least), "word").select(
        "id", F.lit(0).cast("long").alias("n_tokens"), (F.col("uses") > 0).cast("long").alias("n_known"),
        F.log10(F.col("uses") + 1).alias("logs"), "score")
    found = looked_up.select("id", *sums).unionByName(rare).groupBy("id").agg(*[F.sum(c).alias(c) for c in sums])
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(n_train + n_different + 1)))
    return found.select(F.col("id").alias(id_column), "n_tokens", "n_known",
                        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
