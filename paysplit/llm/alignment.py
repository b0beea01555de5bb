"""Alignment of two tokenizers: which token ids of one vocabulary stand for which ids of the other.

Both token sequences of a text are cut where tokens of both end at the same byte.  Within such a group every id of the
first vocabulary is linked to every id of the second.  How many documents hold an id pair linked is counted over the
whole corpus:

1. all documents are aligned once, and the id pairs that each has linked are stored;
2. every task counts the documents of each id pair that it meets;
3. the distinct pairs get a minimal perfect hash function, which numbers n pairs from 0 to n - 1 without storing them;
4. the tasks' counts become dense vectors in the order of these numbers, which are summed along a tree;
5. the stored pairs of every document are looked up in these counts.

No token of either vocabulary spans the start of a word, so each word is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paysplit.llm.blocks import mix, slices
from paysplit.session import stored

#: Words whose alignment a task remembers; beyond that it forgets those met once.
MEMORY_WORDS = 250_000
#: Text characters that are aligned together; a longer document is a block of its own.
BLOCK_CHARS = 1 << 20
#: Characters of new words that are encoded together.
JOINED_CHARS = 1 << 13
#: Id pairs that one hash function numbers, and functions whose counts a task holds when it looks pairs up.
SHARD_PAIRS = 1 << 18
HELD_SHARDS = 16
#: Count vectors that one task adds up.
TREE_WIDTH = 16

#: Characters that at least one of the tokenizers takes for white space or joins with it.
_BLANK = r"\s\x1c-\x1f\x85\xa0\u180e\u200b-\u200d\u2060\ufeff"
_BLANKS = frozenset(regex.findall(f"[{_BLANK}]", "".join(map(chr, range(1 << 16)))))
#: A word starts at a single space between other characters; both tokenizers always cut there.
_WORD_START = regex.compile(f"(?<=[^ ])(?= [^{_BLANK}])")


class Tokenizers:
    """A byte-level vocabulary (first) and one of pieces with byte fallback (second), with the bytes of all their ids."""

    def __init__(self, byte_file: str, piece_file: str):
        self.first, self.second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        pieces = [self.second.id_to_piece(k) for k in range(self.second.vocab_size())]
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace("▁", " ").encode()
                      for k, piece in enumerate(pieces)]
        sizes = {k: len(piece) for piece, k in json.loads(self.first.to_str())["model"]["vocab"].items()}
        sizes |= {k: len(token.content.encode()) for k, token in self.first.get_added_tokens_decoder().items()}
        self.first_sizes = np.array([sizes.get(k, 0) for k in range(max(sizes) + 1)], np.int64)
        self.second_sizes = np.array([len(piece) for piece in self.bytes], np.int64)

    @cached_property
    def decimals(self) -> list[str]:
        """Every id as text, followed by each of the three marks of a digest."""
        return [f"{k}{mark}" for k in range(max(len(self.first_sizes), len(self.bytes))) for mark in ",|;"]


_loaded: dict[tuple[str, str], Tokenizers] = {}


def _tokenizers(files: tuple[str, str]) -> Tokenizers:
    """The worker's own tokenizers, which later tasks use again."""
    if files not in _loaded:
        _loaded[files] = Tokenizers(*files)
    return _loaded[files]


class _Grower:
    """A growing array of numbers."""

    def __init__(self, start: list[int] | np.ndarray):
        self.held, self.size = np.array(start, np.int64), len(start)

    def extend(self, more: np.ndarray) -> None:
        if self.size + len(more) > len(self.held):
            self.held = np.concatenate([self.held[:self.size], np.zeros(self.size + len(more) + 1024, np.int64)])
        self.held[self.size:self.size + len(more)] = more
        self.size += len(more)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.held[at]


class _Words(dict):
    """Numbers of the words aligned so far.  A word that starts like white space has none: its text is cut with care."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        if not word or word[0] in _BLANKS:
            return -1
        return self.add(word, f" {word}")

    def add(self, key: str, text: str) -> int:
        self.new.append(text)
        self[key] = number = len(self)
        return number


class Aligner:
    """Aligns texts and remembers the alignment of their words.

    ``links`` has the id pairs of all words in turn, one for each link; ``stops`` says where each word's end.
    """

    def __init__(self, tokenizers: Tokenizers, digests: bool = False):
        self.tokenizers, self.digests = tokenizers, digests
        self.words, self.links, self.stops = _Words(), _Grower([]), _Grower([0])
        self.sizes = [_Grower([]) for _ in range(3)]  # tokens of the first and second vocabulary, and groups
        self.broken, self.texts = _Grower([]), []
        self.uses = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Forget the words met once, or all if too many would be left."""
        keep = np.flatnonzero(self.uses > 1)
        if len(keep) > MEMORY_WORDS // 2:
            keep = keep[:0]
        links, _ = self.document_links(keep, keep)
        stops = np.cumsum(self.stops[keep + 1] - self.stops[keep])
        self.links, self.stops = _Grower(links), _Grower([0, *stops])
        self.sizes, self.broken = [_Grower(sizes[keep]) for sizes in self.sizes], _Grower(self.broken[keep])
        known, kept = list(self.words), keep.tolist()
        self.words = _Words()
        self.words.update((known[k], number) for number, k in enumerate(kept))
        self.texts = [self.texts[k] for k in kept] if self.digests else []
        self.uses = np.zeros(len(keep), np.int64)

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts in turn, and the number of words of each."""
        if len(self.words) > MEMORY_WORDS:
            self.forget()
        found = [list(map(self.words.__getitem__, text.split(" "))) if text else [] for text in texts]
        for k, numbers in enumerate(found):
            if numbers and min(numbers) < 0:
                found[k] = [self.words[word] if word in self.words else self.words.add(word, word)
                            for word in _WORD_START.split(f" {texts[k]}")]
        self._learn()
        numbers = np.fromiter(chain.from_iterable(found), np.int64)
        uses = np.bincount(numbers, minlength=len(self.words))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return numbers, np.array([len(numbers) for numbers in found], np.int64)

    def _learn(self) -> None:
        """Align the new words, many at a time."""
        new, self.words.new = self.words.new, []
        held, size = [], 0
        for word in new:
            held.append(word)
            size += len(word)
            # What follows white space at the end of a text would change how it is cut.
            if size > JOINED_CHARS or word[-1] == " " or word[1:2] in _BLANKS:
                self._learn_all(held)
                held, size = [], 0
        self._learn_all(held)

    def _learn_all(self, words: list[str]) -> None:
        if len(words) > 1 and (words[-1][-1] == " " or words[-1][1:2] in _BLANKS):
            self._learn_all(words[:-1])
            words = words[-1:]
        if not words:
            return
        t, text = self.tokenizers, "".join(words)
        plain = text.encode()
        first = np.array(t.first.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        second = np.array(t.second.encode(text[1:]), np.int64)
        first_ends, second_ends = np.cumsum(t.first_sizes[first]), np.cumsum(t.second_sizes[second])
        good = first_ends[-1] == len(plain) and b"".join(map(t.bytes.__getitem__, second.tolist())) == plain
        if not good and len(words) > 1:
            for word in words:
                self._learn_all([word])
            return
        self.broken.extend(np.full(len(words), not good))
        if not good:
            first = second = first_ends = second_ends = np.empty(0, np.int64)
        ends = np.cumsum([len(word.encode()) for word in words]) if len(plain) > len(text) else np.cumsum(
            [len(word) for word in words])
        cuts = np.intersect1d(first_ends, second_ends, assume_unique=True)
        group, other = np.searchsorted(cuts, first_ends), np.searchsorted(cuts, second_ends)
        start = np.searchsorted(other, np.arange(len(cuts) + 1))
        width = np.diff(start)[group]
        token = np.repeat(np.arange(len(first)), width)
        partner = np.arange(len(token)) - np.repeat(np.cumsum(width) - width, width) + start[group[token]]
        self.links.extend(first[token] << 32 | second[partner])
        self.stops.extend(self.stops.held[self.stops.size - 1] + np.searchsorted(first_ends[token], ends, side="right"))
        for sizes, at in zip(self.sizes, (first_ends, second_ends, cuts), strict=True):
            sizes.extend(np.diff(np.searchsorted(at, ends, side="right"), prepend=0))
        if self.digests:
            self._write(first, second, group, other, first_ends, second_ends, ends)

    def _write(self, first, second, group, other, first_ends, second_ends, ends) -> None:
        """Each word's part of the digest: ids joined by commas, vocabularies by a bar, groups by semicolons."""
        place = np.concatenate([group * 2, other * 2 + 1])
        order = np.argsort(place, kind="stable")
        place = np.append(place[order], -1)
        mark = np.where(place[1:] == place[:-1], 0, np.where(place[:-1] % 2 == 0, 1, 2))
        parts = list(map(self.tokenizers.decimals.__getitem__, (np.concatenate([first, second])[order] * 3 + mark).tolist()))
        stops = np.searchsorted(first_ends, ends, side="right") + np.searchsorted(second_ends, ends, side="right")
        begin = 0
        for stop in stops.tolist():
            self.texts.append("".join(parts[begin:stop]))
            begin = stop

    def document_links(self, numbers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id pairs of all words in turn, and the row of each."""
        sizes = self.stops[numbers + 1] - self.stops[numbers]
        at = np.arange(sizes.sum()) + np.repeat(self.stops[numbers] - np.cumsum(sizes) + sizes, sizes)
        return self.links[at], np.repeat(rows, sizes)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Document ids and texts, some documents at a time."""
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        start = held = 0
        for k, text in enumerate(texts):
            if held and held + len(text) > BLOCK_CHARS:
                yield batch.column("doc_id").slice(start, k - start), texts[start:k]
                start, held = k, 0
            held += len(text)
        if texts:
            yield batch.column("doc_id").slice(start), texts[start:]


def _aligned(aligner: Aligner, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and their rows, without the texts that the second vocabulary can't give back."""
    numbers, sizes = aligner.align(texts)
    rows = np.repeat(np.arange(len(texts)), sizes)
    bad = np.zeros(len(texts), bool)
    bad[rows[aligner.broken[numbers] > 0]] = True
    keep = ~bad[rows]
    return numbers[keep], rows[keep]


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each row's numbers; row k has those from ``bounds[k]`` to ``bounds[k + 1]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows in turn, and the bounds of each row's."""
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held else np.empty(0, np.uint8)
    return np.frombuffer(data.tobytes(), kind), (bounds - bounds[0]) // np.dtype(kind).itemsize


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each row's sum, in whole numbers."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


_SIZES = ("n_a", "n_b", "n_groups")


def _alignments(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Sizes and digest of every document, its distinct id ``pairs`` and how many ``times`` it has each linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(_tokenizers(files), digests=True)
        for ids, texts in _blocks(batches):
            numbers, rows = _aligned(aligner, texts)
            every = np.arange(len(texts) + 1)
            bounds = np.searchsorted(rows, every)
            parts = list(map(aligner.texts.__getitem__, numbers.tolist()))
            digests = [hashlib.sha256("".join(parts[a:b])[:-1].encode()).hexdigest() if b > a else ""
                       for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            words, uses = np.unique(rows << 32 | numbers, return_counts=True)
            pairs, word = aligner.document_links(words & 0xFFFFFFFF, np.arange(len(words)))
            row = words[word] >> 32
            order = np.lexsort((pairs, row))
            pairs, row, times = pairs[order], row[order], uses[word[order]]
            first = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(row, prepend=-1))
            times = np.add.reduceat(times, first) if len(first) else times
            own = np.searchsorted(row[first], every)
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), *(pa.array(_sums(sizes[numbers], bounds)) for sizes in aligner.sizes),
                 _packed(pairs[first], own), _packed(times.astype(np.int32), own), pa.array(digests, pa.string())],
                ["doc_id", *_SIZES, "pairs", "times", "groups_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, pairs binary, times binary, groups_sha256 string")


# -- counting ---------------------------------------------------------------------------------

def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``: in how many of its documents each task met each id pair."""

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate([pairs for pairs, _ in held]), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = (np.empty(0, np.int64), np.empty(0, np.int64)), [], 0
        for part in slices(batches, "pairs"):
            held.append(np.unique(_unpacked(part.column("pairs"), np.int64)[0], return_counts=True))
            size += len(held[-1][0])
            if size > max(len(total[0]), 1 << 20):
                total, held, size = merged([total, *held]), [], 0
        pairs, n = merged([total, *held])
        yield from pa.table({"pair": pairs, "n": n}).to_batches(max_chunksize=1 << 16)

    return aligned.select("pairs").mapInArrow(run, "pair long, n long")


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 to n - 1 in about half a byte each.

    Every level is a row of bits, twice as many as keys are left.  A key whose place no other key shares sets the bit
    there and is done; the others go on to the next level.  A key's number is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sums = [np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits) for bits in levels]
        totals = np.cumsum([0, *(int(s[-1]) + int(np.bitwise_count(b[-1])) for s, b in zip(sums, levels, strict=True))])
        self.before = [s + t for s, t in zip(sums, totals, strict=False)]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size * 64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = len(keys) // 32 + 1
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place.astype(np.int64), minlength=size * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; one that is not in the set gets any number, or -1."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = self._place(keys[left], level, len(bits))
            word, bit = bits[place >> np.uint64(6)], place & np.uint64(63)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1)))
            found[left[hit]] = self.before[level][place[hit] >> np.uint64(6)] + below
            left = left[~hit]
        return found

    def to_bytes(self) -> bytes:
        return np.concatenate([np.array([len(self.levels), *map(len, self.levels)], np.uint64), *self.levels]).tobytes()

    @classmethod
    def from_bytes(cls, held: bytes) -> PerfectHash:
        words = np.frombuffer(held, np.uint64)
        sizes = words[1:1 + int(words[0])].astype(np.int64)
        return cls(np.split(words[1 + len(sizes):], np.cumsum(sizes)[:-1]) if len(sizes) else [])


def _count_vectors(counts: DataFrame) -> DataFrame:
    """One row per shard of the id pairs: ``shard``, ``function``, ``keys`` and ``n``, both in the order of its numbers."""
    spark = counts.sparkSession
    shards = -(-counts.select("pair").distinct().count() // SHARD_PAIRS) or 1
    counts = counts.withColumn("shard", F.pmod(F.xxhash64("pair"), F.lit(shards)).cast("int"))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        keys = rows["pair"].to_numpy()
        function = PerfectHash.of(keys)
        ordered = np.empty(len(keys), np.int64)
        ordered[function.numbers(keys)] = keys
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "function": [function.to_bytes()],
                         "keys": [ordered.tobytes()]})

    functions = stored(counts.select("shard", "pair").distinct().groupBy("shard").applyInArrow(
        build, "shard int, function binary, keys binary"), "pair-functions")
    # Half a byte for each distinct pair.
    held = spark.sparkContext.broadcast({row.shard: bytes(row.function) for row in functions.select("shard", "function").collect()})

    def dense(key: tuple, rows: pa.Table) -> pa.Table:
        keys = rows["pair"].to_numpy()
        number = PerfectHash.from_bytes(held.value[key[0].as_py()]).numbers(keys)
        return vector(key, np.bincount(number, rows["n"].to_numpy()).astype(np.int64))

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        vectors = [np.frombuffer(n, np.int64) for n in rows["n"].to_pylist()]
        total = np.zeros(max(map(len, vectors)), np.int64)
        for one in vectors:
            total[:len(one)] += one
        return vector(key, total)

    def vector(key: tuple, total: np.ndarray) -> pa.Table:
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "branch": pa.array([key[1].as_py()], pa.int32()),
                         "n": [total.tobytes()]})

    schema, above = "shard int, branch int, n binary", F.expr(f"cast(branch div {TREE_WIDTH} AS int)")
    branches = (counts.agg(F.max("branch")).first()[0] or 0) + 1
    sums = counts.withColumn("branch", above).groupBy("shard", "branch").applyInArrow(dense, schema)
    while (branches := -(-branches // TREE_WIDTH)) > 1:
        sums = sums.withColumn("branch", above).groupBy("shard", "branch").applyInArrow(add, schema)
    return stored(functions.join(sums.drop("branch"), "shard"), "pair-vectors")


def _highest(vectors: DataFrame) -> np.ndarray:
    """The highest count that each id of the first vocabulary has with any other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column("keys").to_pylist(), batch.column("n").to_pylist(), strict=True):
                ids, n = np.frombuffer(keys, np.int64) >> 32, np.frombuffer(n, np.int64)
                best = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
                np.maximum.at(best, ids, n)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(best))), pa.array(best)], ["id", "n"])

    best = vectors.select("keys", "n").mapInArrow(run, "id long, n long").groupBy("id").agg(F.max("n").alias("n")).toArrow()
    found = np.zeros(best.num_rows, np.int64)
    found[best["id"].to_numpy()] = best["n"].to_numpy()
    return found


# -- looking up -------------------------------------------------------------------------------

class _Counts:
    """Counts of the id pairs in some shards; a pair that is in none of them has none."""

    def __init__(self, rows: list[tuple[int, bytes, bytes, bytes]]):
        self.shards = [(PerfectHash.from_bytes(f), np.frombuffer(k, np.int64), np.frombuffer(n, np.int64))
                       for _, f, k, n in rows]

    def of(self, pairs: np.ndarray) -> np.ndarray:
        found = np.zeros(len(pairs), np.int64)
        for function, keys, n in self.shards:
            number = np.maximum(function.numbers(pairs), 0)
            true = np.flatnonzero(keys[number] == pairs)
            found[true] = n[number[true]]
        return found


COLUMNS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def _looked_up(aligned: DataFrame, shards: list[tuple], highest: np.ndarray) -> DataFrame:
    held = aligned.sparkSession.sparkContext.broadcast((shards, highest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, highest = held.value
        counts = _Counts(shards)
        for part in slices(batches, "pairs"):
            pairs, bounds = _unpacked(part.column("pairs"), np.int64)
            times, _ = _unpacked(part.column("times"), np.int32)
            known, at = np.unique(pairs, return_inverse=True)
            n = counts.of(known)
            best = (n > 0) & (n == highest[known >> 32]) if len(known) else np.empty(0, bool)
            sums = [pa.array(_sums(x, bounds)) for x in (times, times * best[at], times * n[at])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(part.column, _SIZES), *sums, part.column("groups_sha256")],
                [column.split()[0] for column in COLUMNS.split(", ")])

    return aligned.mapInArrow(run, COLUMNS)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document.

    ``byte_file`` is a byte-level vocabulary of the tokenizers library, ``piece_file`` a sentencepiece model that starts
    every text with a space; the first vocabulary gets the text with that space too.  Special tokens are ordinary text.

    Returns ``doc_id``; ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of both, groups and links; ``n_best``: links
    whose pair no other pair of the same first id exceeds in documents; ``count_sum``: the documents of all links' pairs;
    ``groups_sha256``: the checksum of all groups, written as ``a1,a2|b1;a3|b2,b3``.  A text that is null or empty, or
    that the second vocabulary can't give back byte by byte, has no tokens: zeros and an empty checksum.  Repeated rows
    count as documents of their own.  Other columns are ignored.
    """
    files = (byte_file, piece_file)
    # Sorted pairs of small numbers: well worth a strong compression.
    aligned = stored(_alignments(docs, files), "alignments", compression="zstd")
    counts = _pair_counts(aligned).withColumn("branch", F.spark_partition_id())
    vectors = _count_vectors(stored(counts, "pair-counts"))
    highest = _highest(vectors)
    shards = sorted(row.shard for row in vectors.select("shard").collect())
    rounds = []
    for start in range(0, max(len(shards), 1), HELD_SHARDS):  # one round but for corpora with many millions of pairs
        rows = vectors.where(F.col("shard").isin(shards[start:start + HELD_SHARDS])).select("shard", "function", "keys", "n")
        rounds.append(_looked_up(aligned, [tuple(map(_plain, row)) for row in rows.collect()], highest))
    if len(rounds) == 1:
        return rounds[0]
    found = rounds[0]
    for one in rounds[1:]:
        found = found.unionByName(one)
    # Every round has each document with its part of the two sums; equal rows of the table come out as often as they were.
    same = [c for c in found.columns if c not in ("n_best", "count_sum")]
    found = found.groupBy(*same).agg(F.expr(f"count(*) div {len(rounds)}").alias("copies"), *[
        F.expr(f"sum({c}) * {len(rounds)} div count(*)").alias(c) for c in ("n_best", "count_sum")])
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(rounds[0].columns)


def _plain(value: object) -> object:
    return bytes(value) if isinstance(value, bytearray) else value
