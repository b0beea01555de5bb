"""Texts as numpy arrays: bytes, words and hashes of word runs, a bounded block of documents at a time.

The operators that read whole texts run inside ``mapInArrow``.  A :class:`Block` views the UTF-8 bytes of an
Arrow string column without making Python strings, so a pass over the corpus costs a few numpy operations per
byte.  A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are processed together; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E6C63D0876A9A35
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that end a term: all ASCII characters other than letters and digits.
NOT_TERM = np.ones(256, bool)
NOT_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > 2 * BLOCK_BYTES:  # for one very long document only
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``limit`` bytes in ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = total[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES,
                fold_case: bool = False, breaks: np.ndarray = _SPACE) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Runs of rows with at most ``limit`` text bytes (one row at least), each with its :class:`Block`."""
    for part in slices(batches, column, limit):
        yield part, Block(part.column(column), fold_case, breaks)


class Block:
    """The texts of some documents.  Words are runs of bytes other than the six ASCII white-space characters.

    With ``fold_case`` the letters A to Z are lower case.  ``breaks`` flags other bytes that end a word.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = _SPACE):
        self.breaks = breaks
        texts = pc.fill_null(texts, "")
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        bounds = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
        bounds = bounds.astype(np.int64)
        held = texts.buffers()[2]
        self.data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held else np.empty(0, np.uint8)
        if fold_case:
            self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + 32, self.data).astype(np.uint8)
        self.bounds = bounds - bounds[0]
        self.rows = len(texts)

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last."""
        wordy = ~self.breaks[self.data]
        border = np.zeros(len(self.data) + 1, bool)
        border[self.bounds] = True
        edge = np.ones(len(self.data) + 1, bool)  # a word cannot go on across these positions
        edge[1:-1] = wordy[1:] != wordy[:-1]
        edge |= border
        starts = np.flatnonzero(edge[:-1] & wordy)
        ends = np.flatnonzero(edge[1:] & wordy) + 1
        return starts, ends

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each document's first word, and the number of words at the end."""
        return np.searchsorted(self.spans[0], self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    @cached_property
    def word_row(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(self.rows), self.n_words)

    @cached_property
    def _prefix(self) -> np.ndarray:
        prefix = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _base_powers(len(self.data) + 1)[0][:len(self.data)], out=prefix[1:])
        return prefix

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes have equal hashes wherever they stand."""
        inverse = _base_powers(len(self.data) + 1)[1]
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts])

    @cached_property
    def words(self) -> np.ndarray:
        """The hash of each word."""
        return self.span_hashes(*self.spans)

    def texts(self, which: np.ndarray) -> pa.Array:
        """The words with these numbers, as strings."""
        starts, ends = (x[which] for x in self.spans)
        stops = np.concatenate([[0], np.cumsum(ends - starts)])
        data = self.data[np.repeat(starts - stops[:-1], ends - starts) + np.arange(stops[-1])]
        return pa.StringArray.from_buffers(len(which), pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(data))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words within a document, and the index of each run's first word."""
        words = self.words
        if len(words) < length:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        count = len(words) - length + 1
        hashes = words[:count].copy()
        for step in range(1, length):
            hashes *= np.uint64(_BASE)
            hashes += words[step:step + count]
        inside = np.flatnonzero(self.word_row[:count] == self.word_row[length - 1:])
        return mix(hashes[inside]), inside

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of a document's bytes are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.bounds])
