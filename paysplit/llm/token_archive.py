"""Token archives: documents' token ids in independent zstandard frames with a seek table at the end.

One archive file holds, for each block of documents, a zstandard frame with the ids as little-endian unsigned 32-bit
integers.  The last frame is a skippable one with the seek table: a zstandard-packed list of the file's documents
(id, number of ids) and frames (place, length, documents, checksum of the unpacked ids).  Ordinary zstandard tools
unpack the whole file to the plain ids; :func:`read_document` unpacks only the frame that it needs.

Spark writes the files, so they can lie in any store that Spark reaches and a lost executor leaves no half file.
Its text writer puts a fixed string after every record, and that string is itself an empty skippable frame.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysplit.llm.blocks import Block, text_blocks

END_ID = 2
#: Ids in a frame before the next one begins; a longer document has a frame of its own.
FRAME_IDS = 1 << 16
#: Text bytes whose words are looked up together, each word once.
LOOKUP_BYTES = 8 << 20

_SKIPPABLE = 0x184D2A50
_SEPARATOR = struct.pack("<II", _SKIPPABLE, 0)
_FRAME = np.dtype([("offset", "<u8"), ("length", "<u4"), ("documents", "<u4"), ("crc", "<u4")])
#: Kinds of characters by which byte-level tokenizers cut a text into words before they look for ids; no id spans two words.
_KINDS = {1: r"\p{L}+", 2: r"\p{N}+", 3: r"\s+"}
_SPACE = 3
#: Letters that stay with an apostrophe before them, if that begins a word.
_SHORT_FORMS = ["s", "t", "m", "d", "re", "ve", "ll"]
#: The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = np.zeros(256, "<u2")
_BYTES[[*_PRINTABLE, *sorted(set(range(256)).difference(_PRINTABLE))]] = [*_PRINTABLE, *range(256, 324)]


@cache
def _kinds() -> np.ndarray:
    """Kind of every Unicode character, 0 for those that aren't listed."""
    characters, kinds = "".join(map(chr, range(0x110000))), np.zeros(0x110000, np.uint8)
    for kind, pattern in _KINDS.items():
        for found in regex.finditer(pattern, characters):
            kinds[found.start():found.end()] = kind
    return kinds


def _word_starts(block: Block) -> np.ndarray:
    """First byte of every word, and the number of bytes at the end.

    A word is a run of characters of one kind with the space before it.  Of longer white space, the last character is a word
    of its own if it is no such space.
    """
    text, borders, at = block.data, block.bounds, None
    if text.max(initial=0) > 127:
        at = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text)).astype(np.int32)  # first byte of every character
        text, borders = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32), np.searchsorted(at, borders)
    kind, first = _kinds()[text], np.zeros(len(text) + 1, bool)
    first[borders] = True
    starts = first.copy()
    space = kind == _SPACE
    starts[1:-1] |= (kind[1:] != kind[:-1]) & (text[:-1] != 32)
    starts[1:-1] |= space[1:] & ~space[:-1]
    starts[1:-2] |= space[1:-1] & ~space[2:] & ~first[2:-1]
    quotes = np.flatnonzero((text == 39) & starts[:-1])
    for letters in _SHORT_FORMS:
        here = quotes[quotes + len(letters) < len(text)]
        for place, letter in enumerate(letters, 1):
            here = here[(text[here + place] == ord(letter)) & ~first[here + place]]
        starts[here + 1] = False
        starts[here + 1 + len(letters)] = True
    return np.flatnonzero(starts).astype(np.int32) if at is None else at[starts]


class Encoder:
    """Gives the ids that the tokenizer has for whole texts, but looks up every word only once in a block."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self._tokenizer.to_str())
        before = settings["pre_tokenizer"] or {}
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = (settings["normalizer"] is None and settings["model"]["type"] == "BPE"
                         and before.get("type") == "ByteLevel" and not before["add_prefix_space"]
                         and all(chr(character) in vocabulary for character in _BYTES))
        self._lengths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # bytes that each id stands for
        self._lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._special = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]

    def _encode_words(self, words: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many of them come before each word, with their number at the end."""
        lines = np.insert(_BYTES[words.data], words.bounds[1:-1], ord("\n"))  # no character for a byte is a line feed
        encode = self._tokenizer.model.tokenize
        characters = lines.tobytes().decode("utf-16-le").split("\n")
        ids = np.fromiter((token.id for word in characters for token in encode(word)), np.uint32)
        through = np.concatenate([[0], np.cumsum(self._lengths[ids])])
        return ids, np.searchsorted(through, words.bounds).astype(np.int32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        data = block.data.tobytes()
        if not self._by_word or any(token in data for token in self._special):
            found = [self._tokenizer.encode(data[a:b].decode(), add_special_tokens=False).ids
                     for a, b in pairwise(block.bounds.tolist())]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found], np.int64)
        starts = _word_starts(block)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        known, first = self._encode_words(Block(words.dictionary))
        word = words.indices.to_numpy()
        first, sizes = first[word], np.diff(first)[word]
        stops = np.zeros(len(word) + 1, np.int32)
        np.cumsum(sizes, out=stops[1:])
        ids = known[np.repeat(first - stops[:-1], sizes) + np.arange(stops[-1], dtype=np.int32)]
        return ids, np.diff(stops[np.searchsorted(starts, block.bounds.astype(np.int32))])


class _Archive:
    """The records of one file, in order."""

    def __init__(self):
        self.place, self.frames, self.ids, self.sizes = 0, [], [], []
        self._pack = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def frame(self, ids: np.ndarray, documents: int) -> bytes:
        plain = ids.astype("<u4").tobytes()
        packed = self._pack.compress(plain)
        self.frames.append((self.place, len(packed), documents, zlib.crc32(plain)))
        self.place += len(packed) + len(_SEPARATOR)
        return packed

    def seek_table(self) -> bytes:
        table = self._pack.compress(b"".join([
            struct.pack("<II", len(self.ids), len(self.frames)), np.array(self.ids, "<i8").tobytes(),
            np.array(self.sizes, "<u4").tobytes(), np.array(self.frames, _FRAME).tobytes()]))
        return struct.pack("<II", _SKIPPABLE, len(table) + 4) + table + struct.pack("<I", len(table))


def write_archives(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id",
                   text_column: str = "text", end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to it and write archives to the new folder ``folder``.

    Documents lie in ascending id order: each file holds a range of ids.  Ids are integers.  A null text is an empty
    one; null ids come first and are stored as the least 64-bit integer.  Rows that share an id are all kept, in any
    order.  Without rows there are no documents in the archives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, archive = _encoder(tokenizer_file), _Archive()
        held, held_ids, documents = [], 0, 0
        for part, block in text_blocks(batches, "text", LOOKUP_BYTES):
            ids, sizes = encoder.encode(block)
            archive.ids += part.column("id").to_pylist()
            archive.sizes += (sizes + 1).tolist()
            for one in np.split(ids, np.cumsum(sizes)[:-1]):
                held += [one, np.array([end_id], np.uint32)]
                held_ids, documents = held_ids + len(one) + 1, documents + 1
                if held_ids >= FRAME_IDS:
                    yield _record(archive.frame(np.concatenate(held), documents))
                    held, held_ids, documents = [], 0, 0
        if documents:
            yield _record(archive.frame(np.concatenate(held), documents))
        if archive.ids:
            yield _record(archive.seek_table())

    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(key.alias("id"), F.col(text_column).alias("text"))
    frames = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _SEPARATOR.decode()).text(folder)


def _record(frame: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])


_encoders: dict[str, Encoder] = {}


def _encoder(tokenizer_file: str) -> Encoder:
    """The worker's own encoder, which later tasks use again."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def read_table(archive: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of ids and frames of one archive file."""
    end = len(archive) - len(_SEPARATOR)
    size = struct.unpack_from("<I", archive, end - 4)[0]
    table = zstandard.ZstdDecompressor().decompress(archive[end - 4 - size:end - 4])
    documents, frames = struct.unpack_from("<II", table)
    return (np.frombuffer(table, "<i8", documents, 8), np.frombuffer(table, "<u4", documents, 8 + 8 * documents),
            np.frombuffer(table, _FRAME, frames, 8 + 12 * documents))


def read_frame(archive: bytes, frame: np.void) -> np.ndarray:
    """The ids of one frame; raises ValueError if they don't match its checksum."""
    start = int(frame["offset"])
    plain = zstandard.ZstdDecompressor().decompress(archive[start:start + int(frame["length"])])
    if zlib.crc32(plain) != frame["crc"]:
        raise ValueError(f"damaged frame at byte {start}")
    return np.frombuffer(plain, "<u4")


def read_document(archive: bytes, doc_id: int) -> list[np.ndarray]:
    """The ids of each document with this id, its end id included; other frames stay packed."""
    ids, sizes, frames = read_table(archive)
    last = np.cumsum(frames["documents"])
    found = []
    for k in np.flatnonzero(ids == doc_id):
        at = int(np.searchsorted(last, k, side="right"))
        first = int(last[at]) - int(frames["documents"][at])
        start = int(sizes[first:k].sum())
        found.append(read_frame(archive, frames[at])[start:start + int(sizes[k])])
    return found


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived document, from the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (its own ids with the end id) and ``ids_crc32`` (checksum of those as little-endian 32-bit integers).
    """
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .where("length > 0").select("path", "content"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                ids, sizes, _ = read_table(content.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()]), pa.array([int(ids[0])]),
                                                  pa.array([int(sizes.sum(dtype=np.int64))])], ["file", "first", "total"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                archive = content.as_py()
                ids, sizes, frames = read_table(archive)
                plain = (read_frame(archive, frame).tobytes() for frame in frames)
                checks, documents = [], 0
                for frame, data in zip(frames, plain, strict=True):
                    own = sizes[documents:documents + int(frame["documents"])].astype(np.int64) * 4
                    ends = np.cumsum(own)
                    checks += [zlib.crc32(data[b - n:b]) for b, n in zip(ends.tolist(), own.tolist(), strict=True)]
                    documents += len(own)
                before = np.cumsum(sizes, dtype=np.int64) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(ids)), pa.array(ids), pa.array(before), pa.array(sizes.astype(np.int64)),
                     pa.array(np.array(checks, np.int64))], ["path", "doc_id", "before", "n_tokens", "ids_crc32"])

    rows = found.mapInArrow(digests, "path string, doc_id long, before long, n_tokens long, ids_crc32 long")
    files = found.mapInArrow(totals, "file string, first long, total long")
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return rows.join(files, rows.path == files.file).select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
