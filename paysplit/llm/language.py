"""Language identification with hyperdimensional letter profiles.

Every letter owns a random vector of +1 and -1.  A run of three letters is the product of its letters' vectors,
each rotated by its place; a document is the sum of its runs, a language the sum of its documents' unit vectors.
The language whose vector has the highest cosine with the document's wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.llm.blocks import Block, mix, text_blocks

DIMENSIONS = 1024
#: Answer for documents without letters.
UNKNOWN = "und"
_UNIT = 1 << 20  # unit vectors are summed as integers, so that the order of the sum doesn't matter
_GRAMS = 4096  # vectors of letter runs held at a time


@cache
def _lower_letters() -> np.ndarray:
    """The lower-case letter of each code point, 0 for what isn't a letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.int32)


def _letters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with one 0 for all that lies before, between and after words, and the document of each."""
    at = np.flatnonzero((block.data & 0xC0) != 0x80)
    points = block.data[at].astype(np.int64)
    wide = np.flatnonzero(points >= 0xC0)
    first, after = points[wide], np.append(block.data, [0, 0, 0]).astype(np.int64) & 0x3F
    b, c, d = (after[at[wide] + k] for k in (1, 2, 3))
    points[wide] = np.select([first < 0xE0, first < 0xF0], [(first & 31) << 6 | b, (first & 15) << 12 | b << 6 | c],
                             (first & 7) << 18 | b << 12 | c << 6 | d)
    letters = _lower_letters()[np.minimum(points, 0x10FFFF)]
    row = np.repeat(np.arange(block.rows), np.diff(np.searchsorted(at, block.bounds)))
    kept = letters > 0
    kept[:-1] |= letters[1:] > 0  # the last character before a word stands for the gap
    letters, row = letters[kept], row[kept]
    ends = np.searchsorted(row, np.arange(block.rows + 1))
    return np.insert(letters, ends, 0), np.insert(row, ends, 0)


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    seeds = letters.astype(np.uint64)[:, None] << np.uint64(20) | np.arange(dimensions // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds + np.uint64(1))).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def document_vectors(block: Block, dimensions: int) -> np.ndarray:
    """Unit vectors of the block's documents; those without letters stay 0."""
    letters, row = _letters(block)
    total = np.zeros((block.rows, dimensions), np.float32)
    if not letters.any():
        return total
    known, rank = np.unique(letters, return_inverse=True)
    n = len(known)
    inside = np.flatnonzero(letters[1:-1])
    codes = (rank[inside] * n + rank[inside + 1]) * n + rank[inside + 2]
    row = row[inside + 1]
    if n ** 3 <= 1 << 22:  # small alphabets: number the runs without sorting
        seen = np.zeros(n ** 3, bool)
        seen[codes] = True
        runs = np.flatnonzero(seen)
        number = np.cumsum(seen)[codes] - 1
    else:
        runs, number = np.unique(codes, return_inverse=True)
    vectors = _letter_vectors(known, dimensions)
    third, second = np.roll(vectors, 2, 1), np.roll(vectors, 1, 1)
    for start in range(0, len(runs), _GRAMS):
        some = runs[start:start + _GRAMS]
        bound = (third[some // (n * n)] * second[some // n % n] * vectors[some % n]).astype(np.float32)
        here = (number >= start) & (number < start + _GRAMS) if len(runs) > _GRAMS else slice(None)
        key, held = row[here], number[here] - start
        edges = np.searchsorted(key, np.arange(0, block.rows + 512, 512))
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            rows = slice(512 * k, min(512 * k + 512, block.rows))
            size = rows.stop - rows.start
            counts = np.bincount((key[a:b] - rows.start) * len(some) + held[a:b], minlength=size * len(some))
            total[rows] += counts.reshape(size, len(some)).astype(np.float32) @ bound
    length = np.sqrt(np.einsum("ij,ij->i", total, total))
    return total / np.maximum(length, 1e-9)[:, None]


def fit_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                 dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Each language's unit vector, learned from all rows that name their language.

    Only one vector per language reaches the driver.  Texts without letters teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part, block in text_blocks(batches, "text", 1 << 19):
            vectors = np.rint(document_vectors(block, dimensions) * _UNIT).astype(np.int64)
            named = part.column("lang").dictionary_encode()
            numbers = named.indices.to_numpy(zero_copy_only=False)
            for k, language in enumerate(named.dictionary.to_pylist()):
                sums[language] = sums.get(language, 0) + vectors[numbers == k].sum(0)
        for language, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([vector.tolist()])], ["lang", "vector"])

    named = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    sums = (named.mapInArrow(run, "lang string, vector array<long>")
            .select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value")))
    profiles = {}
    for language, rows in sums.toPandas().groupby("lang"):
        vector = rows.sort_values("place")["value"].to_numpy(float)
        if vector.any():
            profiles[language] = vector / np.linalg.norm(vector)
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the cosine with that language (0 to 1).

    A null or empty text, one without letters, and every text when there are no profiles get ``und`` and 0.
    Equal cosines go to the language that sorts first.  Other columns of ``docs`` aren't read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    names = sorted(profiles)
    matrix = np.array([profiles[name] for name in names], np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, "text", 1 << 19):
            best, score = np.full(block.rows, -1), np.zeros(block.rows)
            if names:
                vectors = document_vectors(block, matrix.shape[1])
                cosines = vectors @ matrix.T
                lettered = vectors.any(1)
                best = np.where(lettered, cosines.argmax(1), -1)
                score = np.where(lettered, np.clip(cosines.max(1), 0, 1), 0).astype(float)
            answer = pa.array(np.array([*names, UNKNOWN], object)[best], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), answer, pa.array(score)], ["id", "lang_pred", "score"])

    wanted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return wanted.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
