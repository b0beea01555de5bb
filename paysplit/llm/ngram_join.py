"""Similarity join of documents by the Jaccard similarity of their word n-grams.

MinHash signatures cut into bands find the candidates: similar documents agree in a whole band with a chosen
probability.  Documents with the same words are joined as one.  The candidates that bands connect make families, and
within a family every pair is compared on the full n-gram sets, in blocks, so that no task holds a large family and no
pair is ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.llm.blocks import Block, mix, text_blocks
from paysplit.llm.components import connected_components
from paysplit.llm.filters import hash_filter, may_contain

NGRAM = 5
SIMILARITY = 0.8
#: Probability that two documents at the least similarity become candidates.
RECALL = 0.999
MOST_HASHES = 256
#: Documents of a family that are compared with so many others at a time.
BLOCK_ROWS = 256


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Number of bands and rows in each: the strictest bands that reach the recall with ``most_hashes`` hashes."""
    for rows in range(most_hashes, 0, -1):
        chance = similarity ** rows
        if chance < 1e-9:  # no number of bands helps
            continue
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall} at similarity {similarity}")


def _ngrams(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes of all documents in turn, and where each document's begin.

    A document with fewer words than ``length`` has one n-gram, all of it.
    """
    grams, at = block.runs(length)
    bounds = np.searchsorted(at, block.first_word)
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < length))
    starts, ends = block.spans
    whole = block.span_hashes(starts[block.first_word[short]], ends[block.first_word[short + 1] - 1])
    grams = np.insert(grams, bounds[short], whole)
    return grams, bounds + np.searchsorted(short, np.arange(block.rows + 1))


def _signatures(texts: DataFrame, length: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``digest`` and ``n_words`` (equal for the same words in the same order) and the ``bands``' hashes."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, "text", fold_case=True):
            grams, bounds = _ngrams(block, length)
            full = np.flatnonzero(np.diff(bounds))
            found = np.zeros((len(full), bands), np.uint64)
            for k, factor in enumerate(factors if len(full) else []):
                least = np.minimum.reduceat(grams * factor, bounds[full])
                found[:, k // rows] = mix(found[:, k // rows] + least + np.uint64(k))
            place = np.arange(len(block.words)) - block.first_word[block.word_row]
            digests = np.zeros(len(block.words) + 1, np.uint64)
            np.cumsum(mix(block.words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), out=digests[1:])
            offsets = np.concatenate([[0], np.cumsum((np.diff(bounds) > 0) * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(digests[block.first_word]).view(np.int64)),
                 pa.array(block.n_words), pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().view(np.int64)))],
                ["id", "digest", "n_words", "bands"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, digest long, n_words long, bands array<long>")


def _ngram_sets(texts: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """``id`` and ``grams`` (sorted 64-bit hashes) of the texts whose ids may be among ``ids``."""
    shared = texts.sparkSession.sparkContext.broadcast(hash_filter(ids.select(F.xxhash64(ids.columns[0]))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(may_contain(shared.value, batch.column("key").to_numpy().view(np.uint64))))
            for part, block in text_blocks(iter([some]), "text", fold_case=True):
                grams, bounds = _ngrams(block, length)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "grams"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.withColumn("key", F.xxhash64("id")).mapInArrow(run, f"id {kind}, grams binary")


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix that tells which of the sets are similar; a set isn't similar to itself."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    known, number, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1  # the others are in no intersection
    column = (np.cumsum(shared) - 1)[number]
    row, column = row[shared[number]], column[shared[number]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        here = (column >= start) & (column < start + 4096)
        table = np.zeros((len(sets), 4096), np.float32)
        table[row[here], column[here] - start] = 1
        common += table @ table.T
    found = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6 * sizes.max()
    np.fill_diagonal(found, False)
    return found


def _compare(sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all documents in each pair of blocks of a family.

    For each document of a pair it returns ``links``, the copies of similar documents in the other block (or in its
    own, for a block's pair with itself), ``root``, the least document that it is linked to over any path in the pair,
    and whether the pair is the ``whole`` family.
    """
    kind = sets.schema["id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        found = _similar([np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()], similarity)
        block = table.column("block").to_numpy()
        if block.min() != block.max():
            found &= block[:, None] != block
        root = np.arange(len(block))
        while True:  # the least number spreads along the links
            near = np.minimum(root, np.where(found, root, len(root)).min(1))
            if (near == root).all():
                break
            root = near
        return pa.table({"id": table.column("id"), "links": pa.array((found @ table.column("copies").to_numpy()).astype(np.int64)),
                         "root": table.column("id").take(pa.array(root)),
                         "whole": pa.array(table.column("blocks").to_numpy() == 1)})

    return sets.groupBy("family", "first", "second").applyInArrow(run, f"id {kind}, links long, root {kind}, whole boolean")


def join_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = NGRAM,
                 similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``length``-word n-grams is ``similarity`` or
    more; ``n_links`` counts a document's partners, copies included.  ``class_id`` is the least id that links lead to.
    Words are runs without white space, the letters A to Z in lower case.  A text with fewer words is a single n-gram.
    Null texts and those without words are linked to nothing.  Ids are unique and not null.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = _signatures(texts, length, bands, rows).checkpoint()
    same = ["digest", "n_words"]
    groups = signed.where("n_words > 0").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = signed.join(groups.select("first", "copies"), F.col("id") == F.col("first"))
    banded = firsts.select("id", F.posexplode("bands").alias("band", "key"))
    least = banded.groupBy("band", "key").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(banded.join(least, ["band", "key"]).select("id", "least"))
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = (families.join(blocks, "root").join(groups.select("first", "copies"), F.col("node") == F.col("first"))
               .select(F.col("root").alias("family"), F.col("node").alias("id"), "copies", "blocks",
                       F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")).checkpoint())
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sets = (_ngram_sets(texts, members.select("id"), length).join(members, "id").withColumn("other", other)
            .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    compared = _compare(sets, similarity).where("links > 0").checkpoint()
    classes = connected_components(compared.where("NOT whole").select("id", "root")).unionByName(
        compared.where("whole AND id != root").select(F.col("id").alias("node"), "root"))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = (groups.join(links.withColumnRenamed("id", "_id"), F.col("first") == F.col("_id"), "left")
             .join(classes, F.col("first") == F.col("node"), "left")
             .select(*same, F.coalesce("root", "first").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return signed.join(found, same, "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_first(docs: DataFrame, classes: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without those whose class has a lower id, with all their columns."""
    return docs.join(classes.where(F.col(id_column) != F.col("class_id")).select(id_column), id_column,
                     "left_anti").select(docs.columns)
