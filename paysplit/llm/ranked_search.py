"""Ranked lexical search: the documents that match each query text best, by term weights and document length.

Only the terms of the queries matter, so each document is cut down to a bag of these: the terms and how often it has
them.  Documents with equal bags and equal length factors score alike for every query.  Such a class is scored once, and
only the classes that reach a query's first places are turned back into documents.

Queries are taken in blocks, so that the vocabulary that every task holds has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysplit.llm.blocks import NOT_TERM, Block, text_blocks
from paysplit.session import stored

#: Text bytes of the queries that are answered in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Scores that a task adds up at a time.
STEP_SCORES = 1 << 22

_BAG = np.dtype([("term", "<u4"), ("count", "<u4")])


class _Queries:
    """The terms of some query texts: their hashes in ascending order, and which queries have them how often."""

    def __init__(self, texts: list[str | None]):
        block = Block(pa.array(texts, pa.large_string()), True, NOT_TERM)
        self.terms, term = np.unique(block.words, return_inverse=True)
        held, self.repeats = np.unique(term * np.int64(len(texts)) + block.word_row, return_counts=True)
        self.query = held % max(len(texts), 1)
        self.first = np.searchsorted(held // max(len(texts), 1), np.arange(len(self.terms) + 1))


def _bags(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_terms`` (all terms of the text) and ``bag`` (those among ``terms``) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, fold_case=True, breaks=NOT_TERM):
            place = np.searchsorted(terms, block.words)
            known = np.flatnonzero(terms[np.minimum(place, len(terms) - 1)] == block.words)
            found, counts = np.unique(block.word_row[known] * len(terms) + place[known], return_counts=True)
            bags = np.empty(len(found), _BAG)
            bags["term"], bags["count"] = found % len(terms), counts
            ends = np.searchsorted(found, np.arange(block.rows + 1) * len(terms)) * _BAG.itemsize
            held = pa.BinaryArray.from_buffers(pa.binary(), block.rows, [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(bags.tobytes())])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(block.n_words), held],
                                             ["doc_id", "n_terms", "bag"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, bag binary")


def _joined(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of some bags, and the row of each."""
    sizes = np.array([len(bag) for bag in bags.to_pylist()], np.int64) // _BAG.itemsize
    return np.frombuffer(b"".join(bags.to_pylist()), _BAG), np.repeat(np.arange(len(bags)), sizes)


def _document_counts(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each term.  Every task counts its own; Spark adds these up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column("bag"))[0]["term"], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    counts = bags.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(n_terms, np.int64)
    found[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return found


def _scored(classes: DataFrame, queries: _Queries, weights: np.ndarray, n_queries: int, places: int) -> DataFrame:
    """The best classes that each task has for each query: ``query``, ``score`` and the columns of ``classes``."""

    def best(query: np.ndarray, score: np.ndarray, first: np.ndarray) -> np.ndarray:
        order = np.lexsort((first, -score, query))
        start = np.searchsorted(query[order], np.arange(n_queries))
        return order[np.arange(len(order)) - start[query[order]] < places]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                entries, row = _joined(part.column("bag"))
                term, count = entries["term"], entries["count"].astype(np.int64)
                length = part.column("m").to_numpy()[row]
                value = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * length))
                uses = queries.first[term + 1] - queries.first[term]
                entry = np.repeat(np.arange(len(term)), uses)
                use = np.arange(len(entry)) - np.repeat(np.cumsum(uses) - uses, uses) + queries.first[term][entry]
                total = np.zeros(part.num_rows * n_queries, np.int64)
                np.add.at(total, row[entry] * n_queries + queries.query[use], value[entry] * queries.repeats[use])
                found = np.flatnonzero(total)
                if not len(found):
                    continue
                table = pa.table({"query": found % n_queries, "score": total[found]})
                order = best(found % n_queries, total[found], part.column("first_id").to_numpy()[found // n_queries])
                table = table.take(order)
                for name in ("first_id", "m", "bag"):
                    table = table.append_column(name, part.column(name).take(pa.array(found[order] // n_queries)))
                kept = table if kept is None else pa.concat_tables([kept, table]).combine_chunks()
                kept = kept.take(best(*(kept[c].to_numpy() for c in ("query", "score", "first_id"))))
        if kept is not None:
            yield from kept.to_batches(max_chunksize=1000)

    step = max(1, STEP_SCORES // n_queries)
    return classes.select("first_id", "m", "bag").mapInArrow(
        run, "query long, score long, first_id long, m long, bag binary")


def _first(rows: DataFrame, places: int, by: list[str], *order: Column) -> DataFrame:
    """The first rows of each group, with their ``rank``.  Spark drops most others before it shuffles."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(f"rank <= {places}")


def _answer(docs: DataFrame, items: list[tuple[object, str | None]], item_type: str, places: int) -> DataFrame | None:
    """Ranked documents for one block of queries, None if these have no terms."""
    spark, queries = docs.sparkSession, _Queries([text for _, text in items])
    if not len(queries.terms):
        return None
    bags = stored(_bags(docs, queries.terms), "query-term-bags")
    total, terms = bags.agg(F.expr("count_if(n_terms > 0)"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = _document_counts(bags, len(queries.terms))
    weights = np.array([int(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    length = f"25 + (cast(75 * n_terms AS decimal(19,0)) * {total}) div {max(terms, 1)}"
    bags = bags.where("length(bag) > 0").withColumn("m", F.expr(length))
    # Spark hashes the pair of factor and bag, and compares it in full.
    classes = bags.groupBy("m", "bag").agg(F.coalesce(F.min("doc_id"), F.lit((1 << 63) - 1)).alias("first_id"))
    scored = _scored(classes, queries, weights, len(items), places)
    best = stored(_first(scored, places, ["query"], F.desc("score"), F.col("first_id")).drop("rank"), "best-classes")
    # At most so many classes as there are places, 8 bytes each.
    key = F.xxhash64("m", "bag")
    near = bags.join(F.broadcast(best.select(key.alias("key")).distinct()), key == F.col("key"), "left_semi")
    members = _first(near.select("doc_id", "m", "bag"), places, ["m", "bag"], F.asc_nulls_last("doc_id")).drop("rank")
    found = _first(best.drop("first_id").join(members, ["m", "bag"]), places, ["query"], F.desc("score"),
                   F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(items)], f"query long, item_id {item_type}")
    return found.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id",
                                                         "score")


def rank_documents(docs: DataFrame, items: DataFrame, places: int = 10) -> DataFrame:
    """The ``places`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has an integer ``doc_id`` and a ``text``, ``items`` an ``item_id`` and a ``text``.  Terms are runs of ASCII
    letters, digits and characters outside ASCII, with A to Z in lower case.  With N documents that have a term and
    L terms in all, a document of n terms has the length factor m = 25 + (75 * n * N) div L, and a term that df documents
    have weighs w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))).  The score adds
    w * ((1000000000 * tf) div (1000 * tf + 8 * m)) for each term of the item, as often as the item has it.

    Equal scores rank by ascending id, null last.  A null or empty text has no terms: as a document it is never found,
    as an item it finds nothing.  Repeated rows count and rank each by itself.  Other columns are ignored.
    """
    sizes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = max(1, math.ceil((sizes[0] + 16 * sizes[1]) / QUERY_BYTES))
    item_type, answers = items.schema["item_id"].dataType.simpleString(), []
    for block in range(blocks):
        rows = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        answers.append(_answer(docs, [tuple(row) for row in rows.collect()], item_type, places))
    empty = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, [answer for answer in answers if answer is not None] or [empty])
