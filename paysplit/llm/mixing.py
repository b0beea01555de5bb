"""Mixing sources to target weights by weighted fair queueing.

Every source's documents queue in a fixed random order, as often as they may repeat.  A queued document's virtual
finish time is the number of words its source has sent when it is through, divided by the source's target.  The mix
takes documents by finish time until its budget is used, so every source reaches its target at the same moment.
Running totals are summed in two levels, so no task ever holds a whole source.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
#: Each source's running totals are cut into so many ranges of the random order.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words of a text, 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget_share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Words that the mix should take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has a row (``source``, ``source_size``) per source.  The sources, by code point with null last, get the
    ``weights`` in turn and share ``budget_share`` times all words in their proportion.  A target stops at ``repeats``
    times its source's size; what is over goes to the other sources by weight until none is above.
    """
    spark, rows = sizes.sparkSession, sizes.select("source", "source_size").toPandas()
    names = [(None if isinstance(s, float) or s is None else s, int(n)) for s, n in rows.itertuples(index=False)]
    names.sort(key=lambda x: (x[0] is None, x[0] or ""))
    weight = {s: weights[k % len(weights)] for k, (s, _) in enumerate(names)}
    left, target, open_sources = budget_share * sum(n for _, n in names), {}, dict(names)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s: float(repeats * n) for s, n in open_sources.items() if weight[s] * unit >= repeats * n}
        if not full:
            target |= {s: weight[s] * unit for s in open_sources}
            break
        target |= full
        left -= sum(full.values())
        open_sources = {s: n for s, n in open_sources.items() if s not in full}
    columns = [pa.array([s for s, _ in names], pa.string()), pa.array([n for _, n in names], pa.int64()),
               pa.array([target[s] for s, _ in names], pa.float64())]
    return spark.createDataFrame(pa.table(columns, ["source", "source_size", "target"]))  # needs no Python workers


def _running_total(rows: DataFrame, group: str, place: str, order: list, size: str) -> DataFrame:
    """Add ``through``, the sum of ``size`` in the group up to and with the row.

    ``place`` numbers ranges that follow one another in ``order``.  Each range is summed by itself and then the
    ranges' totals, of which a group has a fixed number at most.
    """
    totals = rows.groupBy(F.col(group).alias("_group"), F.col(place).alias("_place")).agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    inside = Window.partitionBy(group, place).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumn("_within", F.sum(size).over(inside)).join(
        totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col(place) == F.col("_place")))
    return joined.withColumn("through", F.col("_before") + F.col("_within")).drop(*totals.columns, "_within")


def mix_sources(sizes: DataFrame, weights: list[float], budget_share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mix: one row per document with ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``finish``
    (the virtual finish time of its first turn) and ``taken``, the words that the mix takes, turns added up.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words, not null); it is read several times.  The rows come
    sorted by finish time over all partitions.  At time 1 every source has sent its target, so the whole budget is
    used then: the mix ends there, and the document that a source is sending at that moment is taken in part.  A null
    source is a source of its own.  Rows that share an id are queued one after another.  Documents without words
    have nothing to take.  The same rows give the same mix, however they are partitioned.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, budget_share, repeats).withColumnRenamed("source", "_source")
    place = F.xxhash64(F.lit("queue"), "doc_id")
    queue = sizes.withColumns({"_order": place, "_range": F.shiftrightunsigned(place, 64 - RANGES.bit_length() + 1)})
    queue = _running_total(queue, "source", "_range", ["_order", "doc_id", "size"], "size")
    queue = queue.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    end = F.round("target").cast("long")
    sent = [F.col("through") + turn * F.col("source_size") for turn in range(repeats)]
    taken = [F.greatest(F.least(F.col("size"), end - s + F.col("size")), F.lit(0)) for s in sent]
    return queue.select("doc_id", "source", "size", "source_size", "target",
                        F.try_divide("through", "target").alias("finish"),
                        sum(taken[1:], taken[0]).alias("taken")).orderBy("finish", "doc_id")


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` in the mix, whole and once per turn; a turn counts if at least half of it is taken.

    Documents without words stay once.  ``doc_id`` joins the two; rows of ``docs`` that share an id share a verdict.
    """
    turns = F.when(F.col("size") == 0, 1).otherwise(F.round(F.try_divide("taken", "size"))).cast("int")
    taken = mix.groupBy(F.col("doc_id").alias("id")).agg(F.max(turns).alias("turns")).where("turns > 0")
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    return rows.join(taken, "id").select("row", F.explode(F.sequence(F.lit(1), "turns"))).select("row.*")
