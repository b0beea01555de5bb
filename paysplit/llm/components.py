"""Connected components of a graph whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paysplit.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    lesser = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lesser.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The columns ``node`` and ``root``, the least node that it is connected to; roots have no row of their own.

    ``edges`` has two columns of one type.  Each round replaces the edges with a star around each node's least
    neighbour, until only one star per component is left; a component whose longest path has n edges takes about
    log n rounds.  No round gathers a node's neighbours in one place.  Edges with a null or from a node to itself are
    ignored.
    """
    first, second = (F.col(c) for c in edges.columns)
    edges = edges.where(first != second).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges, before = stored(edges, "components"), None  # a round reads them several times
    while True:
        seen = Observation()  # tells without another pass whether the round changed anything
        edges = stored(_small_star(_large_star(edges)).observe(
            seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("all")), "components")
        if seen.get == before or not seen.get["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen.get
