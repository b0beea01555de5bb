"""Payout checks: duplicates within a batch, origin chains and release lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.functions.times import month_start, whole_days


def duplicate_payouts(payouts: DataFrame) -> DataFrame:
    """(batch, line, performer) groups paid twice or more by released non-reversal payouts."""
    performer = F.coalesce(F.col("physician_id"), F.col("partic_seq").cast("string"))
    return (
        payouts.filter(F.col("released_at").isNotNull() & ~F.col("status").eqNullSafe("E")
                       & F.col("batch_id").isNotNull())
        .withColumn("performer", performer)
        .filter(F.col("performer").isNotNull())
        .groupBy("batch_id", "line_id", "performer")
        .agg(F.count(F.lit(1)).alias("payouts"), F.sum("released_value").cast("decimal(25,2)").alias(
            "total_released"), F.min("payout_id").alias("first_payout_id"))
        .filter(F.col("payouts") >= 2)
    )


def batch_totals(payouts: DataFrame) -> DataFrame:
    """Released count and sum, and reversal count and sum, per batch."""
    rel = payouts.filter(F.col("released_at").isNotNull() & F.col("batch_id").isNotNull())
    is_rev = F.col("status") == "E"
    return rel.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("payouts"),
        F.sum("released_value").cast("decimal(25,2)").alias("released"),
        F.count(F.when(is_rev, 1)).alias("reversals"),
        F.sum(F.when(is_rev, F.col("released_value"))).cast("decimal(25,2)").alias("reversed"),
    )


def release_lag(payouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Whole days from procedure to release per line insurer and month performed.

    The median is the lower middle value, computed exactly with
    ``percentile_disc`` over each group.
    """
    rel = payouts.filter(F.col("released_at").isNotNull()).select(
        "line_id", "performed_at", whole_days(F.col("released_at"), F.col("performed_at")).alias("lag"))
    ins = lines.select("line_id", "insurer_id")
    return (
        rel.join(ins, "line_id")
        .groupBy("insurer_id", month_start(F.col("performed_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("payouts"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
            F.avg("lag").cast("double").alias("mean_lag"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag"),
        )
    )


def origin_roots(payouts: DataFrame, keep) -> DataFrame:
    """Root payout and depth of every payout's chain of origin payouts.

    Only payouts with an existing origin take part in the loop; the others
    are roots.  By pointer doubling each round joins the payouts whose chain
    still moves with the target of their target, so a chain of length L
    resolves in about log2(L) rounds; finished payouts are set aside.  While
    any chain can still end, some payout finishes in every round, so a round
    in which none does leaves only payouts whose chain enters a cycle: their
    root and depth are NULL.  ``keep`` stores a round's result and reads it
    back, which cuts the lineage.
    """
    links = payouts.select("payout_id", F.col("origin_payout_id").alias("target")).join(
        payouts.select(F.col("payout_id").alias("target")), "target")
    links = keep(links.select("payout_id", "target", F.lit(1).cast("bigint").alias("depth")))
    linked = links.select(F.col("payout_id").alias("target"), F.lit(False).alias("done"))
    state = keep(links.join(linked, "target", "left").select(
        "payout_id", "target", "depth", F.coalesce("done", F.lit(True)).alias("done")))
    finished, moving = state.filter("done"), state.filter("NOT done").count()
    while moving:
        ahead = state.select(F.col("payout_id").alias("target"), F.col("target").alias("next"),
                             F.col("depth").alias("further"), F.col("done").alias("ends"))
        moved = keep(state.filter("NOT done").join(ahead, "target").select(
            "payout_id", F.col("next").alias("target"), (F.col("depth") + F.col("further")).alias("depth"),
            F.col("ends").alias("done")))
        finished = finished.unionByName(moved.filter("done"))
        state = finished.unionByName(moved.filter("NOT done"))
        left = moved.filter("NOT done").count()
        if left == moving:
            break
        moving = left
    roots = state.select("payout_id", F.when(F.col("done"), F.col("target")).alias("root"), "depth", "done")
    return payouts.select("payout_id").join(roots, "payout_id", "left").select(
        "payout_id", F.when(F.col("done").isNull(), F.col("payout_id")).otherwise(F.col("root")).alias("root_id"),
        F.when(F.col("done").isNull(), 0).when(F.col("done"), F.col("depth")).cast("int").alias("depth"))
