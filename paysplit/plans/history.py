"""What the committed runs of a forecast store forecast at any past time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysplit.plans.incremental import GROUP, committed_runs, run_entries

ROW = [*GROUP, "payout_id", "invoice_seq", "item_seq"]


def forecast_history(spark: SparkSession, store: str) -> DataFrame:
    """The periods in which each forecast row stood with the same amount.

    A period begins with the start of the run that first gave the amount, and ends with the start of the next run that
    took up the row's group and gave the row another amount or none; ``valid_to`` is NULL while none did.  Runs that
    repeat the row or leave its group alone end nothing.  Of runs that start at the same moment the one with the
    greatest id counts.  If a run holds a row twice, its greatest amount counts.

    The runs of each group are numbered.  A row's period is a stretch of numbers without a gap and with one amount.
    All windows lie within a group, which has one entry per run at most for each of its few rows.
    """
    runs = committed_runs(spark, store).select("run_id", "run_start")
    ids = [r["run_id"] for r in runs.select("run_id").collect()]  # one per run
    rows, tombstones = (run_entries(spark, store, name, ids) for name in ("rows", "tombstones"))
    takes = rows.select(*GROUP, "run_id").unionByName(tombstones.select(*GROUP, "run_id")).join(F.broadcast(runs), "run_id")
    takes = takes.groupBy(*GROUP, "run_start").agg(F.max("run_id").alias("run_id"))
    in_time = Window.partitionBy(*GROUP).orderBy("run_start")
    takes = takes.withColumns({"number": F.row_number().over(in_time), "next_start": F.lead("run_start").over(in_time)})

    given = rows.groupBy(*ROW, "run_id").agg(F.max("forecast_amount").alias("forecast_amount")).join(takes, [*GROUP, "run_id"])
    of_row = Window.partitionBy(*ROW).orderBy("number")
    goes_on = (F.lag("number").over(of_row) == F.col("number") - 1) & F.lag("forecast_amount").over(of_row).eqNullSafe(
        F.col("forecast_amount"))
    given = given.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("begins").over(of_row))
    return given.groupBy(*ROW, "period").agg(
        F.min("run_start").alias("valid_from"), F.max_by("next_start", "number").alias("valid_to"),
        F.first("forecast_amount").alias("forecast_amount")).select(*ROW, "valid_from", "valid_to", "forecast_amount")
