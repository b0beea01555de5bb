"""Run-level jobs: landing a run's output, keeping a snapshot of its inputs, and counting its stages."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysplit.functions.times import ts
from paysplit.operators.rules import active_shares, known_mode, rule_catalogue, share_catalogue
from paysplit.plans import forecast as fc
from paysplit.settings import RunSettings
from paysplit.sources import landing
from paysplit.sources.catalogue import Tables
from paysplit.sources.storage import read_if_present

LANDED_COLUMNS = ["line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq", "forecast_amount"]


def run_id_for(run_start: dt.datetime) -> str:
    """A run's id: its start time, to the second."""
    return "run-" + run_start.strftime("%Y%m%dT%H%M%S")


def dated_landing(spark: SparkSession, rows: DataFrame, root: str, run_start: dt.datetime, run_id: str,
                  fmt: str = "csv", max_records: int | None = None) -> DataFrame:
    """Land ``rows`` for one run and return every row of that run read back from the files.

    Files go under ``root/load_date=<run date>/run_id=<run id>`` with at
    most ``max_records`` rows each; writing the same run again replaces its
    partition and leaves other runs untouched.
    """
    landing.land_run(rows, root, run_start, run_id, fmt, max_records)
    schema = StructType([f for f in rows.schema.fields])
    back = landing.read_landed(spark, root, fmt, schema)
    return back.filter((F.col("run_id") == run_id) & (F.col("load_date") == F.lit(run_start.date())))


def audit_snapshot(t: Tables, settings: RunSettings, root: str, run_id: str) -> DataFrame:
    """Keep compressed copies of a run's priced production rows, rule catalogue and share catalogue.

    Each snapshot is written as Snappy Parquet under ``root/<snapshot>/run_id=<run id>``
    (replacing only that run's folder) and counted from the written files.
    Patients appear with their first name and initials only.
    """
    inputs = {
        "production": fc.forecast_stages(t, settings).extract,
        "rule_catalogue": rule_catalogue(t.payout_criteria).drop("special_values"),
        "share_catalogue": share_catalogue(t.rule_shares, settings.as_of),
    }
    counts = []
    for name, df in inputs.items():
        path = f"{root}/{name}/run_id={run_id}"
        df.write.option("compression", "snappy").mode("overwrite").parquet(path)
        written = t.spark.read.parquet(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(run_id).alias("run_id"), F.lit(name).alias("snapshot"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def run_counts(t: Tables, settings: RunSettings) -> DataFrame:
    """Rows per stage of one forecast run, and forecast rows per calculation mode.

    Stages: extract, payable, rules, shares (active), forecast, rejected;
    then one ``mode`` row per calculation mode of the forecast (NULL mode
    kept as a NULL ``calc_mode``).  Extract and payable rows are counted in
    one pass, and forecast, rejected and mode rows in another.
    """
    parts = fc.forecast_stages(t, settings)

    def stage(name: str, count: Column) -> Column:
        return F.struct(F.lit(name).alias("stage"), F.lit(None).cast("string").alias("calc_mode"),
                        F.coalesce(count, F.lit(0)).cast("bigint").alias("row_count"))

    def rows(df: DataFrame, *stages: Column) -> DataFrame:
        return df.select(F.inline(F.array(*stages)))

    known = known_mode(F.col("calc_mode"))
    checked = parts.checked.agg(F.count("*").alias("extract"), F.count_if(F.col("package_flag") == "N").alias("payable"))
    modes = parts.priced.groupBy("calc_mode").agg(F.count("*").alias("n"))
    totals = modes.agg(F.sum(F.when(known, F.col("n"))).alias("forecast"), F.sum(F.when(~known, F.col("n"))).alias(
        "rejected"))
    return reduce(DataFrame.unionByName, [
        rows(checked, stage("extract", F.col("extract")), stage("payable", F.col("payable"))),
        rows(rule_catalogue(t.payout_criteria).agg(F.count("*").alias("n")), stage("rules", F.col("n"))),
        rows(active_shares(t.rule_shares, settings.as_of).agg(F.count("*").alias("n")), stage("shares", F.col("n"))),
        rows(totals, stage("forecast", F.col("forecast")), stage("rejected", F.col("rejected"))),
        modes.filter(known).select(F.lit("mode").alias("stage"), "calc_mode", F.col("n").alias("row_count")),
    ])


def forecast_run(spark: SparkSession, base: str, out_root: str, run_start: dt.datetime, settings: RunSettings,
                 fmt: str = "csv", max_records: int | None = None) -> tuple[str, dict]:
    """One scheduled forecast run, landed, then committed.  Returns the run id and its row counts.

    The priced rows are computed once and landed in one pass under
    ``out_root/forecast/load_date=<run date>/run_id=<run id>/kind={forecast,reject}``
    (rows of unknown calculation modes are the rejects, without an amount),
    stamped with the institution and the run start; the denial ledger of the
    same window lands under ``out_root/denials``.  Row counts per kind and
    calculation mode are observed during that same write, not by extra
    jobs.  Only after both writes succeed is the run record appended to
    ``out_root/runs``; a run stopped earlier is invisible to
    ``committed_run_ids`` and is simply redone.
    """
    from pyspark.sql import Observation

    from paysplit.operators.denials import denial_ledger

    t = Tables(spark, base)
    run_id = run_id_for(run_start)
    parts = fc.forecast_stages(t, settings)
    known = known_mode(F.col("calc_mode"))
    rows = parts.priced.select(
        *[c for c in fc.FORECAST_COLUMNS if c != "forecast_amount"],
        F.when(known, F.col("forecast_amount")).alias("forecast_amount"),
        F.when(known, "forecast").otherwise("reject").alias("kind"),
    ).withColumns({"institution_id": F.lit(settings.institution), "run_started_at": ts(run_start)})
    counts = Observation(f"counts-{run_id}")
    modes = sorted(fc.CALC_MODES)
    observed = rows.observe(counts, F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(F.col("kind") == "reject", 1)).alias("rejected"),
                            F.count(F.when(known & F.col("calc_mode").isNull(), 1)).alias("mode_null"),
                            *[F.count(F.when(F.col("calc_mode") == m, 1)).alias(f"mode_{m}") for m in modes])
    landing.land_run(observed, f"{out_root}/forecast", run_start, run_id, fmt, max_records, split_by=("kind",))
    ledger = denial_ledger(t.return_denials, t.audit_findings, t.payouts, t.payout_batches, t.reference_codes,
                           settings)
    landing.land_run(ledger.withColumns({"institution_id": F.lit(settings.institution),
                                         "run_started_at": ts(run_start)}),
                     f"{out_root}/denials", run_start, run_id, fmt, max_records)
    record = spark.createDataFrame(
        [(run_id, run_start, settings.window_start, settings.window_end)],
        "run_id string, run_start timestamp_ntz, window_start timestamp_ntz, window_end timestamp_ntz")
    record.coalesce(1).write.mode("append").parquet(f"{out_root}/runs")
    return run_id, dict(counts.get)


def committed_run_ids(spark: SparkSession, out_root: str) -> set[str]:
    """Ids of the runs whose landing was committed."""
    runs = read_if_present(spark, f"{out_root}/runs", "run_id string")
    return set() if runs is None else {r["run_id"] for r in runs.collect()}
