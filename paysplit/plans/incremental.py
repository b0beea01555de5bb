"""Incremental forecast loads with a committed load mark, and the current snapshot they add up to.

A store folder holds three tables:

* ``rows``: forecast rows of every run, partitioned by ``run_id``, with the rule and criterion that priced them;
* ``tombstones``: (line_id, partic_seq) groups a run re-examined and found
  empty (no longer eligible, rostered or payable), partitioned by ``run_id``;
* ``runs``: one record per committed run (its id, start and window).

A run writes its rows and tombstones first, each to its own folder, and
appends its run record last.  Readers see only runs with a
record, so a run stopped before its commit leaves nothing visible and is
simply redone by the next call; a committed run is never recomputed.

The first run forecasts every row performed from the full-load start to
the run start.  Later runs take the groups (line and performer) with any
source record whose change time, truncated to the minute, lies between the
last mark minus five minutes and the run start, and recompute each such
group whole.  The current snapshot keeps, per group, the rows of the latest
run that delivered or emptied it.

A change of a criterion or share changes no production row, so these runs miss
it.  ``refresh_changed_rules`` commits a run of its own for them, and so does every
micro-batch of a stream of lines; neither moves the load mark.

Runs pile up, and each makes the current snapshot slower to read.  ``compact_runs``
folds them into a base: a folder under ``bases`` with each group's latest rows or
tombstone, and a record in ``folds`` that names the runs in it.  The record comes
last and nothing is removed, so a fold that stops midway changes nothing, readers
keep the files that they began with, and runs committed meanwhile are read beside
the base.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.functions.times import ts, within
from paysplit.operators.production import production_rows, with_change_time
from paysplit.plans import forecast as fc
from paysplit.plans.runs import run_id_for
from paysplit.settings import CHANGED_SINCE_YEAR, FULL_LOAD_START, INCREMENTAL_OVERLAP, RunSettings
from paysplit.session import stored
from paysplit.sources.catalogue import Tables
from paysplit.sources.storage import read_if_present

GROUP = ["line_id", "partic_seq"]
ROW_COLUMNS = ["line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq", "forecast_amount"]
STAMPS = "window_start timestamp_ntz, window_end timestamp_ntz, run_id string"
#: Kinds of the runs that follow changes of rules, and of a stream's micro-batches.
RULES, STREAM = "rules", "stream"
PRICED_BY = ["rule_id", "criterion_id", "beneficiary_id", "changed_at"]
TABLE_SCHEMAS = {
    "rows": "line_id bigint, partic_seq int, payout_id bigint, invoice_seq bigint, item_seq bigint, "
            "forecast_amount decimal(15,2), rule_id bigint, criterion_id bigint, beneficiary_id string, "
            f"changed_at timestamp_ntz, {STAMPS}",
    "tombstones": f"line_id bigint, partic_seq int, {STAMPS}",
    "runs": "run_id string, run_start timestamp_ntz, window_start timestamp_ntz, window_end timestamp_ntz, kind string",
    "folds": "base_id string, run_ids array<string>",
}


@dataclasses.dataclass(frozen=True)
class RunRecord:
    run_id: str
    run_start: dt.datetime
    window_start: dt.datetime
    window_end: dt.datetime
    kind: str


def committed_runs(spark: SparkSession, store: str) -> DataFrame | None:
    """The run records of committed runs, or ``None`` before the first commit."""
    return read_if_present(spark, f"{store}/runs", TABLE_SCHEMAS["runs"])


def _table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{store}/{name}")


def _mark(runs: DataFrame | None) -> tuple[set[str], dt.datetime | None]:
    """Ids of the committed runs, and the start of the latest one that loaded changed production."""
    if runs is None:
        return set(), None
    recs = runs.select("run_id", "run_start", "kind").collect()
    ids = {r["run_id"] for r in recs}
    return ids, max((r["run_start"] for r in recs if r["kind"] not in (RULES, STREAM)), default=None)


def changed_groups(t: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Groups of production rows (before any filter) whose change time lies in ``[start, end]``."""
    window = RunSettings().with_window(start, end)
    rows = with_change_time(fc.changed_candidates(t, window))
    return (
        rows.filter((F.col("change_time") >= ts(start))
                    & (F.col("change_time") <= ts(end))
                    & (F.col("performed_year") >= CHANGED_SINCE_YEAR))
        .select(*GROUP).distinct()
    )


def run_forecast_load(spark: SparkSession, base: str, store: str, run_start: dt.datetime,
                      settings: RunSettings = RunSettings(), full_start: dt.datetime = FULL_LOAD_START) -> RunRecord:
    """Run (or skip, when already committed) the load starting at ``run_start``; return its record."""
    t = Tables(spark, base)
    runs = committed_runs(spark, store)
    done, mark = _mark(runs)
    run_id = run_id_for(run_start)
    if run_id in done:
        return _record(runs, run_id)
    groups = None
    if mark is None:
        rec = RunRecord(run_id, run_start, full_start, run_start, "full")
        rows = fc.forecast_stages(t, settings.with_window(full_start, run_start)).forecast
    else:
        rec = RunRecord(run_id, run_start, mark - INCREMENTAL_OVERLAP, run_start, "incremental")
        groups = stored(changed_groups(t, rec.window_start, rec.window_end), "changed-groups")
        lines = t.procedure_lines.join(groups.select("line_id").distinct(), "line_id", "left_semi")
        production = production_rows(lines, t.payouts, t.payout_batches, t.accounts, t.encounters)
        rows = fc.forecast_stages(t, settings, rows=production.join(groups, GROUP, "left_semi")).forecast
    commit_run(spark, store, rec, rows.withColumn("changed_at", ts(None)), groups)
    return rec


def _record(runs: DataFrame, run_id: str) -> RunRecord:
    rec = runs.filter(F.col("run_id") == run_id).first()
    return RunRecord(rec["run_id"], rec["run_start"], rec["window_start"], rec["window_end"], rec["kind"])


def commit_run(spark: SparkSession, store: str, rec: RunRecord, rows: DataFrame, groups: DataFrame | None) -> None:
    """Write a run's rows, then a tombstone for each of its ``groups`` without rows, and its record last."""
    stamp = {"window_start": ts(rec.window_start), "window_end": ts(rec.window_end)}
    own = f"{store}/rows/run_id={rec.run_id}"
    rows.select(*ROW_COLUMNS, *PRICED_BY).withColumns(stamp).write.mode("overwrite").parquet(own)
    delivered = spark.read.parquet(own).select(*GROUP).distinct()
    emptied = delivered.limit(0) if groups is None else groups.join(delivered, GROUP, "left_anti")
    emptied.withColumns(stamp).write.mode("overwrite").parquet(f"{store}/tombstones/run_id={rec.run_id}")
    record = spark.createDataFrame([dataclasses.astuple(rec)], TABLE_SCHEMAS["runs"])
    record.coalesce(1).write.mode("append").parquet(f"{store}/runs")


def changed_criteria(t: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``criterion_id``, ``rule_id`` and ``changed_at`` of the criteria that changed in ``[start, end]``.

    A criterion changes when it is updated, and when any share of its rule is updated or ends; the latest of these times
    within the window counts.
    """
    shares = t.rule_shares.select("rule_id", F.explode(F.array("updated_at", "ends_at")).alias("changed_at"))
    own = t.payout_criteria.select("criterion_id", "rule_id", F.col("updated_at").alias("changed_at"))
    times = own.unionByName(t.payout_criteria.select("criterion_id", "rule_id").join(shares, "rule_id"))
    return times.filter(within(F.col("changed_at"), start, end)).groupBy("criterion_id", "rule_id").agg(
        F.max("changed_at").alias("changed_at"))


def refresh_changed_rules(spark: SparkSession, base: str, store: str, run_start: dt.datetime, change_start: dt.datetime,
                          change_end: dt.datetime, settings: RunSettings = RunSettings()) -> DataFrame:
    """Forecast again what criteria or shares changed in ``[change_start, change_end]`` price; return these rows.

    The run takes up every group in the settings' window that a changed criterion prices now, and every committed group
    that one priced before: that group may have another price now, or none.  All are committed as one run, which the
    current snapshot takes up.  Returned are the rows that a changed criterion prices now, with ``changed_at``.  A run
    that is already committed is only read again.
    """
    t = Tables(spark, base)
    runs = committed_runs(spark, store)
    run_id = f"{run_id_for(run_start)}-{RULES}"
    if run_id not in _mark(runs)[0]:
        changed = stored(changed_criteria(t, change_start, change_end), "changed-criteria")
        held = spark.createDataFrame([], "line_id bigint, partic_seq int")
        if runs is not None:
            held = current_rows(spark, store).join(changed.select("criterion_id"), "criterion_id", "left_semi").select(*GROUP)
        held = stored(held.distinct().withColumn("_held", F.lit(True)), "groups-priced-before")
        production = fc.all_production(t).join(held, GROUP, "left")
        asked = within(F.col("performed_at"), settings.window_start, settings.window_end)
        priced = fc.forecast_stages(t, settings, rows=production.filter(asked | F.col("_held")).drop("_held")).forecast
        rows = priced.join(changed.select("criterion_id", "changed_at"), "criterion_id", "left").join(held, GROUP, "left")
        rows = rows.withColumn("changed_at", F.when(asked, F.col("changed_at"))).filter("changed_at IS NOT NULL OR _held")
        commit_run(spark, store, RunRecord(run_id, run_start, change_start, change_end, RULES), rows, held.select(*GROUP))
    own = _table(spark, store, "rows").filter((F.col("run_id") == run_id) & F.col("changed_at").isNotNull())
    return own.select("line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq", "rule_id", "criterion_id",
                      "beneficiary_id", "forecast_amount", "changed_at")


def committed_rows(spark: SparkSession, store: str) -> DataFrame:
    """Rows of every committed run, with the run id and window."""
    runs = committed_runs(spark, store)
    rows = _table(spark, store, "rows")
    return rows.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi").select(
        "run_id", "window_start", "window_end", *ROW_COLUMNS)


def current_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """The latest committed version of every group; groups a later run emptied are absent."""
    return current_rows(spark, store).select(
        "line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq", "run_id", "forecast_amount")


def current_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows of the current snapshot with all that the store keeps of them.

    Rows and tombstones of the newest base and of the runs committed since are
    ranked per group by run start; the winning run's rows are kept unless it is
    a tombstone.  One shuffle on the group key, and none right after a fold.
    """
    entries, _, new_runs = _entries(spark, store)
    if not new_runs:
        return entries["rows"].drop("run")
    return entries["rows"].join(_latest(entries), GROUP + ["run"], "left_semi").drop("run")


def run_entries(spark: SparkSession, store: str, name: str, run_ids: list[str]) -> DataFrame:
    """The ``rows`` or ``tombstones`` of the given committed runs; no other files are read.

    A copied store may lack the folders of runs without rows or tombstones.
    """
    folders = f"{store}/{name}/run_id={{{','.join(run_ids)}}}"
    found = read_if_present(spark, folders, TABLE_SCHEMAS[name], basePath=f"{store}/{name}")
    return spark.createDataFrame([], TABLE_SCHEMAS[name]) if found is None else found


def _newest_base(spark: SparkSession, store: str) -> tuple[str | None, list[str]]:
    """Id of the base that holds most runs, and these runs."""
    folds = read_if_present(spark, f"{store}/folds", TABLE_SCHEMAS["folds"])
    newest = None if folds is None else folds.orderBy(F.size("run_ids").desc(), "base_id").first()
    return (newest["base_id"], newest["run_ids"]) if newest else (None, [])


def _entries(spark: SparkSession, store: str) -> tuple[dict[str, DataFrame], list[str], list[str]]:
    """Rows and tombstones of the newest base and of all runs that it lacks; ids of the runs in the base and of the others.

    ``run`` is the place of an entry's run among all: its start, and its id for runs that start at the same moment.
    """
    base, folded = _newest_base(spark, store)  # before the runs: every run in a base has a record by then
    runs = committed_runs(spark, store).select("run_id", F.struct("run_start", "run_id").alias("run"))
    new_runs = sorted({r["run_id"] for r in runs.select("run_id").collect()} - set(folded))
    entries = {}
    for name in ("rows", "tombstones"):
        parts = [run_entries(spark, store, name, new_runs)] if new_runs else []
        if base:
            parts.append(spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{store}/bases/{base}/{name}"))
        entries[name] = reduce(DataFrame.unionByName, parts).join(F.broadcast(runs), "run_id")  # one record per run
    return entries, folded, new_runs


def _latest(entries: dict[str, DataFrame]) -> DataFrame:
    """The latest run that took up each group."""
    touched = entries["rows"].select(*GROUP, "run").unionByName(entries["tombstones"].select(*GROUP, "run"))
    return touched.groupBy(*GROUP).agg(F.max("run").alias("run"))


def compact_runs(spark: SparkSession, store: str) -> None:
    """Fold every committed run, micro-batches of streams included, into a new base.

    The current snapshot then reads the base and later runs only, and is the same as before.  The base keeps the
    tombstone of an emptied group: a run may still be committed that started before the one that emptied it.  Without
    new runs there is nothing to do.  The folded runs stay for their readers and for the history of the forecast.
    """
    if committed_runs(spark, store) is None:
        return
    entries, folded, new_runs = _entries(spark, store)
    if not new_runs:
        return
    latest, base = stored(_latest(entries), "latest-runs"), uuid.uuid4().hex
    for name, rows in entries.items():
        rows.join(latest, GROUP + ["run"], "left_semi").drop("run").write.parquet(f"{store}/bases/{base}/{name}")
    record = spark.createDataFrame([(base, sorted([*folded, *new_runs]))], TABLE_SCHEMAS["folds"])
    record.coalesce(1).write.mode("append").parquet(f"{store}/folds")


def commit_lines(spark: SparkSession, store: str, run_id: str, run_start: dt.datetime, lines: DataFrame,
                 production: DataFrame, rows: DataFrame) -> None:
    """Commit the forecast ``rows`` of whole ``lines`` (``line_id``) as a run, unless that run is committed already.

    Every group of these lines is replaced: those in ``production`` and those that the store still holds.
    """
    runs = committed_runs(spark, store)
    if run_id in _mark(runs)[0]:
        return
    groups = production.select(*GROUP)
    if runs is not None:
        groups = groups.unionByName(current_rows(spark, store).join(lines, "line_id", "left_semi").select(*GROUP))
    record = RunRecord(run_id, run_start, run_start, run_start, STREAM)
    commit_run(spark, store, record, rows.withColumn("changed_at", ts(None)), stored(groups.distinct(), "stream-groups"))
