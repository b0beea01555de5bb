"""Folding of committed runs, and the history that the runs hold; all rows and amounts are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysplit.plans import forecast as fc
from paysplit.plans import incremental
from paysplit.plans.history import forecast_history
from paysplit.sources.catalogue import Tables
from paysplit.streaming import jobs as streams
from tests.builders import d

ROWS = ("line_id bigint, partic_seq int, payout_id bigint, invoice_seq bigint, item_seq bigint, forecast_amount decimal(15,2), "
        "rule_id bigint, criterion_id bigint, beneficiary_id string, changed_at timestamp_ntz")


def day(number):
    return dt.datetime(2026, 1, number)


def commit(spark, store, number, amounts, emptied=(), run_id=None):
    """A run at a day of January; ``amounts`` maps (line, item) to an amount."""
    rows = spark.createDataFrame([(line, 0, None, None, item, None if a is None else d(a), 1, 1, "p", None)
                                  for (line, item), a in amounts.items()], ROWS)
    lines = {line for line, _ in amounts} | set(emptied)
    groups = spark.createDataFrame([(line, 0) for line in lines], "line_id bigint, partic_seq int")
    record = incremental.RunRecord(run_id or f"run-{number}", day(number), day(number), day(number), "incremental")
    incremental.commit_run(spark, store, record, rows, groups)


def snapshot(spark, store):
    return Counter(map(tuple, incremental.current_snapshot(spark, store).collect()))


def files_read(df):
    """Folders whose files the snapshot reads, the small table of run records left out."""
    return {f.split("/store/")[1].rsplit("/", 1)[0] for f in df.inputFiles()} - {"runs"}


@pytest.fixture
def store(spark, tmp_path):
    folder = str(tmp_path / "store")
    commit(spark, folder, 1, {(1, 1): 10, (1, 2): 5, (2, 1): 20, (3, 1): 30, (4, 1): None})
    commit(spark, folder, 3, {(1, 1): 11, (4, 1): None}, emptied=[2])
    return folder


def test_the_snapshot_is_the_same_after_folding_and_reads_the_base_only(spark, store):
    before = snapshot(spark, store)
    assert {(r[0], r[4], r[5]) for r in before} == {(1, 1, "run-3"), (3, 1, "run-1"), (4, 1, "run-3")}
    incremental.compact_runs(spark, store)
    assert snapshot(spark, store) == before
    read = files_read(incremental.current_snapshot(spark, store))
    assert all(f.startswith("bases/") for f in read)
    incremental.compact_runs(spark, store)  # nothing new to fold
    assert files_read(incremental.current_snapshot(spark, store)) == read
    commit(spark, store, 4, {(2, 1): 21})
    assert files_read(incremental.current_snapshot(spark, store)) > read
    assert not any("run-1" in f or "run-3" in f for f in files_read(incremental.current_snapshot(spark, store)))
    changed = snapshot(spark, store)
    assert changed - before == Counter({(2, 0, None, None, 1, "run-4", d("21.00")): 1}) and before - changed == Counter()
    incremental.compact_runs(spark, store)
    assert snapshot(spark, store) == changed


def test_a_run_that_started_before_folded_ones_brings_nothing_back(spark, store):
    """It was slow: committed after the fold, it must not undo the later run that emptied line 2."""
    incremental.compact_runs(spark, store)
    before = snapshot(spark, store)
    commit(spark, store, 2, {(2, 1): 99, (3, 1): 31})
    now = snapshot(spark, store)
    assert {r[0]: r[6] for r in now} == {1: d("11.00"), 3: d("31.00"), 4: None} and len(now) == len(before)


def test_readers_keep_their_rows_and_a_broken_fold_changes_nothing(spark, store):
    reader, before = incremental.current_snapshot(spark, store), snapshot(spark, store)
    # A fold that stopped before its record leaves a base that nobody reads.
    spark.createDataFrame([(1, 0, "run-1")], "line_id bigint, partic_seq int, run_id string").write.parquet(
        f"{store}/bases/stopped/rows")
    assert snapshot(spark, store) == before
    incremental.compact_runs(spark, store)
    commit(spark, store, 5, {}, emptied=[1, 3, 4])
    incremental.compact_runs(spark, store)
    assert Counter(map(tuple, reader.collect())) == before and snapshot(spark, store) == Counter()


def test_a_run_committed_during_a_fold_is_kept(spark, store, monkeypatch):
    keep = incremental.stored

    def commit_meanwhile(df, purpose):
        commit(spark, store, 6, {(7, 1): 70})
        return keep(df, purpose)

    monkeypatch.setattr(incremental, "stored", commit_meanwhile)
    incremental.compact_runs(spark, store)
    assert (7, 0, None, None, 1, "run-6", d("70.00")) in snapshot(spark, store)


def test_nothing_to_fold(spark, tmp_path):
    incremental.compact_runs(spark, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_loads_go_on_from_the_same_mark(spark, sf0001, tmp_path):
    plain, folded = str(tmp_path / "plain"), str(tmp_path / "folded")
    for folder in (plain, folded):
        incremental.run_forecast_load(spark, sf0001, folder, dt.datetime(2026, 1, 1))
        if folder == folded:
            incremental.compact_runs(spark, folder)
        record = incremental.run_forecast_load(spark, sf0001, folder, dt.datetime(2026, 5, 1))
        assert record.window_start == dt.datetime(2025, 12, 31, 23, 55)
    assert snapshot(spark, plain) == snapshot(spark, folded)


def test_micro_batches_are_folded_with_the_runs(spark, sf0001, tmp_path):
    store, source = str(tmp_path / "store"), str(tmp_path / "lines")
    incremental.run_forecast_load(spark, sf0001, store, dt.datetime(2026, 1, 1))
    t = Tables(spark, sf0001)
    t.procedure_lines.repartition(2, "line_id").write.parquet(source)
    for _ in range(2):  # the second start finds nothing new
        streams.forecast_stream_runs(spark, sf0001, source, store, str(tmp_path / "checkpoint"), lambda: day(2))
    kinds = Counter(r["kind"] for r in incremental.committed_runs(spark, store).collect())
    assert kinds == {"full": 1, "stream": 2}
    before = snapshot(spark, store)
    forecast = fc.forecast_stages(t, streams.UNBOUNDED, rows=fc.all_production(t)).forecast
    assert Counter((*r[:5], r[6]) for r in before) == Counter(map(tuple, forecast.select(
        *incremental.ROW_COLUMNS).collect()))
    incremental.compact_runs(spark, store)
    assert snapshot(spark, store) == before
    assert incremental.run_forecast_load(spark, sf0001, store, dt.datetime(2026, 2, 1)).kind == "incremental"


def test_periods_of_forecast_rows(spark, store):
    commit(spark, store, 5, {(1, 1): 11, (1, 2): 5, (2, 1): 20})
    commit(spark, store, 6, {(1, 1): 12, (1, 2): 6})
    commit(spark, store, 6, {(1, 1): 12}, run_id="run-6-again")
    found = Counter((r["line_id"], r["item_seq"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["forecast_amount"])
                    for r in forecast_history(spark, store).collect())
    assert found == Counter([
        (1, 1, 1, 3, d("10.00")), (1, 1, 3, 6, d("11.00")), (1, 1, 6, None, d("12.00")),
        (1, 2, 1, 3, d("5.00")), (1, 2, 5, 6, d("5.00")), (2, 1, 1, 3, d("20.00")), (2, 1, 5, None, d("20.00")),
        (3, 1, 1, None, d("30.00")), (4, 1, 1, None, None)])


def test_the_open_periods_are_the_snapshot(spark, store):
    commit(spark, store, 5, {(2, 1): 20, (3, 2): 1})
    incremental.compact_runs(spark, store)
    now = forecast_history(spark, store).filter(F.col("valid_to").isNull()).select(*incremental.ROW_COLUMNS)
    assert Counter(map(tuple, now.collect())) == Counter((*r[:5], r[6]) for r in snapshot(spark, store))
