"""Incremental loads: a run stopped before its commit leaves nothing visible and is redone cleanly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysplit.plans import incremental
from paysplit.plans.runs import run_id_for


def test_uncommitted_run_is_invisible_and_redone(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 1, 12, 0, 30)
    incremental.run_forecast_load(spark, sf0001, store, first)
    committed = incremental.committed_rows(spark, store).count()
    # a run that wrote its rows and stopped before its commit: made-up leftover rows under its run id
    leftover = incremental.committed_rows(spark, store).limit(3).withColumn("run_id", F.lit(run_id_for(second)))
    leftover.write.partitionBy("run_id").mode("append").parquet(f"{store}/rows")
    assert incremental.committed_rows(spark, store).count() == committed
    rec = incremental.run_forecast_load(spark, sf0001, store, second)
    assert rec.kind == "incremental" and rec.window_start == first - dt.timedelta(minutes=5)
    rows = incremental.committed_rows(spark, store)
    redone = rows.filter(F.col("run_id") == rec.run_id)
    key = ["line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq"]
    assert redone.count() == redone.select(*key).distinct().count()
    again = incremental.run_forecast_load(spark, sf0001, store, second)
    assert again == rec and incremental.committed_rows(spark, store).count() == rows.count()


def test_snapshot_after_one_run_and_after_an_empty_first_run(spark, sf0001, tmp_path):
    full, none = str(tmp_path / "full"), str(tmp_path / "none")
    incremental.run_forecast_load(spark, sf0001, full, dt.datetime(2026, 1, 1))
    assert incremental.current_snapshot(spark, full).count() == incremental.committed_rows(spark, full).count() > 0
    incremental.run_forecast_load(spark, sf0001, none, dt.datetime(2020, 1, 1), full_start=dt.datetime(2019, 1, 1))
    assert incremental.current_snapshot(spark, none).count() == 0


def test_a_redone_run_without_rows_leaves_none_behind(spark, sf0001, tmp_path):
    """A first run wrote made-up rows and stopped; redone, it has nothing to deliver."""
    store, start = str(tmp_path / "store"), dt.datetime(2020, 1, 1)
    other = str(tmp_path / "other")
    incremental.run_forecast_load(spark, sf0001, other, dt.datetime(2026, 1, 1))
    leftover = incremental.committed_rows(spark, other).limit(5).drop("run_id")
    leftover.write.parquet(f"{store}/rows/run_id={run_id_for(start)}")
    incremental.run_forecast_load(spark, sf0001, store, start, full_start=dt.datetime(2019, 1, 1))
    assert incremental.committed_rows(spark, store).count() == 0


def test_a_broken_run_table_is_not_taken_for_a_new_store(spark, sf0001, tmp_path):
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        incremental.run_forecast_load(spark, sf0001, str(tmp_path), dt.datetime(2026, 1, 1))
