"""Streaming jobs on small hand-built streams: versions, moves between batches and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paysplit.streaming import jobs as streams
from tests.builders import table

T = [dt.datetime(2025, 1, 1) + dt.timedelta(days=i) for i in range(4)]


def pay(pid, batch, status, value, at, released=True):
    return dict(payout_id=pid, line_id=1, batch_id=batch, status=status, released_value=Decimal(value),
                released_at=at if released else None, performed_at=T[0], updated_at=at)


def test_payout_versions_move_between_batches(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    table(spark, "payouts", [pay(1, 10, "A", "5.00", T[1]), pay(2, 10, "E", "3.00", T[1]),
                             pay(3, 30, "A", "1.00", T[1])]).coalesce(1).write.parquet(source)
    streams.payout_batch_stream_totals(spark, source, sink, ckpt)
    # a later version moves payout 1 to batch 20; an older version of payout 2 arrives late;
    # payout 3 is withdrawn (no longer released)
    table(spark, "payouts", [pay(1, 20, "A", "7.00", T[2]), pay(2, 99, "A", "9.00", T[0]),
                             pay(3, 30, "A", "1.00", T[3], released=False)]).coalesce(1).write.mode(
        "append").parquet(source)
    streams.payout_batch_stream_totals(spark, source, sink, ckpt)
    got = {r["batch_id"]: tuple(r)[1:] for r in streams.current_batch_totals(spark, sink).collect()}
    assert got == {10: (1, Decimal("3.00"), 1, Decimal("3.00")), 20: (1, Decimal("7.00"), 0, None)}


def test_payouts_with_neighbouring_ids_share_a_state(spark):
    """Versions of many payouts are compared together: the stream has far fewer states than payouts."""
    rows = [pay(pid, 10, "A", "1.00", T[1]) for pid in range(-5, 3000)] + [pay(None, 10, "A", "1.00", T[1])]
    versions = streams._payout_versions(table(spark, "payouts", rows))
    assert versions.select("ids").distinct().count() == 5
    assert versions.select("ids", "place").distinct().count() == len(rows)


def test_payout_totals_of_odd_versions(spark, tmp_path):
    """Null ids, batches, values and times, several versions in one delivery, and ids and values at their limits."""
    source, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    big, most = 2 ** 62 + 1, "9999999999999.99"
    table(spark, "payouts", [pay(big, big, "E", most, T[1]), pay(big + 1, big, "A", most, T[1]),
                             pay(-1, 10, "A", "1.00", T[0]), pay(-1, 10, "A", "2.00", T[2]), pay(-1, 10, "A", "3.00", T[1]),
                             pay(None, 10, None, "4.00", T[1]), pay(5, None, "A", "5.00", T[1]),
                             pay(6, 10, "A", "6.00", None) | dict(released_at=T[1]),
                             pay(7, 70, "E", "0.00", T[1]) | dict(released_value=None)]).coalesce(1).write.parquet(source)
    streams.payout_batch_stream_totals(spark, source, sink, ckpt)
    got = {r["batch_id"]: tuple(r)[1:] for r in streams.current_batch_totals(spark, sink).collect()}
    assert got == {big: (2, 2 * Decimal(most), 1, Decimal(most)), 10: (3, Decimal("12.00"), 0, None), 70: (1, None, 1, None)}


def test_forecast_stream_keeps_the_newest_line_version(spark, tmp_path):
    source = str(tmp_path / "lines")
    base = table(spark, "procedure_lines", [dict(line_id=1, proc_code=1, updated_at=T[2])])
    base.write.parquet(source)
    table(spark, "procedure_lines", [dict(line_id=1, proc_code=2, updated_at=T[1])]).write.mode(
        "append").parquet(source)
    latest = streams.latest_versions(spark.read.parquet(source))
    assert [(r["line_id"], r["proc_code"]) for r in latest.collect()] == [(1, 1)]


def test_the_state_of_the_forecast_stream_has_the_partitions_asked_for(spark, sf0001, tmp_path):
    source, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    table(spark, "procedure_lines", [dict(line_id=1, proc_code=1, updated_at=T[2])]).write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    streams.forecast_stream_load(spark, sf0001, source, sink, ckpt, state_partitions=3)
    assert {p.name for p in (tmp_path / "ckpt/state/0").iterdir() if p.name.isdigit()} == {"0", "1", "2"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "3"
