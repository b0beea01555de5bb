"""What changes of criteria and shares do to the forecast: refreshed runs, moved amounts and prices under two criteria."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from paysplit.operators import valuation
from paysplit.plans import forecast as fc
from paysplit.plans import incremental, jobs
from paysplit.settings import DEFAULT_SETTINGS, RunSettings
from paysplit.sources.catalogue import Tables
from tests.builders import T0, d, table

START, MIDDLE, END = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 12, 31)
KEY = ["line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq"]


def rows(df, cols=None):
    return Counter(map(tuple, df.select(*(cols or df.columns)).collect()))


def test_refresh_delivers_what_changed_rules_price(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    incremental.run_forecast_load(spark, sf0001, store, dt.datetime(2026, 1, 1))
    # A made-up past: half of the committed rows were priced by a criterion that changed and no longer applies to them.
    t = Tables(spark, sf0001)
    changed = {r["criterion_id"]: r["changed_at"] for r in incremental.changed_criteria(t, START, END).collect()}
    before = incremental.current_snapshot(spark, store).cache()
    moved = spark.read.parquet(f"{store}/rows/run_id=run-20260101T000000").withColumn(
        "criterion_id", F.when(F.col("line_id") % 2 == 0, F.lit(min(changed))).otherwise(F.col("criterion_id"))).withColumn(
        "forecast_amount", F.lit(-5).cast("decimal(15,2)"))
    other = str(tmp_path / "other")
    moved.write.parquet(f"{other}/rows/run_id=run-20260101T000000")
    for name in ("runs", "tombstones"):
        spark.read.parquet(f"{store}/{name}").write.partitionBy(*["run_id"][:name == "tombstones"]).parquet(f"{other}/{name}")
    got = incremental.refresh_changed_rules(spark, sf0001, other, dt.datetime(2026, 1, 2), START, END)
    forecast = fc.payout_forecast(t, DEFAULT_SETTINGS).collect()
    assert rows(got, [*KEY, "criterion_id", "forecast_amount", "changed_at"]) == Counter(
        (*(r[k] for k in KEY), r["criterion_id"], r["forecast_amount"], changed[r["criterion_id"]])
        for r in forecast if r["criterion_id"] in changed)
    prices = {tuple(r[k] for k in KEY): r["forecast_amount"] for r in forecast}
    taken = {r[:2] for r in rows(got)}
    for r in incremental.current_snapshot(spark, other).collect():
        fresh = r["line_id"] % 2 == 0 or (r["line_id"], r["partic_seq"]) in taken
        assert r["forecast_amount"] == (prices[tuple(r[k] for k in KEY)] if fresh else Decimal(-5))
    # The load mark stays, and a repeated refresh changes nothing.
    assert incremental.run_forecast_load(spark, sf0001, other, dt.datetime(2026, 2, 1)).window_start == dt.datetime(2025, 12, 31, 23, 55)
    again = incremental.refresh_changed_rules(spark, sf0001, other, dt.datetime(2026, 1, 2), START, END)
    assert rows(again) == rows(got) and before.count() > 0


def test_a_split_change_window_delivers_the_same_keys(spark, sf0001, tmp_path):
    def keys(name, *windows):
        return set().union(*(rows(incremental.refresh_changed_rules(
            spark, sf0001, str(tmp_path / name), dt.datetime(2026, 1, k + 1), *window), KEY) for k, window in enumerate(windows)))
    assert keys("whole", (START, END)) == keys("split", (START, MIDDLE), (MIDDLE + dt.timedelta(microseconds=1), END)) != set()


class SharesAt(Tables):
    """The tables with the shares that were in force at some time."""

    def __getattr__(self, name):
        if name == "rule_shares":
            found = valuation.shares_at(super().__getattr__("share_history"), self.moment)
            return found.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
        return super().__getattr__(name)


def test_share_drift_equals_two_forecasts(spark, sf001):
    times, found = (dt.datetime(2024, 1, 1), dt.datetime(2026, 1, 1)), {}
    for k, moment in enumerate(times):
        t = SharesAt(spark, sf001)
        t.moment = moment
        pcts, amounts = defaultdict(dict), defaultdict(dict)
        for r in fc.payout_forecast(t, RunSettings(as_of=moment)).collect():
            if r["rule_id"] is not None:
                key = r["rule_id"], r["beneficiary_id"]
                pcts[key][r["item_seq"]] = r["share_pct"] or 0
                amounts[key][r["line_id"], r["partic_seq"], r["payout_id"], r["item_seq"]] = r["forecast_amount"] or 0
        for key in pcts:
            found.setdefault(key, [Decimal(0)] * 4)[k::2] = Decimal(sum(pcts[key].values())), Decimal(sum(amounts[key].values()))
    want = {(*key, *v, v[3] - v[2]) for key, v in found.items() if v[0] != v[1]}
    assert set(rows(jobs.beneficiary_share_drift(spark, sf001, *times))) == want and want
    swapped = {(r[0], r[1], r[3], r[2], r[5], r[4], -r[6]) for r in rows(jobs.beneficiary_share_drift(spark, sf001, *times[::-1]))}
    assert swapped == want


def test_the_version_in_force(spark):
    day = [dt.datetime(2025, 1, k) for k in range(1, 8)]
    versions = [(1, 1, None, None, "a"), (2, 1, day[2], day[3], "b"), (3, 1, day[2], day[4], "c"), (4, 2, day[5], None, "d")]
    history = table(spark, "share_history", [dict(version_id=v, rule_id=1, item_seq=i, starts_at=s, ends_at=e, person_id=p)
                                             for v, i, s, e, p in versions])
    held = [[r["person_id"] for r in valuation.shares_at(history, at).orderBy("item_seq").collect()] for at in day]
    assert held == [["a"], ["a"], ["c"], ["c"], ["c"], ["d"], ["d"]]


def test_prices_under_both_criteria(spark):
    """Made-up lines: known, unknown and missing criteria, an unknown mode, and a share without a percentage."""
    criteria = table(spark, "payout_criteria", [
        dict(criterion_id=1, rule_id=1, calc_mode="V", fixed_value=d(10)), dict(criterion_id=2, rule_id=2, calc_mode="K", rate_procedure=d(50)),
        dict(criterion_id=3, rule_id=1, calc_mode="Z"), dict(criterion_id=4, rule_id=3, calc_mode="V", fixed_value=d(10)),
        dict(criterion_id=5, rule_id=4, calc_mode="U", fixed_value=d(3)), dict(criterion_id=6, rule_id=4, calc_mode=None)])
    shares = table(spark, "rule_shares", [
        dict(rule_id=1, item_seq=1, share_pct=d(60)), dict(rule_id=1, item_seq=2, share_pct=d(40)),
        dict(rule_id=2, item_seq=1, share_pct=d(100)), dict(rule_id=2, item_seq=2, share_pct=d(50), ends_at=T0 - dt.timedelta(1)),
        dict(rule_id=3, item_seq=1, share_pct=d(50)), dict(rule_id=3, item_seq=2)])
    pairs = [(1, 2), (1, 1), (None, 1), (2, None), (99, 1), (3, 1), (4, 5), (6, 2)]
    lines = spark.createDataFrame(
        [(k, 0, *pair, d(2), d(80), 7) for k, pair in enumerate(pairs)],
        "line_id long, partic_seq int, recorded_criterion_id long, criterion_id long, quantity decimal(15,2), "
        "proc_value decimal(15,2), proc_code long").withColumns({c: F.lit(0).cast("decimal(15,2)") for c in (
            "physician_value", "participant_value", "anaesthetist_value", "materials_value", "assistants_value",
            "operating_cost_value")})
    found = valuation.recorded_rule_impact(lines, valuation.criterion_terms(criteria, shares, T0)).orderBy("line_id").collect()
    assert [tuple(r)[0:1] + tuple(r)[4:] for r in found] == [
        (0, d("20.00"), d("40.00"), d("20.00")), (3, d("40.00"), None, None), (4, None, d("20.00"), None),
        (5, None, d("20.00"), None), (6, None, d("-6.00"), None), (7, d("0.00"), d("40.00"), d("40.00"))]


def test_recorded_prices_equal_the_recorded_payout_amounts(spark, sf001):
    sums = defaultdict(list)
    for r in jobs.payout_amounts(spark, sf001).collect():
        sums[r["line_id"]].append(r["amount"])
    found = jobs.recorded_rule_impact(spark, sf001).collect()
    assert len(found) == len({(r["line_id"], r["partic_seq"]) for r in found}) > 0
    for r in found:
        if r["partic_seq"] == 0:
            amounts = sums.get(r["line_id"], [None])
            assert r["recorded_amount"] == (None if None in amounts else sum(amounts))
