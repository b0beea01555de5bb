"""Hand-worked relational cases: packages, payouts, denials, change windows and origin chains.

All ids, people and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysplit.operators import denials, packages, payouts
from paysplit.operators.production import changed_rows, eligible_rows, production_rows
from paysplit.session import stored
from paysplit.settings import RunSettings
from tests.builders import T0, d, table


@pytest.mark.parametrize("package_id, item, package, flag, variant", [
    (None, None, None, "N", "N"),
    (5, 1, None, "N", "N"),
    (5, None, 1, "S", "S"),
    (7, None, 1, "N", "N"),
    (7, 1, None, "S", "S"),
    (0, None, None, "S", "N"),
])
def test_package_flag(spark, package_id, item, package, flag, variant):
    df = spark.createDataFrame([(package_id, 7, item, package)], "p bigint, l bigint, i int, k int")
    cols = [F.col("p"), F.col("l"), F.col("i"), F.col("k")]
    out = df.select(packages.package_flag(*cols).alias("a"), packages.package_flag(*cols, zero_is_none=True).alias(
        "b")).first()
    assert (out["a"], out["b"]) == (flag, variant)


def test_package_markers_need_role_and_insurer(spark):
    lines = table(spark, "procedure_lines", [
        dict(line_id=1, proc_code=10, proc_origin="A", role="R", insurer_id=3),
        dict(line_id=2, proc_code=10, proc_origin="A", role=None, insurer_id=3),
        dict(line_id=3, proc_code=10, proc_origin="B", internal_proc_id=99, role="R", insurer_id=3),
        dict(line_id=4, proc_code=10, proc_origin="A", role="X", insurer_id=3),
    ])
    criteria = table(spark, "payout_criteria", [
        dict(criterion_id=1, rule_id=1, proc_code=10, proc_origin="A", role=None, insurer_id=3, package_kind="I"),
        dict(criterion_id=2, rule_id=1, internal_proc_id=99, role="R", package_kind="P"),
    ])
    got = {r["line_id"]: (r["marker_item"], r["marker_package"])
           for r in packages.with_package_markers(lines.select("line_id", "internal_proc_id", "proc_code",
                                                               "proc_origin", "role", "insurer_id"),
                                                  criteria).collect()}
    assert got == {1: (1, None), 2: (None, None), 3: (None, 1), 4: (1, None)}


def _production(spark, pays):
    lines = table(spark, "procedure_lines", [dict(
        line_id=1, encounter_id=1, account_id=1, proc_code=10, proc_origin="A", executor_id="p1",
        specialty_id=5, sector_id=1, fee_code_raw="1", quantity=d(1), performed_at=T0, updated_at=T0,
        participants=[])])
    accounts = table(spark, "accounts", [dict(account_id=1, encounter_id=1, establishment_id=1, insurer_id=1,
                                              updated_at=T0, stages=[])])
    encounters = table(spark, "encounters", [dict(encounter_id=1, establishment_id=1, encounter_type="A",
                                                  admitted_at=T0)])
    batches = table(spark, "payout_batches", [dict(batch_id=9, updated_at=T0, invoices=[], settlements=[],
                                                   items=[])])
    return production_rows(lines, table(spark, "payouts", pays), batches, accounts, encounters)


def test_unreleased_payout_leaves_null_payout_columns(spark):
    rows = _production(spark, [dict(payout_id=1, line_id=1, batch_id=9, released_at=None, performed_at=T0,
                                    updated_at=T0, released_value=d(5))])
    out = eligible_rows(rows, RunSettings()).collect()
    assert len(out) == 1 and out[0]["payout_id"] is None and out[0]["is_reversed"] == "N"


def test_released_reversal_payout_drops_the_row(spark):
    rows = _production(spark, [dict(payout_id=1, line_id=1, batch_id=9, released_at=T0, status="E",
                                    performed_at=T0, updated_at=T0, released_value=d(5))])
    assert eligible_rows(rows, RunSettings()).count() == 0


def test_principal_payouts_never_show_reversals(spark):
    pays = table(spark, "payouts", [
        dict(payout_id=1, line_id=1, batch_id=9, partic_seq=None, physician_id="p1", released_at=T0,
             performed_at=T0, updated_at=T0, released_value=d(10)),
        dict(payout_id=2, line_id=1, batch_id=9, partic_seq=None, physician_id="p1", released_at=T0, status="E",
             performed_at=T0, updated_at=T0, released_value=d(10)),
        dict(payout_id=3, line_id=1, batch_id=9, partic_seq=2, physician_id=None, released_at=T0,
             performed_at=T0, updated_at=T0, released_value=d(4)),
        dict(payout_id=4, line_id=1, batch_id=9, partic_seq=2, physician_id=None, released_at=T0, status="E",
             performed_at=T0, updated_at=T0, released_value=d(3)),
        dict(payout_id=5, line_id=1, batch_id=9, partic_seq=2, physician_id=None, released_at=T0, status="E",
             performed_at=T0, updated_at=T0, released_value=d(4)),
    ])
    got = {r["payout_id"]: (r["reversal_value"], r["is_reversed"]) for r in payouts_reversals(pays)}
    assert got[1] == (None, "N") and got[2] == (None, "N")
    assert got[3] == (Decimal("4.00"), "S")


def payouts_reversals(pays):
    from paysplit.operators.production import payout_reversals
    return payout_reversals(pays).collect()


def test_change_window_truncates_to_the_minute(spark):
    mark = dt.datetime(2025, 6, 1, 10, 5, 30)
    start = mark - dt.timedelta(minutes=5)
    rows = []
    for line_id, updated in ((1, dt.datetime(2025, 6, 1, 10, 0, 45)), (2, dt.datetime(2025, 6, 1, 10, 1, 0))):
        rows.append(dict(line_id=line_id, encounter_id=1, account_id=1, proc_code=10, proc_origin="A",
                         executor_id="p1", specialty_id=5, sector_id=1, fee_code_raw="1", quantity=d(1),
                         performed_at=dt.datetime(2025, 5, 1), updated_at=updated, participants=[]))
    lines = table(spark, "procedure_lines", rows)
    accounts = table(spark, "accounts", [dict(account_id=1, encounter_id=1, establishment_id=1, insurer_id=1,
                                              updated_at=dt.datetime(2020, 1, 1), stages=[])])
    encounters = table(spark, "encounters", [dict(encounter_id=1, establishment_id=1, encounter_type="A",
                                                  admitted_at=T0)])
    empty_pay = table(spark, "payouts", [])
    batches = table(spark, "payout_batches", [])
    prod = production_rows(lines, empty_pay, batches, accounts, encounters)
    got = [r["line_id"] for r in changed_rows(prod, RunSettings().with_window(start, mark)).collect()]
    assert got == [2]


def test_latest_return_keeps_ties_and_never_falls_back(spark):
    r = dict(return_status="F", proc_code=10, reason_code="0001", billed_value=d(10), denied_value=d(5))
    rows = [
        dict(r, return_id=1, return_item_id=1, line_id=1, returned_at=dt.datetime(2025, 1, 1)),
        dict(r, return_id=2, return_item_id=2, line_id=1, returned_at=dt.datetime(2025, 2, 1)),
        dict(r, return_id=2, return_item_id=3, line_id=1, returned_at=dt.datetime(2025, 2, 1)),
        dict(r, return_id=3, return_item_id=4, line_id=2, returned_at=dt.datetime(2025, 1, 1)),
        dict(r, return_id=4, return_item_id=5, line_id=2, returned_at=dt.datetime(2025, 3, 1)),
        dict(r, return_id=5, return_item_id=6, line_id=3, returned_at=dt.datetime(2025, 1, 1)),
        dict(r, return_id=6, return_item_id=7, line_id=3, returned_at=dt.datetime(2025, 4, 1), reverses_return_id=5),
    ]
    returns = table(spark, "return_denials", rows)
    got = sorted((x["line_id"], x["return_item_id"]) for x in denials.latest_return(
        returns, dt.datetime(2024, 1, 1), dt.datetime(2025, 2, 15)).collect())
    # line 1: both lines of the latest return; line 2: latest is outside the window, nothing replaces it;
    # line 3: the only return was reversed and the reversing one is not a standing return
    assert got == [(1, 2), (1, 3)]


@pytest.mark.parametrize("billed, adjusted, denied, label", [
    (100, 0, Decimal("100.00"), "Glosa Total"),
    (-100, 0, Decimal("0.00"), "Glosa Total"),
    (100, 70, Decimal("30.00"), "Glosa Parcial"),
    (100, 100, Decimal("0.00"), "Inconsistente"),
    (100, 120, None, "Ajuste de Conta"),
    (100, None, None, None),
])
def test_audit_denial_labels(spark, billed, adjusted, denied, label):
    audits = table(spark, "audit_findings", [dict(
        audit_id=1, audit_kind="E", audited_at=T0, line_id=1, reason_id=7, item_kind="V",
        billed_value=d(billed), adjusted_value=None if adjusted is None else d(adjusted))])
    codes = table(spark, "reference_codes", [dict(domain="audit_reason", code="7", label="motivo")])
    out = denials.audit_denials(audits, codes).collect()
    assert [(x["denied_value"], x["adjustment_kind"]) for x in out] == [(denied, label)]


def test_later_internal_audit_hides_external_one(spark):
    audits = table(spark, "audit_findings", [
        dict(audit_id=1, audit_kind="E", audited_at=T0, line_id=1, reason_id=7, item_kind="V",
             billed_value=d(100), adjusted_value=d(0)),
        dict(audit_id=2, audit_kind="I", audited_at=T0, line_id=1, reason_id=7, item_kind="V",
             billed_value=d(100), adjusted_value=d(0)),
    ])
    codes = table(spark, "reference_codes", [dict(domain="audit_reason", code="7", label="motivo")])
    assert denials.audit_denials(audits, codes).count() == 0


def test_origin_roots_follow_chains_and_stop_at_cycles(spark):
    def pay(pid, origin):
        return dict(payout_id=pid, line_id=1, origin_payout_id=origin, performed_at=T0, updated_at=T0)

    rows = [pay(1, None), pay(2, 1), pay(3, 2), pay(4, 3), pay(5, 99), pay(6, 7), pay(7, 6), pay(8, 6)]
    rows += [pay(100 + i, 100 + i - 1 if i else None) for i in range(40)]
    pays = table(spark, "payouts", rows)
    got = {r["payout_id"]: (r["root_id"], r["depth"]) for r in payouts.origin_roots(
        pays, lambda df: df.checkpoint(eager=True)).collect()}
    assert got[1] == (1, 0) and got[2] == (1, 1) and got[4] == (1, 3)
    assert got[5] == (5, 0)
    assert got[6] == (None, None) and got[7] == (None, None) and got[8] == (None, None)
    assert got[139] == (100, 39)


def test_repeated_share_rows_do_not_double_rows(spark):
    from paysplit.operators.rules import expand_shares

    share = dict(rule_id=1, item_seq=1, share_pct=d(60), beneficiary="E", updated_at=T0)
    shares = table(spark, "rule_shares", [share, share, dict(share, item_seq=2, share_pct=d(40))])
    rows = spark.createDataFrame([(1, 1)], "line_id bigint, rule_id bigint")
    out = sorted((r["item_seq"], r["share_pct"]) for r in expand_shares(rows, shares, dt.datetime(2026, 1, 1)).collect())
    assert out == [(1, Decimal("60.00")), (2, Decimal("40.00"))]


def test_principal_reversals_when_matched_null_safely(spark):
    from paysplit.operators.production import released_payouts

    pays = table(spark, "payouts", [
        dict(payout_id=1, line_id=1, batch_id=9, partic_seq=None, physician_id="p1", released_at=T0,
             performed_at=T0, updated_at=T0, released_value=d(10)),
        dict(payout_id=2, line_id=1, batch_id=9, partic_seq=None, physician_id="p1", released_at=T0, status="E",
             performed_at=T0, updated_at=T0, released_value=d(10)),
    ])
    got = {r["payout_id"]: r["is_reversed"] for r in released_payouts(pays, principal_reversals=True).collect()}
    assert got == {1: "S", 2: "S"}


def test_a_cycle_among_long_chains_ends(spark):
    """Two chains of 3,000 payouts and a ring of 700 with a tail: the ring is told from what still moves."""
    rows = [(k, k - 1 if k % 3000 else None) for k in range(6000)]
    rows += [(10_000 + k, 10_000 + (k + 1) % 700) for k in range(700)] + [(20_000, 10_000)]
    pays = spark.createDataFrame(rows, "payout_id bigint, origin_payout_id bigint")
    found = {r[0]: (r[1], r[2]) for r in payouts.origin_roots(pays, lambda df: stored(df, "chains")).collect()}
    assert found == {k: ((k // 3000) * 3000, k % 3000) if k < 10_000 else (None, None) for k, _ in rows}


def test_text_after_a_roster_makes_it_bad(spark):
    """Made-up payloads; only whole JSON values count."""
    from paysplit.sources import roster

    payloads = ['[{"cpf":"1"}]', ' {"data": [{"cpf": 2}], "total": 1} ', '[{"cpf":"1"}] xyz', '{"data":[{"cpf":"1"}]} {}',
                '{"data":[{"cpf":"1"}]}, {"data":[]}', '[{"cpf":"1"', "", None]
    feed = table(spark, "roster_feed", [dict(delivery_id=k, institution_id="i", payload=p) for k, p in enumerate(payloads)])
    assert sorted((r["delivery_id"], r["tax_id"]) for r in roster.roster_scan(feed).collect()) == [(0, "1"), (1, "2")]
    assert {r["delivery_id"] for r in roster.bad_deliveries(feed).collect()} == {2, 3, 4, 5, 6, 7}


def test_minutes_do_not_depend_on_the_time_zone(spark):
    """In New York the clock skips from 02:00 to 03:00 on this day."""
    from paysplit.functions.times import minute_or_default

    frame = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 15, 400),), (None,)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [r[0] for r in frame.select(minute_or_default(F.col("t"), dt.datetime(1989, 1, 1))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(1989, 1, 1)]


def test_oldest_ledger_names_all_origins(spark):
    """Worked by hand: the latest history step counts even when an older one is in range."""
    since, later = dt.datetime(2025, 1, 1), dt.datetime(2025, 5, 1)
    step = dict(reason_code="0001", original_value=d(200), denied_value=d(50), reported_value=d(0), history_at=later)
    history = table(spark, "audit_history", [
        dict(step, history_id=1, line_id=1, denied_value=d(10)), dict(step, history_id=2, line_id=1),
        dict(step, history_id=3, line_id=2), dict(step, history_id=4, line_id=2, history_at=dt.datetime(2024, 1, 1)),
        dict(step, history_id=5, line_id=3, reported_value=d(60)), dict(step, history_id=6, line_id=4, denied_value=d(200)),
        dict(step, history_id=7, line_id=5, denied_value=d(0)), dict(step, history_id=8, line_id=6, original_value=d(0))])
    assert {r["line_id"]: r["history_id"] for r in denials.latest_audit_history(history, since).collect()} == {
        1: 2, 3: 5, 4: 6, 5: 7, 6: 8}
    lines = table(spark, "procedure_lines", [dict(line_id=k, account_id=10 * k) for k in range(1, 9)])
    audits = table(spark, "audit_findings", [dict(audit_id=1, audit_kind="I", audited_at=later, line_id=7, reason_id=7)] * 2)
    pays = table(spark, "payouts", [dict(payout_id=1, line_id=8, batch_id=3, performed_at=later)])
    batches = spark.createDataFrame([(3, [(1, 20, None)])], "batch_id bigint, items array<struct<item_seq: bigint, "
                                    "type_id: bigint, amount: decimal(15,2)>>")
    codes = table(spark, "reference_codes", [dict(domain=k, code=c, label=k) for k, c in (
        ("denial_reason", "0001"), ("audit_reason", "7"), ("batch_item_type", "20"))])
    found = denials.denial_percentages(history, lines, audits, pays, batches, codes, since).collect()
    assert sorted((r["origin_id"], r["line_id"], r["account_id"], r["reason"], r["denial_pct"]) for r in found) == [
        (1, 1, 10, "denial_reason", d("25.00")), (1, 3, 30, "denial_reason", d("30.00")),
        (1, 4, 40, "denial_reason", d("1.00")), (1, 5, 50, "denial_reason", d("0.00")),
        (1, 6, 60, "denial_reason", None), (2, 7, None, "audit_reason", None), (3, 8, None, "batch_item_type", None)]
