"""Denial risk: made-up insurers of which one denies far more, unseen values and missing attributes."""

from __future__ import annotations

import datetime as dt
import math

from paysplit.operators.denial_risk import denial_risk
from paysplit.plans import jobs
from tests.builders import d, table

CUTOFF = dt.datetime(2025, 6, 1)
PAST, NEW = dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1)


def made_up(spark, denied):
    """Lines of three insurers, before and after the cutoff; ``denied`` says which ids were returned, and when."""
    lines = [dict(line_id=k, account_id=k % 7, encounter_id=k % 7, insurer_id=k % 3, proc_code=k % 20, quantity=d(1),
                  proc_value=d(10 + k % 50), performed_at=PAST if k < 1500 else NEW) for k in range(2000)]
    lines += [dict(line_id=5000, performed_at=NEW), dict(line_id=5001, insurer_id=77, proc_code=999, performed_at=CUTOFF)]
    returns = [dict(return_id=k, return_status="F", returned_at=at, return_item_id=k, line_id=k, proc_code=1, reason_code="1",
                    billed_value=d(9), denied_value=d(9)) for k, at in denied.items()]
    accounts = [dict(account_id=k, establishment_id=1, category_id="a") for k in range(7)]
    return [table(spark, *x) for x in (("procedure_lines", lines), ("accounts", accounts), ("encounters", []),
                                       ("return_denials", returns), ("reference_codes", []))]


def test_an_insurer_that_denies_more_has_a_higher_risk(spark):
    denied = {k: PAST + dt.timedelta(30) for k in range(1500) if k % 3 == 1 and k % 5}
    late = {k: NEW + dt.timedelta(30) for k in range(1500, 1600)} | {0: NEW}
    found = {r["line_id"]: r for r in denial_risk(*made_up(spark, denied | late), CUTOFF).collect()}
    assert set(found) == {*range(1500, 2000), 5000, 5001}
    assert {k for k, r in found.items() if r["denied"] == "S"} == set(range(1500, 1600))
    chances = [[r["probability"] for k, r in found.items() if k < 2000 and k % 3 == insurer] for insurer in range(3)]
    assert min(chances[1]) > max(chances[0] + chances[2])
    assert all(0 < r["probability"] < 1 for r in found.values())
    # What happens after the cutoff changes no probability.
    again = {r["line_id"]: r["probability"] for r in denial_risk(*made_up(spark, denied), CUTOFF).collect()}
    assert all(math.isclose(again[k], r["probability"], rel_tol=1e-6) for k, r in found.items())


def test_nothing_denied_before_the_cutoff(spark):
    found = denial_risk(*made_up(spark, {}), CUTOFF).collect()
    assert len(found) == 502 and all(0 < r["probability"] < 0.001 for r in found)


def test_risk_is_no_worse_than_the_average(spark, sf001):
    found = jobs.denial_risk(spark, sf001).collect()
    share = sum(r["probability"] for r in found) / len(found)
    loss = [sum(-math.log(p if r["denied"] == "S" else 1 - p) for r, p in zip(found, chances, strict=True))
            for chances in ([r["probability"] for r in found], [share] * len(found))]
    assert loss[0] < 1.02 * loss[1]
