"""Rule matching against a comparison of every row with every criterion; all rows and criteria are made up."""

from __future__ import annotations

import datetime as dt
import random

from paysplit.operators import rules
from tests.builders import T0, table

ATTRIBUTES = ["proc_code", "proc_origin", *rules.MATCH_ATTRIBUTES]
VALUES = {"proc_code": [1, 2], "proc_origin": ["A", "B"], "internal_proc_id": [7, 8], "role": ["R", "S/1"], "insurer_id": [3, 4],
          "establishment_id": [1, 2], "executor_id": ["p", "q"], "encounter_type": [1, 2]}


def picked(row, criteria):
    """Criterion of most attributes, then of the lowest id, among all that apply."""
    found = [c for c in criteria
             if all(c[a] is None or c[a] == row[a] for a in ATTRIBUTES)
             and (c["valid_from"] is None or row["performed_at"] and c["valid_from"] <= row["performed_at"])
             and (c["valid_to"] is None or row["performed_at"] and c["valid_to"] >= row["performed_at"])]

    def order(c):
        code = c["proc_code"] is not None or c["proc_origin"] is not None
        return -code - sum(c[a] is not None for a in rules.MATCH_ATTRIBUTES), c["criterion_id"]
    return min(found, key=order)["criterion_id"] if found else None


def test_every_row_gets_the_criterion_of_a_full_comparison(spark):
    draw = random.Random(5)
    days = [None, *(T0 + dt.timedelta(k) for k in range(4))]

    def some(share):
        return {a: draw.choice(v) if draw.random() < share else None for a, v in VALUES.items()}
    criteria = [{**some(0.25), "criterion_id": k, "rule_id": k % 9, "valid_from": draw.choice(days), "valid_to": draw.choice(days)}
                for k in range(20, 300)]
    rows = [{**some(0.9), "line_id": k, "performed_at": draw.choice(days)} for k in range(400)]
    kinds = {f.name: f.dataType.simpleString() for f in table(spark, "payout_criteria", []).schema}
    schema = ", ".join(["line_id bigint", "performed_at timestamp_ntz", *(f"{a} {kinds[a]}" for a in ATTRIBUTES)])
    lines = spark.createDataFrame([tuple(r[c] for c in ("line_id", "performed_at", *ATTRIBUTES)) for r in rows], schema)
    known = table(spark, "payout_criteria", criteria)
    assert 0 < rules.contenders(known).count() < len(criteria)
    found = {r["line_id"]: r["criterion_id"] for r in rules.match_rules(lines, known).collect()}
    expected = {r["line_id"]: picked(r, criteria) for r in rows}
    assert found == expected and len(set(expected.values())) > 20
