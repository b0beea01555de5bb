"""Hand-worked payout amounts for every calculation mode."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from paysplit.operators.pricing import priced_amount
from paysplit.operators.rules import known_mode

BASE = dict(proc_value="1000", physician_value="400", participant_value="0", anaesthetist_value="100",
            materials_value="50", assistants_value="30", operating_cost_value="20", quantity="3",
            fixed_value="80", rate_physician="50", rate_anaesthetist="10", rate_materials="10",
            rate_assistants="10", rate_operating_cost="10", rate_procedure="0", share_pct="60",
            special_unit_value=None, calc_mode="P")
MONEY = ["proc_value", "physician_value", "participant_value", "anaesthetist_value", "materials_value",
         "assistants_value", "operating_cost_value", "quantity", "fixed_value", "special_unit_value"]
RATES = ["rate_physician", "rate_anaesthetist", "rate_materials", "rate_assistants", "rate_operating_cost",
         "rate_procedure", "share_pct"]


def price(spark, **changes):
    row = {**BASE, **changes}
    cols = list(row)
    df = spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    typed = df.select(
        *[F.col(c).cast("decimal(15,2)").alias(c) for c in MONEY],
        *[F.col(c).cast("decimal(5,2)").alias(c) for c in RATES],
        F.col("calc_mode"),
    )
    return typed.select(priced_amount().alias("amount")).first()["amount"]


@pytest.mark.parametrize("changes, expected", [
    ({"rate_procedure": "25"}, Decimal("150.00")),
    ({}, Decimal("132.00")),
    ({"participant_value": "200"}, Decimal("72.00")),
    ({"rate_physician": "12.7"}, Decimal("40.80")),
    ({"rate_materials": None}, None),
    ({"calc_mode": "V"}, Decimal("144.00")),
    ({"calc_mode": "V", "share_pct": None}, None),
    ({"calc_mode": "K"}, Decimal("0.00")),
    ({"calc_mode": "K", "rate_procedure": "25"}, Decimal("150.00")),
    ({"calc_mode": "U"}, Decimal("-240.00")),
    ({"calc_mode": "U", "share_pct": "40"}, Decimal("-240.00")),
    ({"calc_mode": "R", "special_unit_value": "70"}, Decimal("126.00")),
    ({"calc_mode": "R", "special_unit_value": "70", "share_pct": "40"}, Decimal("84.00")),
    ({"calc_mode": "R", "special_unit_value": "70.99"}, Decimal("126.00")),
    ({"calc_mode": None}, Decimal("0.00")),
    ({"calc_mode": None, "share_pct": None}, Decimal("0.00")),
])
def test_amount(spark, changes, expected):
    assert price(spark, **changes) == expected


@pytest.mark.parametrize("fixed, expected", [("0.25", Decimal("0.02")), ("0.35", Decimal("0.04"))])
def test_half_even_rounding(spark, fixed, expected):
    # a 10% share of 0.25 is 0.025 exactly: half-even gives the even cent
    assert price(spark, calc_mode="V", fixed_value=fixed, quantity="1", share_pct="10") == expected


def test_unknown_modes_are_rejected(spark):
    df = spark.createDataFrame([("P",), ("Z",), ("p",), (None,), ("R",)], "m string")
    kept = [r["m"] for r in df.filter(known_mode(F.col("m"))).collect()]
    assert sorted(kept, key=str) == sorted(["P", None, "R"], key=str)


@pytest.mark.parametrize("changes", [
    {"calc_mode": "V", "fixed_value": "0.01", "quantity": "0.75", "share_pct": "66.67"},
    {"calc_mode": "K", "proc_value": "1.00", "rate_procedure": "0.75", "share_pct": "66.67"},
    {"calc_mode": "P", "physician_value": "0", "anaesthetist_value": "1.00", "rate_anaesthetist": "0.75",
     "materials_value": "0", "assistants_value": "0", "operating_cost_value": "0", "share_pct": "66.67"},
])
def test_no_digit_is_lost_before_the_rounding(spark, changes):
    """Each amount is 0.00500025 and rounds up to a cent."""
    assert price(spark, **changes) == Decimal("0.01")


def test_random_amounts_equal_decimal_arithmetic(spark):
    chance = random.Random(4)

    def money():
        return Decimal(chance.randint(0, 999_999)) / 100

    for mode in "VKP":
        rows = [{**BASE, "calc_mode": mode, **{c: money() for c in MONEY if c != "special_unit_value"},
                 **{c: Decimal(chance.randint(0, 9_999)) / 100 for c in RATES}} for _ in range(200)]
        if mode == "P":
            rows = [{**r, "rate_procedure": Decimal(0), "rate_physician": r["rate_physician"] // 1} for r in rows]
        names = [*MONEY, *RATES]
        frame = spark.createDataFrame([(k, *(str(r[c]) if r[c] is not None else None for c in names))
                                       for k, r in enumerate(rows)], "k int, " + ", ".join(f"{c} string" for c in names))
        typed = frame.select("k", F.lit(mode).alias("calc_mode"), *[F.col(c).cast("decimal(15,2)").alias(c) for c in MONEY],
                             *[F.col(c).cast("decimal(5,2)").alias(c) for c in RATES])
        for k, amount in typed.select("k", priced_amount()).collect():
            r, share = rows[k], rows[k]["share_pct"] / 100
            doctor = r["participant_value"] if r["participant_value"] > 0 else r["physician_value"]
            exact = {
                "V": r["fixed_value"] * r["quantity"] * share,
                "K": r["proc_value"] * r["rate_procedure"] / 100 * share,
                "P": share / 100 * (doctor * r["rate_physician"] + sum(
                    r[f"{part}_value"] * r[f"rate_{part}"] for part in (
                        "anaesthetist", "materials", "assistants", "operating_cost"))),
            }[mode]
            assert amount == exact.quantize(Decimal("0.01"), ROUND_HALF_EVEN), (mode, r)
