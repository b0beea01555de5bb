"""Name masking, text cleaning, tax-id padding and fee-code digits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysplit.functions.text import clean_text, digits_number, mask_name, pad_tax_id


def one(spark, fn, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(fn(F.col("v")).alias("o")).first()["o"]


# the names below are made up for the test
@pytest.mark.parametrize("name, masked", [
    ("Ana", "A."),
    ("Maria da Silva", "M. S."),
    ("MARIA DA SILVA", "MARIA D. S."),
    ("Ana Paula de Souza Lima", "Ana P. S."),
    ("Rita das Neves", "Rita d. N."),
    ("de", ""),
    ("", ""),
    (None, None),
    ("  José  dos  Santos ", "J. S."),
    ("Élodie de Sá Ferreira Neto", "Élodie S. F."),
])
def test_mask_name(spark, name, masked):
    assert one(spark, mask_name, name) == masked


@pytest.mark.parametrize("text, cleaned", [
    ("Regra nº 5: Cirurgião-Geral", "Regra n 5 CirurgioGeral"),
    ("tab\there", "tabhere"),
    ("çã", None),
    ("ção", "o"),
    (None, None),
])
def test_clean_text(spark, text, cleaned):
    assert one(spark, clean_text, text) == cleaned


# made-up tax ids
@pytest.mark.parametrize("tax_id, padded", [
    ("123", "00000000123"), ("12345678901", "12345678901"), ("123.456.789-01", "123.456.789-01"), (None, None),
])
def test_pad_tax_id(spark, tax_id, padded):
    assert one(spark, pad_tax_id, tax_id) == padded


@pytest.mark.parametrize("raw, code", [("T72", 72), (" 12", 12), ("7 3", 73), ("", None), ("abc", None), (None, None)])
def test_fee_code_digits(spark, raw, code):
    assert one(spark, digits_number, raw) == code


def test_billed_payout_defaults_to_zero(spark):
    from decimal import Decimal

    from paysplit.operators.pricing import billed_payout

    df = spark.createDataFrame([(Decimal("12.50"),), (None,)], "v decimal(15,2)")
    assert [r["b"] for r in df.select(billed_payout(F.col("v")).alias("b")).collect()] == [
        Decimal("12.50"), Decimal("0.00")]


def test_unparsable_roster_payloads_are_quarantined(spark, tmp_path):
    import datetime as dt

    from paysplit.sources import roster
    from tests.builders import table

    # made-up roster deliveries: one array, one wrapped object, one cut short
    feed = table(spark, "roster_feed", [
        dict(delivery_id=1, institution_id="a", received_at=dt.datetime(2025, 1, 1),
             payload='[{"cpf": "01234567890"}, {"cpf": 1234567890}, {"nome": "x"}, {"cpf": ""}]'),
        dict(delivery_id=2, institution_id="a", received_at=dt.datetime(2025, 2, 1),
             payload='{"data": [{"cpf": "98765432100"}], "total": 1}'),
        dict(delivery_id=3, institution_id="b", received_at=dt.datetime(2025, 3, 1), payload='[{"nome": "T", "cpf":'),
    ])
    bad = str(tmp_path / "bad")
    rows = sorted(tuple(r) for r in roster.roster_scan(feed, quarantine=bad).collect())
    assert rows == [(1, "a", 0, "01234567890"), (1, "a", 1, "1234567890"), (1, "a", 2, None), (1, "a", 3, None),
                    (2, "a", 0, "98765432100")]
    assert [r["delivery_id"] for r in spark.read.parquet(bad).collect()] == [3]
