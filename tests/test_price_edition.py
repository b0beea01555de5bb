"""The as-of price-edition lookup against a brute-force answer."""

from __future__ import annotations

import datetime as dt
import random

from paysplit.operators.lookups import price_edition
from tests.builders import table

KEYS = [(1, 10, "A"), (1, 10, "B"), (2, 20, "A")]


def brute(accounts, encounters, editions):
    admitted = {e["encounter_id"]: e["admitted_at"] for e in encounters}
    out = {}
    for a in accounts:
        key = (a["establishment_id"], a["insurer_id"], a["category_id"])
        t = admitted.get(a["encounter_id"])
        found = [(e["valid_from"], e["edition"]) for e in editions
                 if (e["establishment_id"], e["insurer_id"], e["category_id"]) == key and t is not None
                 and e["valid_from"] <= t]
        out[a["account_id"]] = max(found)[1] if found else 0
    return out


def test_as_of_lookup_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    editions = []
    for k, key in enumerate(KEYS):
        for i in range(6):
            when = base + dt.timedelta(days=rng.randrange(0, 200), minutes=rng.randrange(0, 1440))
            editions.append(dict(zip(("establishment_id", "insurer_id", "category_id"), key), valid_from=when,
                                 edition=k * 100 + i))
    editions.append(dict(editions[0], edition=999))  # a tie on valid_from: the higher edition wins
    accounts, encounters = [], []
    for i in range(300):
        key = KEYS[i % len(KEYS)] if i % 50 else (9, 9, "Z")
        admitted = None if i % 37 == 0 else base + dt.timedelta(days=rng.randrange(-20, 240),
                                                                minutes=rng.randrange(0, 1440))
        if i == 5:
            admitted = editions[1]["valid_from"]  # admitted exactly when an edition starts
        encounters.append(dict(encounter_id=i, establishment_id=1, encounter_type="A", admitted_at=admitted))
        accounts.append(dict(account_id=i, encounter_id=i, establishment_id=key[0], insurer_id=key[1],
                             category_id=key[2], original_user="u", period_start=base, reference_month=base,
                             updated_at=base, stages=[]))
    schema = "establishment_id bigint, insurer_id bigint, category_id string, valid_from timestamp_ntz, edition bigint"
    eds = spark.createDataFrame([tuple(e[c] for c in ("establishment_id", "insurer_id", "category_id", "valid_from",
                                                      "edition")) for e in editions], schema)
    got = {r["account_id"]: r["edition"] for r in price_edition(
        table(spark, "accounts", accounts), table(spark, "encounters", encounters), eds).collect()}
    assert got == brute(accounts, encounters, editions)
