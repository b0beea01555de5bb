"""Small source tables built row by row for hand-worked cases; unset columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paysplit.sources.catalogue import table_schema


def table(spark, name: str, rows: list[dict]):
    schema = table_schema(name)
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def d(value) -> Decimal:
    return Decimal(str(value))


T0 = dt.datetime(2025, 6, 1, 10, 0)
