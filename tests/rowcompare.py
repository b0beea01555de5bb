"""Compare a Spark result with the rows of a DuckDB statement, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "procedure_lines", "payouts", "payout_batches", "accounts", "encounters", "people", "payout_criteria",
    "rule_shares", "return_denials", "audit_findings", "reference_codes", "roster_feed",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("d", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, folder: str, sql: str, limit: int = 5):
    """Spark DataFrame ``df`` and ``sql`` over ``folder`` hold the same rows (column order from df).

    When the statement fails because a code table maps one code to two
    different values, the job must fail as well instead of adding rows.
    """
    try:
        cols, expected = duckdb_rows(folder, sql)
    except duckdb.InvalidInputException as err:
        if "More than one row returned by a subquery" not in str(err):
            raise
        try:
            df.collect()
        except Exception as spark_err:
            assert "conflicting values" in str(spark_err), spark_err
            return
        raise AssertionError("the statement finds an ambiguous code but the job returned rows") from err
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = normalized(df.collect())
    want = normalized(expected)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
