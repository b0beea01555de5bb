"""Landing formats: exact round trips, bounded files, run partitions replaced alone."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from paysplit.sources import landing, layers

SCHEMA = "id bigint, name string, amount decimal(15,2), at timestamp_ntz"
# made-up rows with pipes, quotes, line breaks, non-ASCII text, NULLs and an empty text
ROWS = [
    (1, "Ana | \"Bia\"\nsegunda linha", Decimal("1.05"), dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
    (2, "São João ção", None, None),
    (3, None, Decimal("-7.00"), dt.datetime(2026, 12, 31, 23, 59, 59)),
    (4, "ünïcødé; tab\there", Decimal("0.00"), dt.datetime(2024, 2, 29)),
    (5, "", Decimal("0.01"), None),
    (6, "\\N", Decimal("0.02"), None),
]


@pytest.mark.parametrize("fmt", landing.FORMATS)
def test_round_trip(spark, tmp_path, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / fmt)
    landing.write_table(df, path, fmt)
    back = landing.read_table(spark, path, fmt, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_is_pipe_separated_utf16_with_header(spark, tmp_path):
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    landing.write_table(df.coalesce(1), str(tmp_path / "c"), "csv")
    (part,) = glob.glob(str(tmp_path / "c" / "part-*"))
    text = open(part, "rb").read().decode("utf-16")
    assert text.splitlines()[0] == "id|name|amount|at"


def test_json_keeps_null_fields(spark, tmp_path):
    df = spark.createDataFrame(ROWS[1:2], SCHEMA)
    landing.write_table(df.coalesce(1), str(tmp_path / "j"), "json")
    (part,) = glob.glob(str(tmp_path / "j" / "part-*"))
    line = open(part, encoding="utf-8").read()
    assert '"amount":null' in line and "São João" in line


def test_runs_land_in_their_own_partitions_with_bounded_files(spark, tmp_path):
    root = str(tmp_path / "landed")
    df = spark.createDataFrame([(i, f"n{i}", Decimal(i), None) for i in range(50)], SCHEMA)
    first, second = dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 2, 8)
    landing.land_run(df.repartition(1), root, first, "r1", "csv", max_records=10)
    landing.land_run(df.limit(5), root, second, "r2", "csv")
    files = glob.glob(os.path.join(root, "load_date=2026-01-01", "run_id=r1", "part-*"))
    assert len(files) == 5
    landing.land_run(df.limit(3), root, first, "r1", "csv")
    back = landing.read_landed(spark, root, "csv", df.schema)
    counts = {r["run_id"]: r["count"] for r in back.groupBy("run_id").count().collect()}
    assert counts == {"r1": 3, "r2": 5}
    landing.land_run(df.limit(0), root, first, "r1", "csv")
    assert {r["run_id"] for r in landing.read_landed(spark, root, "csv", df.schema).collect()} == {"r2"}


def test_bronze_rejects_carry_every_reason(spark):
    good = {c: None for c in layers.RAW_COLUMNS}
    good.update(line_id="10", partic_seq="0", payout_id="123.0", share_pct="60.00", load_start="2026-01-01 00:00:00")
    # made-up raw rows that break the typing rules
    bad = dict(good, line_id="1x", partic_seq=None, share_pct="1000.00", calc_mode="X" * 11,
               load_start="yesterday")
    raw = spark.createDataFrame([tuple(r[c] for c in layers.RAW_COLUMNS) for r in (good, bad)], layers.RAW_SCHEMA)
    bronze, rejects = layers.bronze_split(raw)
    (row,) = bronze.collect()
    assert row["payout_id"] == 123 and row["share_pct"] == Decimal("60.00") and "executor_tax_id" not in bronze.columns
    (rej,) = rejects.collect()
    assert sorted(rej["reasons"]) == sorted([
        "line_id: not an integer", "share_pct: not a decimal(5,2)", "calc_mode: longer than 10",
        "load_start: not a timestamp", "line_id: required", "partic_seq: required"])


def test_bronze_load_reads_each_raw_row_once(spark, tmp_path):
    """Made-up raw rows: one without optional values, one with empty texts, one twice, one without a participant, one broken."""
    good, empty = dict.fromkeys(layers.RAW_COLUMNS), dict.fromkeys(layers.RAW_COLUMNS, "")
    good.update(line_id="1", partic_seq="0")
    empty.update(line_id="2", partic_seq="0")
    broken = dict(good, line_id="5x", share_pct="1000.00")
    rows = [tuple(r.values()) for r in (good, empty, dict(good, line_id="3"), dict(good, line_id="3"),
                                        dict(good, line_id="4", partic_seq=None), broken)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    raw = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), layers.RAW_SCHEMA)
    rejects = layers.bronze_load(raw, str(tmp_path / "bronze"), str(tmp_path / "rejects"))
    assert read.value == len(rows)
    bronze = spark.read.parquet(str(tmp_path / "bronze"))
    assert bronze.columns == list(layers.BRONZE_TYPES) and rejects.columns == [*layers.RAW_COLUMNS, "reasons"]
    assert sorted(r["line_id"] for r in bronze.collect()) == [1, 2, 3, 3]
    assert all(v is None for k, v in bronze.filter("line_id = 2").first().asDict().items() if k not in layers.REQUIRED)
    assert {r["line_id"]: r["reasons"] for r in rejects.collect()} == {
        "4": ["partic_seq: required"],
        "5x": ["line_id: not an integer", "share_pct: not a decimal(5,2)", "line_id: required"]}


def test_runs_with_different_columns_read_as_one_table(spark, tmp_path):
    """Made-up runs: an early one without amounts, one with its columns turned round, and an empty one with a further column."""
    root, df = str(tmp_path / "ragged"), spark.createDataFrame(ROWS, SCHEMA)
    runs = {"r1": df.drop("amount").filter("id < 3"), "r2": df.select(*reversed(df.columns)).filter("id >= 3"),
            "r3": df.withColumn("note", df.name).limit(0)}
    for k, (run_id, rows) in enumerate(runs.items()):
        landing.land_run(rows, root, dt.datetime(2026, 1, k + 1), run_id, "parquet")
    back = landing.read_ragged(spark, root)
    assert dict(back.dtypes)["amount"] == "decimal(15,2)" and dict(back.dtypes)["note"] == "string"
    want = [("r1" if row[0] < 3 else "r2", row[0], row[1], None if row[0] < 3 else row[2], row[3], None) for row in ROWS]
    assert sorted(map(tuple, back.select("run_id", "id", "name", "amount", "at", "note").collect())) == sorted(want)
