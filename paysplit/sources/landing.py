"""Sinks: landed run outputs as pipe-separated UTF-16 CSV, JSON lines or Snappy Parquet.

Every write is one distributed write of the whole DataFrame.  Landed runs
are partitioned by ``load_date`` and ``run_id``, each in a folder of its own,
so rewriting a run replaces that run's folder only, even by nothing, and a
retried task or job never duplicates rows.  ``max_records`` bounds the
rows per file, which matters for CSV: multi-line UTF-16 files cannot be
split on read, so their size must be bounded when written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "encoding": "UTF-16",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

FORMATS = ("csv", "json", "parquet")

# NULL is written as an empty field and an empty text as a quoted empty field ("").  Reading with a
# null marker that no text holds (U+FFFF is not a character) keeps the two apart, so text round-trips exactly.
NULL_MARKER = "\uffffNULL\uffff"


def _writer(df: DataFrame, fmt: str, max_records: int | None):
    w = df.write
    if max_records:
        w = w.option("maxRecordsPerFile", int(max_records))
    if fmt == "csv":
        return w.format("csv").options(**CSV_OPTIONS)
    if fmt == "json":
        return w.format("json").option("ignoreNullFields", "false").option(
            "timestampNTZFormat", CSV_OPTIONS["timestampNTZFormat"])
    if fmt == "parquet":
        return w.format("parquet").option("compression", "snappy")
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", max_records: int | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` to a new ``path`` in one of the landing formats; an existing path is an error."""
    _writer(df, fmt, max_records).mode(mode).save(path)


def read_table(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_table`` back with their declared schema.

    CSV is read with ``multiLine`` so quoted values holding line breaks stay
    whole; every column is read as text first and then cast, so a value
    that does not parse surfaces as NULL instead of failing the read.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return spark.read.schema(schema).option(
            "timestampNTZFormat", CSV_OPTIONS["timestampNTZFormat"]).json(path)
    names = [f.name for f in schema.fields]
    text = StructType([StructField(n, StringType()) for n in names])
    raw = (spark.read.schema(text).options(**CSV_OPTIONS).option("multiLine", "true")
           .option("nullValue", NULL_MARKER).csv(path))
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def land_run(df: DataFrame, root: str, run_start: dt.datetime, run_id: str, fmt: str = "csv",
             max_records: int | None = None, split_by: tuple[str, ...] = ()) -> None:
    """Land ``df`` under ``root/load_date=<run date>/run_id=<run id>[/<split_by>=…]``, replacing only that run.

    ``split_by`` names columns of ``df`` that become further partition
    folders, so one pass over the rows can land several outputs.
    """
    writer = _writer(df, fmt, max_records)
    if split_by:
        writer = writer.partitionBy(*split_by)
    writer.mode("overwrite").save(f"{root}/load_date={run_start.date().isoformat()}/run_id={run_id}")


def read_landed(spark: SparkSession, root: str, fmt: str, schema: StructType, part: str = "") -> DataFrame:
    """Landed rows of every run with their ``load_date`` and ``run_id`` partition columns.

    ``part`` names one output of runs that were split, such as ``kind=forecast``.
    """
    full = StructType(list(schema.fields)).add("load_date", "date").add("run_id", "string")
    reader = spark.read.option("basePath", root)
    path = f"{root}/load_date=*/run_id=*/{part}" if part else root
    if fmt == "parquet":
        return reader.schema(full).parquet(path).select(full.names)
    if fmt == "json":
        return reader.schema(full).option("timestampNTZFormat", CSV_OPTIONS["timestampNTZFormat"]).json(path).select(
            full.names)
    names = [f.name for f in schema.fields]
    text = StructType([StructField(n, StringType()) for n in names]).add("load_date", "date").add(
        "run_id", "string")
    raw = (reader.schema(text).options(**CSV_OPTIONS).option("multiLine", "true")
           .option("nullValue", NULL_MARKER).csv(path))
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
                      "load_date", "run_id")


def read_ragged(spark: SparkSession, root: str) -> DataFrame:
    """All runs landed as Parquet under ``root``, as one table, though their columns differ.

    Columns are matched by name.  One that a run lacks is NULL in its rows and has the type of the runs that have it; a run
    without rows adds its columns too.  Each row has its run's ``load_date`` and ``run_id``.  A column that two runs landed
    with types that don't fit together is an error.
    """
    return spark.read.option("basePath", root).option("mergeSchema", "true").parquet(root)
