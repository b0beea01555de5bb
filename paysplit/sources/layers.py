"""Landing layers: the all-text raw table and the typed bronze table.

Raw rows are the raw extract rendered as text in a fixed column order, with
the run's stamps, landed as pipe-separated UTF-16 CSV.  Bronze types every
raw column; a row whose required ids are missing or unparsable, or any of
whose non-empty values breaks its type, precision or length, goes to the
rejects with all its reasons instead.  Each raw row lands in exactly one
of the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paysplit.functions.times import ts
from paysplit.sources import landing

# Raw extract columns in landing order, then the run stamps.
RAW_EXTRACT_COLUMNS = [
    "line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq", "rule_id", "criterion_id", "calc_mode",
    "executor_id", "executor_tax_id", "beneficiary_id", "patient_name_masked", "package_flag",
    "special_unit_value", "share_pct",
]
STAMP_COLUMNS = ["file_name", "institution_id", "load_start", "ingested_at"]
RAW_COLUMNS = RAW_EXTRACT_COLUMNS + STAMP_COLUMNS
RAW_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])

# Bronze type of each raw column: (kind, parameter).  Kinds: id (bigint, or
# int for "int"), money decimal(15,2), rate decimal(5,2), time, text of a
# maximum length.  The tax id is raw only.
BRONZE_TYPES = {
    "line_id": ("id", "bigint"), "partic_seq": ("id", "int"), "payout_id": ("id", "bigint"),
    "invoice_seq": ("id", "bigint"), "item_seq": ("id", "bigint"), "rule_id": ("id", "bigint"),
    "criterion_id": ("id", "bigint"), "calc_mode": ("text", 10), "executor_id": ("text", 100),
    "beneficiary_id": ("text", 100), "patient_name_masked": ("text", 100), "package_flag": ("text", 10),
    "special_unit_value": ("money", None), "share_pct": ("rate", None), "file_name": ("text", 255),
    "institution_id": ("text", 100), "load_start": ("time", None), "ingested_at": ("time", None),
}
REQUIRED = ("line_id", "partic_seq")
RAW_ONLY = ("executor_tax_id",)

_DECIMAL_PROBE = "decimal(38,10)"


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text; NULL stays NULL.  Times keep their microseconds."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() in ("timestamp_ntz", "timestamp"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def raw_rows(extract: DataFrame, landing_path: str, institution: str, load_start: dt.datetime,
             ingested_at: dt.datetime) -> DataFrame:
    """Raw extract rows as text, in landing order, stamped with the run's file, institution and times."""
    stamped = extract.select(*RAW_EXTRACT_COLUMNS).withColumns({
        "file_name": F.lit(landing_path),
        "institution_id": F.lit(institution),
        "load_start": ts(load_start),
        "ingested_at": ts(ingested_at),
    })
    return as_text(stamped).select(*RAW_COLUMNS)


def land_raw(extract: DataFrame, root: str, run_start: dt.datetime, run_id: str, institution: str,
             max_records: int | None = None) -> None:
    """One CSV write of a run's raw rows under ``root/load_date=/run_id=``."""
    path = f"{root}/load_date={run_start.date().isoformat()}/run_id={run_id}"
    landing.land_run(raw_rows(extract, path, institution, run_start, run_start), root, run_start, run_id,
                     "csv", max_records)


def raw_load(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw CSV files back as the all-text raw table, plus the file each row came from.

    Read with ``multiLine`` so quoted values holding pipes, quotes or line
    breaks stay whole; empty fields read as NULL; partition folders add
    nothing.
    """
    rows = (
        spark.read.schema(RAW_SCHEMA).options(**landing.CSV_OPTIONS).option("multiLine", "true")
        .option("recursiveFileLookup", "true").csv(path)
    )
    return rows.select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("source_file"))


def _typed(name: str) -> tuple[Column, Column]:
    """(typed value, reason or NULL) for one raw column.  The reason looks at the value in the column ``_t_<name>``."""
    kind, param = BRONZE_TYPES[name]
    text = F.col(name)
    present = text.isNotNull() & (text != "")
    bad = present & F.col(f"_t_{name}").isNull()
    if kind == "id":
        probe = text.try_cast(_DECIMAL_PROBE)
        whole = probe.isNotNull() & (probe == F.floor(probe))
        value = F.when(whole, probe.try_cast(param))
        reason = f"{name}: not an integer"
    elif kind in ("money", "rate"):
        target = "decimal(15,2)" if kind == "money" else "decimal(5,2)"
        probe = text.try_cast(_DECIMAL_PROBE)
        value = F.when(probe.isNotNull() & (probe == F.round(probe, 2)), probe.try_cast(target))
        reason = f"{name}: not a {target}"
    elif kind == "time":
        value = text.try_cast("timestamp_ntz")
        reason = f"{name}: not a timestamp"
    else:
        value = F.when(present, text)
        bad = present & (F.length(text) > param)
        reason = f"{name}: longer than {param}"
    return value, F.when(bad, F.lit(reason))


def checked_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with the typed value of each column ``c`` in ``_t_c``, and the ``reasons`` against the row."""
    typed = {name: _typed(name) for name in BRONZE_TYPES}
    reasons = [reason for _, reason in typed.values()]
    reasons += [F.when(F.col(f"_t_{name}").isNull(), F.lit(f"{name}: required")) for name in REQUIRED]
    values = raw.withColumns({f"_t_{name}": value for name, (value, _) in typed.items()})
    return values.withColumn("reasons", F.array_compact(F.array(*reasons)))


def bronze_split(raw: DataFrame, checked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(bronze, rejects) from raw rows.

    bronze: typed columns in landing order, without the tax id.
    rejects: the raw row, its source file when present, and ``reasons``.
    ``checked`` are the ``checked_rows`` of ``raw``, for callers that keep them.
    """
    checked = checked_rows(raw) if checked is None else checked
    ok = F.size("reasons") == 0
    bronze = checked.filter(ok).select(*[F.col(f"_t_{k}").alias(k) for k in BRONZE_TYPES])
    rejects = checked.filter(~ok).select(*raw.columns, "reasons")
    return bronze, rejects


def bronze_load(raw: DataFrame, bronze_path: str, rejects_path: str) -> DataFrame:
    """Write the typed bronze table and the rejects (one write each, to new folders); return the rejects.

    The checked rows stay on the executors' disks between the writes, so the raw rows are read and typed once.
    """
    checked = checked_rows(raw).persist(StorageLevel.DISK_ONLY)
    try:
        bronze, rejects = bronze_split(raw, checked)
        bronze.write.parquet(bronze_path)
        rejects.write.parquet(rejects_path)
    finally:
        checked.unpersist()
    return raw.sparkSession.read.parquet(rejects_path)
