"""Source validation: every source read with its declared schema, and its promises checked.

Rules, each counted per table:

* ``null_key``: the first column is NULL;
* ``duplicate_key``: the first column's value occurs on more than one row
  (only for tables whose first column is a key);
* ``repeated_row``: the row equals an earlier row in every column;
* ``orphan``: a line, account, encounter or batch id that its own table lacks.

Each check is one aggregation or anti-join over the whole table, so the
work scales with the data; the ``orphan`` check is a ``left_anti`` join on
the key, which Spark broadcasts only when the referenced table is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.sources.catalogue import TABLES, Tables, table_schema

# Tables whose first column is not a key.
UNKEYED = ("rule_shares", "return_denials", "audit_findings", "reference_codes")

# Which id columns refer to which table's first column.
REFERENCES = {
    "line_id": "procedure_lines",
    "account_id": "accounts",
    "encounter_id": "encounters",
    "batch_id": "payout_batches",
}

RULES = ("null_key", "duplicate_key", "repeated_row", "orphan")


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def check_schema(t: Tables, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the stored schema equals the declared one (names and types)."""
    declared = [(f.name, f.dataType.simpleString()) for f in table_schema(name).fields]
    stored = [(f.name, f.dataType.simpleString()) for f in t.file_schema(name).fields]
    if declared != stored:
        raise SchemaMismatch(f"{name}: stored {stored} differs from declared {declared}")


def _references(name: str, columns: list[str]) -> dict[str, str]:
    key = columns[0]
    return {c: target for c, target in REFERENCES.items() if c in columns and not (target == name and c == key)}


def orphans(t: Tables, name: str) -> DataFrame:
    """Rows of ``name`` with some non-NULL reference id missing from its table."""
    df = getattr(t, name)
    refs = _references(name, df.columns)
    flagged = df
    for col, target in refs.items():
        keys = getattr(t, target).select(F.col(table_schema(target).fields[0].name).alias(f"_ok_{col}")).distinct()
        flagged = flagged.join(keys, F.col(col) == F.col(f"_ok_{col}"), "left")
    if not refs:
        return df.limit(0)
    missing = reduce(lambda a, b: a | b,
                     [F.col(c).isNotNull() & F.col(f"_ok_{c}").isNull() for c in refs])
    return flagged.filter(missing).select(*df.columns)


def repeat_candidates(df: DataFrame) -> DataFrame:
    """Rows whose 64-bit hash of every column occurs more than once.

    Only (hash, count) pairs are shuffled to find them, so whole rows are
    shuffled for the exact comparison only when they may be repeats.
    """
    h = F.xxhash64(*df.columns)
    shared = df.select(h.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return df.withColumn("_h", h).join(shared.select("_h"), "_h", "left_semi").drop("_h")


def duplicate_keys(df: DataFrame) -> DataFrame:
    """Rows whose first column's value occurs more than once."""
    key = df.columns[0]
    shared = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1")
    return df.join(shared.select(key), key, "left_semi")


def repeated_rows(df: DataFrame) -> DataFrame:
    """Every row that equals an earlier one in all columns: a row found n times is returned n - 1 times."""
    found = repeat_candidates(df).groupBy(*df.columns).agg(F.count("*").alias("_n")).filter("_n > 1")
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_n")))).select(*df.columns)


def breaking_rows(t: Tables, name: str) -> dict[str, DataFrame]:
    """The rows of a table that break each rule which applies to it."""
    df = getattr(t, name)
    found = {"null_key": df.filter(F.col(df.columns[0]).isNull()), "repeated_row": repeated_rows(df),
             "orphan": orphans(t, name)}
    if name not in UNKEYED:
        found["duplicate_key"] = duplicate_keys(df)
    return found


def table_checks(t: Tables, name: str) -> DataFrame:
    """``(table_name, rule, bad_rows, total_rows)`` for one table."""
    df = getattr(t, name)
    # One pass gives the total and the NULL keys.
    totals = df.agg(F.count("*").alias("total_rows"), F.count_if(F.col(df.columns[0]).isNull()).alias("bad_rows"))
    counts = [totals.select(F.lit("null_key").alias("rule"), "bad_rows")]
    counts += [rows.agg(F.count("*").alias("bad_rows")).select(F.lit(rule).alias("rule"), "bad_rows")
               for rule, rows in breaking_rows(t, name).items() if rule != "null_key"]
    return reduce(DataFrame.unionByName, counts).select(
        F.lit(name).alias("table_name"), "rule", "bad_rows", totals.select("total_rows").scalar().alias("total_rows"))


def source_validation(spark: SparkSession, base: str, tables=TABLES, quarantine: str | None = None) -> DataFrame:
    """Check every source table; raise on a schema mismatch; optionally write breaking rows to ``quarantine``.

    ``quarantine`` must be a new folder; nothing existing is replaced.  It
    receives the rows that break each rule under ``<quarantine>/<table>/<rule>``.
    """
    t = Tables(spark, base)
    for name in tables:
        check_schema(t, name)
    if quarantine:
        for name in tables:
            for rule, rows in breaking_rows(t, name).items():
                rows.write.parquet(f"{quarantine}/{name}/{rule}")
    return reduce(DataFrame.unionByName, [table_checks(t, name) for name in tables])
