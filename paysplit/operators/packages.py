"""Billing packages: which lines package criteria cover, and whether a line is payable.

A criterion covers a line when it names the line's internal procedure, or
its procedure code and origin, and its role and insurer are NULL or equal to
the line's.  Covering criteria are found with two broadcast hash lookups
(by internal id and by procedure code) rather than one join on an ``OR``,
which Spark could only run as a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _package_candidates(criteria: DataFrame, key: str) -> DataFrame:
    cand = F.struct("proc_code", "proc_origin", "internal_proc_id", "role", "insurer_id", "package_kind")
    return (
        criteria.filter(F.col("package_kind").isin("I", "P") & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.collect_list(cand).alias(f"_pk_{key}"))
        .withColumnRenamed(key, f"_pk_key_{key}")
    )


def with_package_markers(lines: DataFrame, criteria: DataFrame, role: str = "role",
                         insurer: str = "insurer_id") -> DataFrame:
    """Add ``marker_item`` and ``marker_package`` (1 or NULL) to each line.

    ``role`` and ``insurer`` name the line's own role and insurer columns; a
    line whose role or insurer is NULL is never covered.  Validity dates are
    ignored.
    """
    by_internal = _package_candidates(criteria, "internal_proc_id")
    by_code = _package_candidates(criteria, "proc_code")
    cols = lines.columns
    joined = (
        lines.join(by_internal, F.col("internal_proc_id") == F.col("_pk_key_internal_proc_id"), "left")
        .join(by_code, F.col("proc_code") == F.col("_pk_key_proc_code"), "left")
    )
    covers = (
        f"(c.internal_proc_id = internal_proc_id OR (c.proc_code = proc_code AND c.proc_origin = proc_origin))"
        f" AND (c.role IS NULL OR c.role = {role}) AND (c.insurer_id IS NULL OR c.insurer_id = {insurer})"
    )
    known = f"{role} IS NOT NULL AND {insurer} IS NOT NULL"

    def marker(kind: str) -> Column:
        hit = " OR ".join(f"coalesce(exists(_pk_{key}, c -> coalesce({covers} AND c.package_kind = '{kind}', false)),"
                          " false)" for key in ("internal_proc_id", "proc_code"))
        return F.expr(f"CASE WHEN {known} AND ({hit}) THEN 1 END")

    return joined.select(*cols, marker("I").alias("marker_item"), marker("P").alias("marker_package"))


def package_flag(package_id: Column, line_id: Column, marker_item: Column, marker_package: Column,
                 zero_is_none: bool = False) -> Column:
    """N (payable) or S for a line under its package and markers.

    Payable when there is no package, when it is a package item (package id
    differs from the line) covered by an item criterion, or the package
    header (ids equal) covered by a package criterion.  Package id 0 counts
    as a package unless ``zero_is_none``.
    """
    none = package_id.isNull() | (package_id == 0) if zero_is_none else package_id.isNull()
    return (
        F.when(none, "N")
        .when((package_id != line_id) & (marker_item == 1), "N")
        .when((package_id == line_id) & (marker_package == 1), "N")
        .otherwise("S")
    )


def package_flags(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """``(line_id, package_id, flag)`` for every procedure line."""
    marked = with_package_markers(
        lines.select("line_id", "package_id", "internal_proc_id", "proc_code", "proc_origin", "role", "insurer_id"),
        criteria,
    )
    return marked.select(
        "line_id", "package_id",
        package_flag(F.col("package_id"), F.col("line_id"), F.col("marker_item"), F.col("marker_package")).alias(
            "flag"),
    )
