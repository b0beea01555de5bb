"""Physicians, rosters, beneficiaries and tax ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.functions.text import pad_tax_id
from paysplit.sources.roster import roster_entries


def physician_directory(people: DataFrame) -> DataFrame:
    """Distinct (person_id, full_name, tax_id) of people flagged as physicians."""
    return people.filter(F.col("is_physician") == "S").select("person_id", "full_name", "tax_id").distinct()


def roster_tax_ids(feed: DataFrame, delivery_id: int | None = None) -> DataFrame:
    """Distinct non-NULL tax ids of one delivery, or of every delivery when ``None``."""
    if delivery_id is not None:
        feed = feed.filter(F.col("delivery_id") == delivery_id)
    return roster_entries(feed).filter(F.col("tax_id").isNotNull()).select("tax_id").distinct()


def roster_physicians(people: DataFrame, feed: DataFrame, delivery_id: int | None = None) -> DataFrame:
    """Physicians whose tax id appears, as exact text, on the roster delivery."""
    ids = roster_tax_ids(feed, delivery_id)
    return physician_directory(people).join(ids, "tax_id", "left_semi").select("person_id", "full_name", "tax_id")


def executor_tax_id(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Each line's executor tax id exactly as stored (NULL when unknown)."""
    ids = people.select(F.col("person_id").alias("executor_id"), "tax_id")
    return lines.filter(F.col("executor_id").isNotNull()).select("line_id", "executor_id").join(
        ids, "executor_id", "left").select("line_id", "executor_id", "tax_id")


def resolve_beneficiary(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Add beneficiary_id, beneficiary_name and beneficiary_tax_id to share rows.

    The executor is paid when the share's beneficiary code is NULL or exactly
    E, or when there is no share; otherwise the share's person, falling back
    to the executor.  The name falls back to the executor's; the tax id is
    zero-padded to 11 characters and NULL when the person is unknown.
    """
    names = people.select("person_id", "full_name", "tax_id")
    executor = F.col("executor_id")
    pays_executor = F.col("item_seq").isNull() | F.col("beneficiary").isNull() | (F.col("beneficiary") == "E")
    beneficiary = F.when(pays_executor, executor).otherwise(F.coalesce(F.col("share_person_id"), executor))
    ben = names.select(F.col("person_id").alias("_ben"), F.col("full_name").alias("_ben_name"),
                       F.col("tax_id").alias("_ben_tax"))
    exe = names.select(F.col("person_id").alias("_exe"), F.col("full_name").alias("_exe_name"))
    return (
        rows.withColumn("beneficiary_id", beneficiary)
        .join(ben, F.col("beneficiary_id") == F.col("_ben"), "left")
        .join(exe, executor == F.col("_exe"), "left")
        .withColumn("beneficiary_name", F.coalesce("_ben_name", "_exe_name"))
        .withColumn("beneficiary_tax_id", pad_tax_id(F.col("_ben_tax")))
        .drop("_ben", "_ben_name", "_ben_tax", "_exe", "_exe_name")
    )


def tax_id_quality(people: DataFrame) -> DataFrame:
    """Classify each stored tax id as missing, valid, formatted, short or other.

    formatted: exactly 11 digits plus only dots, dashes or spaces; short: only
    digits, fewer than 11.  digits: the digits zero-padded to 11 for short and
    formatted ids, the id itself when valid, else NULL.
    """
    t = F.col("tax_id")
    only_digits = F.regexp_replace(t, "[^0-9]", "")
    kind = (
        F.when(t.isNull() | (F.trim(t) == ""), "missing")
        .when(t.rlike("^[0-9]{11}$"), "valid")
        .when(t.rlike("^[0-9]+$") & (F.length(t) < 11), "short")
        .when(t.rlike("^[0-9. -]+$") & (F.length(only_digits) == 11), "formatted")
        .otherwise("other")
    )
    digits = (
        F.when(kind.isin("short", "formatted"), F.lpad(only_digits, 11, "0"))
        .when(kind == "valid", t)
    )
    return people.select("person_id", kind.alias("kind"), digits.alias("digits"))
