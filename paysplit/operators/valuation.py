"""What production rows are worth under a given criterion, whichever one applies to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysplit.functions.times import ts
from paysplit.operators.pricing import payout_amount
from paysplit.operators.rules import active_shares, known_mode, rule_catalogue, unit_value

TOTAL = "decimal(25,2)"
RATES = ["rate_procedure", "rate_physician", "rate_anaesthetist", "rate_materials", "rate_assistants",
         "rate_operating_cost", "fixed_value"]


def criterion_terms(criteria: DataFrame, shares: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per criterion: ``criterion_id`` and ``terms``, all that its price depends on.

    The terms hold the calculation mode, the rates, the special unit values and the rule's shares active at ``as_of``
    (one unknown share where there is none).  Criteria and shares are small tables of fixed size.
    """
    # Structs keep shares whose percentage is missing; a list of plain values would drop them.
    split = active_shares(shares, as_of).groupBy("rule_id").agg(F.collect_list(F.struct("share_pct")).alias("shares"))
    nothing = F.array(F.struct(F.lit(None).cast("decimal(5,2)").alias("share_pct")))
    return rule_catalogue(criteria).join(split, "rule_id", "left").select(
        "criterion_id", F.struct("calc_mode", *RATES, "special_values", F.coalesce("shares", nothing).alias("shares")).alias(
            "terms"))


def amount_under(terms: Column) -> Column:
    """What all shares of ``terms`` together pay for a production row.

    NULL without terms, for an unknown calculation mode, and where any share's amount is NULL.
    """
    c = F.col

    def of_share(share: Column) -> Column:
        return payout_amount(
            terms["calc_mode"], share["share_pct"], c("quantity"), c("proc_value"), c("physician_value"),
            c("participant_value"), c("anaesthetist_value"), c("materials_value"), c("assistants_value"),
            c("operating_cost_value"), *[terms[rate] for rate in RATES],
            unit_value(terms["special_values"], c("proc_code")))

    total = F.aggregate(F.transform(terms["shares"], of_share), F.lit(0).cast(TOTAL), lambda held, one: (held + one).cast(TOTAL))
    return F.when(terms.isNotNull() & known_mode(terms["calc_mode"]), total)


def recorded_rule_impact(matched: DataFrame, terms: DataFrame) -> DataFrame:
    """Procedures whose recorded criterion isn't the one that applies, priced under both.

    ``matched`` has one row per line and performer, with the recorded criterion and in ``criterion_id`` the applying one.
    The rows meet the small table of terms twice; they are read and shuffled once.
    """
    differs = F.col("recorded_criterion_id").isNotNull() & ~F.col("recorded_criterion_id").eqNullSafe(F.col("criterion_id"))

    def under(name: str) -> DataFrame:
        return terms.select(F.col("criterion_id").alias(f"_{name}_id"), F.col("terms").alias(f"_{name}"))

    rows = (
        matched.filter(differs)
        .join(under("recorded"), F.col("recorded_criterion_id") == F.col("_recorded_id"), "left")
        .join(under("applying"), F.col("criterion_id") == F.col("_applying_id"), "left")
    )
    rows = rows.withColumns({"recorded_amount": amount_under(F.col("_recorded")),
                             "applying_amount": amount_under(F.col("_applying"))})
    return rows.select("line_id", "partic_seq", "recorded_criterion_id", F.col("criterion_id").alias("applying_criterion_id"),
                       "recorded_amount", "applying_amount",
                       (F.col("applying_amount") - F.col("recorded_amount")).cast(TOTAL).alias("difference"))


def shares_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of every share that was in force at ``moment``, from all its versions.

    The latest start wins (a missing one is the earliest), then the highest version.  A share whose winning version had
    ended by then is gone; an older version doesn't come back.
    """
    started = history.filter(F.col("starts_at").isNull() | (F.col("starts_at") <= ts(moment)))
    latest = started.groupBy("rule_id", "item_seq").agg(F.max_by(
        F.struct("person_id", "beneficiary", "share_pct", "ends_at"),
        F.struct(F.col("starts_at").isNotNull(), "starts_at", "version_id")).alias("v"))
    return latest.select("rule_id", "item_seq", "v.*").filter(F.col("ends_at").isNull() | (F.col("ends_at") >= ts(moment)))


def changed_share_rules(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rules whose shares differ in any way between two moments."""
    cols = ["rule_id", "item_seq", "person_id", "beneficiary", "share_pct"]
    old, new = before.select(*cols), after.select(*cols)
    return old.exceptAll(new).unionByName(new.exceptAll(old)).select("rule_id").distinct()


def split_at_both(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Production rows split by their rule's shares before and after, in one pass.

    Each row comes once per moment (``later`` false or true) and share then in force, or once without a share.
    """
    shares = before.withColumn("_later", F.lit(False)).unionByName(after.withColumn("_later", F.lit(True))).select(
        "_later", F.col("rule_id").alias("_rule"), "item_seq", "share_pct", "beneficiary",
        F.col("person_id").alias("share_person_id"))
    twice = rows.withColumn("later", F.explode(F.array(F.lit(False), F.lit(True))))
    return twice.join(shares, (F.col("rule_id") == F.col("_rule")) & (F.col("later") == F.col("_later")), "left").drop(
        "_rule", "_later")


def share_drift(priced: DataFrame) -> DataFrame:
    """Percentages and amounts per rule and beneficiary at both moments, where the percentage changed.

    ``priced`` holds the rows of :func:`split_at_both` with beneficiary and amount, none repeated by an invoice.
    """
    items = priced.groupBy("rule_id", "beneficiary_id", "item_seq", "later").agg(
        F.max("share_pct").alias("pct"), F.sum("forecast_amount").alias("amount"))

    def total(column: str, later: bool, kind: str) -> Column:
        held = F.sum(F.when(F.col("later") == later, F.col(column)))
        return F.coalesce(held, F.lit(0)).cast(kind)

    found = items.groupBy("rule_id", "beneficiary_id").agg(
        total("pct", False, "decimal(15,2)").alias("pct_before"), total("pct", True, "decimal(15,2)").alias("pct_after"),
        total("amount", False, TOTAL).alias("amount_before"), total("amount", True, TOTAL).alias("amount_after"))
    return found.filter("pct_before <> pct_after").withColumn(
        "moved", (F.col("amount_after") - F.col("amount_before")).cast(TOTAL))
