"""Payout rules: the criterion catalogue, shares, rule matching and special values.

Criteria and shares are small tables of fixed size.  Criteria that can never
win are left out; the others are grouped into short candidate lists, keyed by
the attributes that they name.  Each production row looks up its lists by
joins and picks its most specific valid candidate with array expressions
evaluated in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysplit.functions.text import clean_text
from paysplit.functions.times import ts

# Calculation modes priced by the forecast; anything else (besides NULL) is rejected.
CALC_MODES = ["P", "V", "K", "U", "R"]

# Criterion attributes that restrict which rows a criterion applies to
# (besides the procedure code and origin, which count as one attribute).
MATCH_ATTRIBUTES = ["internal_proc_id", "role", "insurer_id", "establishment_id", "executor_id", "encounter_type"]

CATALOGUE_COLUMNS = [
    "criterion_id", "rule_id", "calc_mode", "rate_procedure", "rate_physician", "rate_anaesthetist",
    "rate_materials", "rate_assistants", "rate_operating_cost", "fixed_value", "limit_value", "fee_flag",
    "package_percent_flag", "calc_flag", "quantity_limit_flag", "report_release_flag", "rule_description",
    "observation",
]


def rule_catalogue(criteria: DataFrame) -> DataFrame:
    """Priced criteria with defaults filled and descriptions cleaned.

    Physician and procedure rates and the limit default to 0, the fee,
    package-percent, quantity-limit and report flags to N, the calc flag to S.
    """
    zero_rate = F.lit(0).cast("decimal(5,2)")
    return criteria.select(
        "criterion_id", "rule_id", "calc_mode",
        F.coalesce("rate_procedure", zero_rate).alias("rate_procedure"),
        F.coalesce("rate_physician", zero_rate).alias("rate_physician"),
        "rate_anaesthetist", "rate_materials", "rate_assistants", "rate_operating_cost", "fixed_value",
        F.coalesce("limit_value", F.lit(0).cast("decimal(15,2)")).alias("limit_value"),
        F.coalesce("fee_flag", F.lit("N")).alias("fee_flag"),
        F.coalesce("package_percent_flag", F.lit("N")).alias("package_percent_flag"),
        F.coalesce("calc_flag", F.lit("S")).alias("calc_flag"),
        F.coalesce("quantity_limit_flag", F.lit("N")).alias("quantity_limit_flag"),
        F.coalesce("report_release_flag", F.lit("N")).alias("report_release_flag"),
        clean_text(F.col("rule_description")).alias("rule_description"),
        clean_text(F.col("observation")).alias("observation"),
        "minimum_value", "valid_from", "valid_to", "special_values",
    )


def share_catalogue(shares: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Shares labelled TERCEIRO/EXECUTOR and ATIVO/INATIVO at ``as_of``."""
    return shares.select(
        "*",
        F.when(F.col("beneficiary") == "T", "TERCEIRO").otherwise("EXECUTOR").alias("party"),
        F.when(F.col("ends_at") < ts(as_of), "INATIVO").otherwise("ATIVO").alias("status"),
    )


def active_shares(shares: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Shares still in force at ``as_of`` (open-ended ones included), each (rule, item) once.

    Repeated share rows are copies of one share; keeping one stops them from
    multiplying the rows they are joined to.
    """
    return share_catalogue(shares, as_of).filter(F.col("status") == "ATIVO").dropDuplicates(["rule_id", "item_seq"])


# Sets of attributes that criteria are indexed by: the first of these of which a
# criterion names all.  A row then looks up one short candidate list per set with
# a hash join instead of scanning every criterion.  Most criteria name a procedure
# code, popular codes in many criteria, so these are told apart by insurer or role.
# Criteria naming none of the sets are wildcards and are checked against every row.
INDEX_SETS = [("proc_code", "insurer_id"), ("proc_code", "role"), ("proc_code",), ("internal_proc_id",), ("insurer_id",),
              ("role",), ("executor_id",), ("establishment_id",), ("encounter_type",)]


def _candidate() -> Column:
    """A criterion's sort key, match attributes and validity."""
    named = ["proc_code IS NOT NULL OR proc_origin IS NOT NULL", *(f"{a} IS NOT NULL" for a in MATCH_ATTRIBUTES)]
    specificity = " + ".join(f"int({test})" for test in named)
    attributes = ", ".join(["criterion_id", "rule_id", "proc_code", "proc_origin", *MATCH_ATTRIBUTES, "valid_from", "valid_to"])
    return F.expr(f"struct(-({specificity}) AS neg_specificity, {attributes})")


def _index_key(attributes: tuple[str, ...]) -> str:
    """SQL for the values of an index set as one text, NULL if any is missing."""
    return "concat(" + ", ".join(f"'/', cast({a} AS string)" for a in attributes) + ")"


def contenders(criteria: DataFrame) -> DataFrame:
    """The criteria that can win a row.

    A criterion can't if one with a lower id names the same attributes with the same values and is valid whenever it is.
    """
    same = " AND ".join(f"c.{a} <=> o.{a}" for a in ["proc_code", "proc_origin", *MATCH_ATTRIBUTES])
    covered = F.expr(f"{same} AND o.criterion_id < c.criterion_id AND (o.valid_from IS NULL OR o.valid_from <= c.valid_from) "
                     "AND (o.valid_to IS NULL OR o.valid_to >= c.valid_to)")
    return criteria.alias("c").join(criteria.alias("o"), covered, "left_anti")


def criterion_candidates(criteria: DataFrame) -> tuple[dict[tuple[str, ...], DataFrame], DataFrame]:
    """Criteria grouped for lookup: one keyed candidate table per index set, plus the wildcards.

    Each candidate carries its match attributes, validity and a sort key of
    (fewest wildcards first, lowest criterion id).  One aggregation groups
    every criterion by (index set, its values as text); each keyed
    table is a filter of that one result, so the criteria are shuffled once.
    Criteria are a small dimension of fixed size.
    """
    keys = [f"CASE WHEN {_index_key(s)} IS NOT NULL THEN struct({n} AS index, {_index_key(s)} AS key) END"
            for n, s in enumerate(INDEX_SETS)]
    c = contenders(criteria).select(F.expr(f"coalesce({', '.join(keys)})").alias("_at"), _candidate().alias("cand"))
    grouped = c.filter(F.col("_at").isNotNull()).groupBy("_at.index", "_at.key").agg(F.collect_list("cand").alias("_cands"))
    keyed = {
        s: grouped.filter(F.col("index") == n).select(F.col("key").alias(f"_key_{n}"), F.col("_cands").alias(f"_cands_{n}"))
        for n, s in enumerate(INDEX_SETS)
    }
    wild = c.filter(F.col("_at").isNull()).agg(F.collect_list("cand").alias("_cands_wild"))
    return keyed, wild


def match_rules(rows: DataFrame, criteria: DataFrame) -> DataFrame:
    """Add ``rule_id`` and ``criterion_id`` of the criterion each row matches.

    ``rows`` needs proc_code, proc_origin, the six match attributes and
    performed_at.  A criterion matches when each of its non-NULL attributes
    equals the row's (a NULL on the row never equals) and performed_at lies
    in its validity, NULL bounds open.  The winner has the most non-NULL
    attributes, then the lowest criterion id.  No match gives NULLs.

    Each keyed candidate table is joined on the row's own attributes; as long
    as it is small enough for Spark to broadcast it, rows aren't shuffled.
    The wildcard list is one literal, and the best candidate is picked per
    row in the JVM.
    """
    keyed, wild = criterion_candidates(criteria)
    cols = rows.columns
    joined = rows
    for n, (attributes, table) in enumerate(keyed.items()):
        joined = joined.join(table, F.expr(f"{_index_key(attributes)} = _key_{n}"), "left")
    joined = joined.withColumn("_cands_wild", wild.scalar())
    # One SQL expression: the JVM parses it in a single call, however many candidate lists there are.
    tests = [f"(c.{a} IS NULL OR c.{a} = {a})" for a in ["proc_code", "proc_origin", *MATCH_ATTRIBUTES]]
    tests += ["(c.valid_from IS NULL OR c.valid_from <= performed_at)",
              "(c.valid_to IS NULL OR c.valid_to >= performed_at)"]
    applies = "coalesce(" + " AND ".join(tests) + ", false)"

    def best(candidates: str) -> str:
        return (f"array_min(transform(filter({candidates}, c -> {applies}), "
                "c -> struct(c.neg_specificity, c.criterion_id, c.rule_id)))")

    winner = F.expr("least(" + ", ".join(best(f"_cands_{n}") for n in [*range(len(INDEX_SETS)), "wild"]) + ")")
    return joined.select(*cols, winner["rule_id"].alias("rule_id"), winner["criterion_id"].alias("criterion_id"))


def unit_value(values: Column, proc_code: Column) -> Column:
    """The unit value a criterion's per-procedure list gives ``proc_code``: the largest if listed twice, else NULL."""
    return F.array_max(F.transform(F.filter(values, lambda v: v["proc_code"] == proc_code), lambda v: v["unit_value"]))


def special_unit_value(rows: DataFrame, criteria: DataFrame) -> DataFrame:
    """Add ``special_unit_value``: the matched criterion's unit value for the row's procedure.

    Looked up in the criterion's list of per-procedure values; a procedure
    listed twice takes the largest value; none gives NULL.
    """
    values = criteria.select(
        F.col("criterion_id").alias("_sv_criterion"), F.col("special_values").alias("_sv"))
    return (
        rows.join(values, F.col("criterion_id") == F.col("_sv_criterion"), "left")
        .withColumn("special_unit_value", unit_value(F.col("_sv"), F.col("proc_code")))
        .drop("_sv_criterion", "_sv")
    )


def attach_pricing(rows: DataFrame, catalogue: DataFrame, columns: list[str]) -> DataFrame:
    """Attach the criterion's pricing ``columns`` and its ``special_unit_value`` in one broadcast join."""
    rows = attach_criterion(rows, catalogue, [*columns, "special_values"])
    return rows.withColumn("special_unit_value", unit_value(F.col("special_values"), F.col("proc_code"))).drop(
        "special_values")


def attach_criterion(rows: DataFrame, catalogue: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join catalogue ``columns`` of each row's criterion (broadcast)."""
    cat = catalogue.select(F.col("criterion_id").alias("_cat_criterion"), *columns)
    return rows.join(cat, F.col("criterion_id") == F.col("_cat_criterion"), "left").drop("_cat_criterion")


def expand_shares(rows: DataFrame, shares: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per active share of each row's rule; no share gives one row of NULLs.

    Adds item_seq, share_pct, beneficiary and share_person_id.
    """
    active = active_shares(shares, as_of).select(
        F.col("rule_id").alias("_share_rule"), "item_seq", "share_pct", "beneficiary",
        F.col("person_id").alias("share_person_id"))
    return rows.join(active, F.col("rule_id") == F.col("_share_rule"), "left").drop("_share_rule")


def is_special(mode: Column) -> Column:
    """True when the calculation mode is exactly R; NULL and other modes are ordinary."""
    return mode.eqNullSafe("R")


def known_mode(mode: Column) -> Column:
    """NULL or one of the priced modes; others are rejected."""
    return mode.isNull() | mode.isin(*CALC_MODES)
