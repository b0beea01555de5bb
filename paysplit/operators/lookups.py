"""Attribute lookups: code labels, names, account, batch and encounter attributes.

Code tables are deduplicated and checked for conflicting labels before they are
joined; a conflict raises instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysplit.functions.text import digits_number


def code_table(codes: DataFrame, domain: str, value: str = "label", alias: str | None = None) -> DataFrame:
    """``(code, <alias>)`` for one domain of the code table.

    Exact repeats count once; a code carrying two different values raises.
    """
    alias = alias or f"{domain}_{value}"
    one = (
        codes.filter(F.col("domain") == domain)
        .select("code", F.col(value).alias("v"))
        .distinct()
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("v"))
        .select(
            "code",
            F.when(F.col("n") > 1, F.raise_error(F.concat(
                F.lit(f"code table {domain}: conflicting values for code "), F.col("code"))))
            .otherwise(F.col("v")).alias(alias),
        )
    )
    return one


def attach_label(df: DataFrame, codes: DataFrame, domain: str, key, alias: str,
                 value: str = "label") -> DataFrame:
    """Left-join the label of ``domain`` whose code equals ``key`` rendered as text."""
    table = code_table(codes, domain, value, alias).withColumnRenamed("code", f"_{alias}_code")
    return df.join(table, key.cast("string") == F.col(f"_{alias}_code"), "left").drop(f"_{alias}_code")


def dimension_lookups(lines: DataFrame, accounts: DataFrame, codes: DataFrame) -> DataFrame:
    """Sector, insurer and establishment names and days to due date per line.

    Insurer and establishment are the account's.
    """
    acc = accounts.select("account_id", F.col("insurer_id").alias("acc_insurer"),
                          F.col("establishment_id").alias("acc_establishment"))
    df = lines.select("line_id", "account_id", "sector_id").join(acc, "account_id", "left")
    df = attach_label(df, codes, "sector", F.col("sector_id"), "sector_name")
    df = attach_label(df, codes, "insurer", F.col("acc_insurer"), "insurer_name")
    df = attach_label(df, codes, "establishment", F.col("acc_establishment"), "establishment_name")
    due_key = F.concat(F.col("acc_insurer").cast("string"), F.lit(":"), F.col("acc_establishment").cast("string"))
    df = attach_label(df, codes, "insurer_due_days", due_key, "due_days", value="number")
    return df.select("line_id", "sector_name", "insurer_name", "establishment_name", "due_days")


def code_labels(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Role, procedure type, specialty and exclusion reason labels per line."""
    df = lines.select("line_id", "role", "proc_type_id", "specialty_id", "exclusion_reason_id")
    df = attach_label(df, codes, "role", F.col("role"), "role_label")
    df = attach_label(df, codes, "procedure_type", F.col("proc_type_id"), "procedure_type_label")
    df = attach_label(df, codes, "specialty", F.col("specialty_id"), "specialty_label")
    df = attach_label(df, codes, "exclusion_reason", F.col("exclusion_reason_id"), "exclusion_label")
    return df.select("line_id", "role_label", "procedure_type_label", "specialty_label", "exclusion_label")


def fee_codes(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """The numeric fee code of each line and its label."""
    df = lines.select("line_id", digits_number(F.col("fee_code_raw")).alias("fee_code"))
    df = attach_label(df, codes, "fee_code", F.col("fee_code"), "fee_label")
    return df.select("line_id", "fee_code", "fee_label")


def party_names(lines: DataFrame, people: DataFrame, encounters: DataFrame) -> DataFrame:
    """Names of each line's executor, reporting physician and patient."""
    names = people.select("person_id", "full_name")
    ex = names.select(F.col("person_id").alias("_ex"), F.col("full_name").alias("executor_name"))
    rp = names.select(F.col("person_id").alias("_rp"), F.col("full_name").alias("report_physician_name"))
    enc = encounters.select("encounter_id", "patient_name")
    return (
        lines.select("line_id", "encounter_id", "executor_id", "report_physician_id")
        .join(ex, F.col("executor_id") == F.col("_ex"), "left")
        .join(rp, F.col("report_physician_id") == F.col("_rp"), "left")
        .join(enc, "encounter_id", "left")
        .select("line_id", "executor_name", "report_physician_name", "patient_name")
    )


def current_stage(accounts: DataFrame) -> DataFrame:
    """Highest open stage of each account with its class and start.

    Stages live in an array on the account, so this needs no shuffle.  If
    the highest open stage has no class, all three outputs are NULL.
    """
    open_stages = F.filter("stages", lambda s: s["ended_at"].isNull())
    top = F.array_max(F.transform(open_stages, lambda s: F.struct(
        s["stage_seq"].alias("seq"), s["class_id"].alias("class_id"),
        s["class_label"].alias("label"), s["started_at"].alias("started"))))
    has_class = top["class_id"].isNotNull()
    return accounts.select(
        "account_id",
        F.when(has_class, top["class_id"]).alias("stage_class_id"),
        F.when(has_class, top["label"]).alias("stage_label"),
        F.when(has_class, top["started"]).alias("stage_started_at"),
    )


def settlement_date(batches: DataFrame) -> DataFrame:
    """Latest settlement time of each payout batch; NULL when there is none."""
    return batches.select("batch_id", F.array_max("settlements").alias("settled_at"))


def denial_check_setting(encounters: DataFrame, codes: DataFrame) -> DataFrame:
    """Whether denial status is checked for each encounter's establishment (S default)."""
    setting = codes.filter(F.col("domain") == "denial_check").groupBy("code").agg(F.max("label").alias("flag"))
    return (
        encounters.select("encounter_id", "establishment_id")
        .join(setting, F.col("establishment_id").cast("string") == F.col("code"), "left")
        .select("encounter_id", F.coalesce(F.col("flag"), F.lit("S")).alias("check_flag"))
    )


def encounter_attributes(lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Accommodation, return-visit flag and check-up stage (NULL as 0) per line."""
    enc = encounters.select("encounter_id", "accommodation", "return_visit")
    return lines.select("line_id", "encounter_id", "checkup_stage").join(enc, "encounter_id", "left").select(
        "line_id", "accommodation", "return_visit",
        F.coalesce(F.col("checkup_stage"), F.lit(0).cast("bigint")).alias("checkup_stage"),
    )


def billing_attributes(lines: DataFrame, accounts: DataFrame, payouts: DataFrame, batches: DataFrame,
                       audits: DataFrame) -> DataFrame:
    """Account value, protocol status, first invoice number and audited flag per line.

    The invoice is the lowest-numbered one of the batch of the line's highest
    released principal payout.
    """
    account_value = lines.groupBy("account_id").agg(F.sum("proc_value").cast("decimal(15,2)").alias("account_value"))
    acc = accounts.select("account_id", "protocol_status").join(account_value, "account_id", "left")
    first_invoice = batches.select(
        "batch_id",
        F.array_min(F.transform("invoices", lambda i: F.struct(i["invoice_seq"], i["invoice_no"])))[
            "invoice_no"].alias("invoice_no"),
    )
    top_payout = (
        payouts.filter(F.col("released_at").isNotNull() & F.col("partic_seq").isNull())
        .groupBy("line_id")
        .agg(F.max_by("batch_id", "payout_id").alias("batch_id"))
        .join(first_invoice, "batch_id", "left")
        .select("line_id", "invoice_no")
    )
    audited = audits.select("line_id").distinct().withColumn("_audited", F.lit("S"))
    return (
        lines.select("line_id", "account_id")
        .join(acc, "account_id", "left")
        .join(top_payout, "line_id", "left")
        .join(audited, "line_id", "left")
        .select("line_id", "account_value", "protocol_status", "invoice_no",
                F.coalesce(F.col("_audited"), F.lit("N")).alias("audited"))
    )


def price_edition(accounts: DataFrame, encounters: DataFrame, editions: DataFrame) -> DataFrame:
    """Price-list edition in force at admission for each account; 0 when none.

    ``editions`` has (establishment_id, insurer_id, category_id, valid_from,
    edition).  An account takes the edition of its establishment, insurer
    and category with the latest ``valid_from`` on or before its encounter's
    admission (ties: the highest edition).  This is an as-of join without a
    range join and without a window over the accounts: editions are
    summarised per key and calendar month (the last edition of the month,
    the one in force before it, and the month's own editions), each
    (key, month) that accounts fall in is resolved against that summary, and
    accounts join it on (key, month), an equi-join that adaptive execution
    splits if one key is hot.
    """
    keys = ["establishment_id", "insurer_id", "category_id"]
    acc = accounts.select("account_id", "encounter_id", *keys).join(
        encounters.select("encounter_id", "admitted_at"), "encounter_id", "left")
    at = F.col("admitted_at")

    def month(c):
        return F.trunc(F.to_date(c), "month")

    ed = editions.select(*keys, F.struct("valid_from", "edition").alias("e"), month(F.col("valid_from")).alias("_m"))
    per_month = ed.groupBy(*keys, "_m").agg(F.max("e").alias("_last"), F.collect_list("e").alias("_eds"))
    before = Window.partitionBy(*keys).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    per_month = per_month.withColumn("_before", F.max("_last").over(before))
    cells = acc.select(*keys, month(at).alias("_am")).filter(F.col("_am").isNotNull()).distinct()
    resolved = (
        cells.join(per_month, keys).filter(F.col("_m") <= F.col("_am"))
        .groupBy(*keys, "_am")
        .agg(F.max_by(F.struct("_m", "_last", "_before", "_eds"), "_m").alias("r"))
    )
    best = F.when(F.col("r._m") == F.col("_am"), F.greatest(
        F.col("r._before"), F.array_max(F.filter("r._eds", lambda e: e["valid_from"] <= at)))).otherwise(
        F.col("r._last"))
    return acc.withColumn("_am", month(at)).join(resolved, [*keys, "_am"], "left").select(
        "account_id", F.coalesce(best["edition"], F.lit(0).cast("bigint")).alias("edition"))
