"""Denied charges: insurer returns, external audits and payout batch items.

"Latest per line" selections keep ties, so they are written as a per-line
maximum joined back to the rows (an aggregate plus an equi-join), which
shuffles only the small per-line maxima rather than sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysplit.functions.text import clip
from paysplit.functions.times import ts, within
from paysplit.operators.lookups import code_table
from paysplit.settings import NON_DENIAL_ITEM_TYPES, RETURNS_SINCE, RunSettings

LEDGER_COLUMNS = [
    "origin_id", "origin", "line_id", "account_id", "partic_seq", "is_denial", "billed_value", "denied_value",
    "adjustment_kind", "ref_time", "audit_kind", "audit_kind_label", "item_kind", "reason",
]

OLD_LEDGER_COLUMNS = [
    "origin_id", "origin", "line_id", "account_id", "partic_seq", "reason", "is_denial", "denied_value",
    "billed_value", "ref_time", "audit_kind", "audit_kind_label",
]


def standing_returns(returns: DataFrame) -> DataFrame:
    """Final returns that reverse no other return and that no return reverses."""
    reversed_ids = returns.filter(F.col("reverses_return_id").isNotNull()).select(
        F.col("reverses_return_id").alias("return_id")).distinct()
    return (
        returns.filter((F.col("return_status") == "F") & F.col("reverses_return_id").isNull())
        .join(reversed_ids, "return_id", "left_anti")
        .groupBy("return_id")
        .agg(F.max("returned_at").alias("returned_at"))
    )


def latest_return(returns: DataFrame, start=None, end=None, all_returns: DataFrame | None = None) -> DataFrame:
    """Denial lines of each line's latest standing return since 2024, then windowed.

    Candidates are lines of standing returns with a procedure code and a
    positive denied amount.  Ties and exact repeats all stay.  The window is
    applied after the latest return is chosen, so an out-of-window latest
    return is never replaced by an earlier one.  Whether a return stands is
    judged over ``all_returns`` when given (``returns`` may then hold only
    the lines of interest, as long as it holds every row of those lines).
    """
    standing = standing_returns(returns if all_returns is None else all_returns).select("return_id")
    cand = (
        returns.join(standing, "return_id", "left_semi")
        .filter(F.col("proc_code").isNotNull() & (F.col("denied_value") > 0) & F.col("line_id").isNotNull())
    )
    latest = (
        cand.filter(F.col("returned_at") >= ts(RETURNS_SINCE))
        .groupBy("line_id")
        .agg(F.max("returned_at").alias("_latest"))
    )
    rows = cand.join(latest, "line_id").filter(F.col("returned_at") == F.col("_latest"))
    rows = rows.filter(within(F.col("returned_at"), start, end))
    return rows.select("line_id", "return_id", "return_item_id", "partic_seq", "account_id", "returned_at",
                       "billed_value", "denied_value", "reason_code")


def insurer_denials(returns: DataFrame, codes: DataFrame, start=None, end=None,
                    all_returns: DataFrame | None = None) -> DataFrame:
    """Latest standing insurer denials per line, classified total, partial or inconsistent."""
    reasons = code_table(codes, "denial_reason", alias="_reason").withColumnRenamed("code", "_reason_code")
    b, d = F.col("billed_value"), F.col("denied_value")
    kind = (
        F.when(b.isNull() | d.isNull(), F.lit(None).cast("string"))
        .when(b < d, "Inconsistente").when(b == d, "Glosa Total").otherwise("Glosa Parcial")
    )
    return (
        latest_return(returns, start, end, all_returns)
        .join(reasons, F.col("reason_code") == F.col("_reason_code"), "left")
        .select(
            F.lit(1).alias("origin_id"), F.lit("CONVENIO").alias("origin"), "line_id",
            F.coalesce(F.col("account_id"), F.lit(0).cast("bigint")).alias("account_id"),
            F.coalesce(F.col("partic_seq"), F.lit(0)).alias("partic_seq"),
            F.lit("S").alias("is_denial"), "billed_value", "denied_value", kind.alias("adjustment_kind"),
            F.col("returned_at").alias("ref_time"), F.lit("E").alias("audit_kind"),
            F.lit("Glosa Administrativa").alias("audit_kind_label"),
            F.lit(None).cast("string").alias("item_kind"), clip(F.col("_reason")).alias("reason"),
        )
    )


def latest_audit(audits: DataFrame) -> DataFrame:
    """Every row of each line's highest-numbered audit, whatever its kind."""
    top = audits.groupBy("line_id").agg(F.max("audit_id").alias("_top"))
    return (
        audits.join(top, "line_id").filter(F.col("audit_id") == F.col("_top"))
        .select("audit_id", "line_id", "audit_kind", "audited_at", "reason_id", "item_kind", "billed_value",
                "adjusted_value")
    )


def latest_audit_history(history: DataFrame, since=None) -> DataFrame:
    """Each line's highest-numbered step in the audit history, if it is on or after ``since``.

    The latest step is chosen before the date filter, so one before
    ``since`` is never replaced by an older one in range.
    """
    top = history.groupBy("line_id").agg(F.max("history_id").alias("history_id"))
    return history.join(top, ["line_id", "history_id"]).filter(within(F.col("history_at"), since, None))


def _labelled_audits(audits: DataFrame, codes: DataFrame, start, end) -> DataFrame:
    reasons = code_table(codes, "audit_reason", alias="_reason").withColumnRenamed("code", "_reason_code")
    return (
        latest_audit(audits)
        .filter(F.col("reason_id").isNotNull() & within(F.col("audited_at"), start, end))
        .join(reasons, F.col("reason_id").cast("string") == F.col("_reason_code"))
    )


def audit_denials(audits: DataFrame, codes: DataFrame, start=None, end=None) -> DataFrame:
    """Denials of each line's latest external audit, amount derived from billed and adjusted."""
    a, b = F.col("adjusted_value"), F.col("billed_value")
    unknown = a.isNull() | b.isNull()
    kind = (
        F.when(unknown, F.lit(None).cast("string")).when(a == 0, "Glosa Total").when(a > b, "Ajuste de Conta")
        .when(a == b, "Inconsistente").otherwise("Glosa Parcial")
    )
    zero = F.lit(0).cast("decimal(15,2)")
    denied = (
        F.when(unknown, F.lit(None).cast("decimal(15,2)"))
        .when(a == 0, F.when(b < 0, zero).otherwise(b))
        .when(a > b, F.lit(None).cast("decimal(15,2)"))
        .when(a == b, zero)
        .otherwise(b - a)
    ).cast("decimal(15,2)")
    return (
        _labelled_audits(audits, codes, start, end)
        .filter((F.col("audit_kind") == "E") & F.col("item_kind").isin("V", "X"))
        .select(
            F.lit(2).alias("origin_id"), F.lit("AUDITORIA").alias("origin"), "line_id",
            F.lit(None).cast("bigint").alias("account_id"), F.lit(0).alias("partic_seq"),
            F.lit("S").alias("is_denial"), "billed_value", denied.alias("denied_value"),
            kind.alias("adjustment_kind"), F.col("audited_at").alias("ref_time"), F.lit("E").alias("audit_kind"),
            F.lit("Externa").alias("audit_kind_label"), "item_kind", clip(F.col("_reason")).alias("reason"),
        )
    )


def latest_payout_item(payouts: DataFrame, batches: DataFrame) -> DataFrame:
    """Each line's payouts in its highest batch, with that batch's highest item."""
    top = payouts.filter(F.col("batch_id").isNotNull()).groupBy("line_id").agg(F.max("batch_id").alias("_top"))
    last_item = batches.select(
        F.col("batch_id").alias("_batch"),
        F.array_max(F.transform("items", lambda i: F.struct(i["item_seq"], i["type_id"]))).alias("_item"),
    ).filter(F.col("_item").isNotNull())
    return (
        payouts.join(top, "line_id").filter(F.col("batch_id") == F.col("_top"))
        .join(last_item, F.col("batch_id") == F.col("_batch"))
        .select("payout_id", "line_id", "batch_id", F.col("_item.item_seq").alias("item_seq"),
                F.col("_item.type_id").alias("type_id"), "performed_at", "account_id")
    )


def payout_denials(payouts: DataFrame, batches: DataFrame, codes: DataFrame, start=None, end=None) -> DataFrame:
    """Internal denials: the latest batch item of a line has a denial type."""
    types = code_table(codes, "batch_item_type", alias="_reason").withColumnRenamed("code", "_type_code")
    return (
        latest_payout_item(payouts, batches)
        .filter(F.col("type_id").isNotNull() & ~F.col("type_id").isin(*NON_DENIAL_ITEM_TYPES))
        .filter(within(F.col("performed_at"), start, end))
        .join(types, F.col("type_id").cast("string") == F.col("_type_code"), "left")
        .select(
            F.lit(3).alias("origin_id"), F.lit("REPASSE").alias("origin"), "line_id", "account_id",
            F.lit(0).alias("partic_seq"), F.lit("S").alias("is_denial"),
            F.lit(None).cast("decimal(15,2)").alias("billed_value"),
            F.lit(None).cast("decimal(15,2)").alias("denied_value"),
            F.lit(None).cast("string").alias("adjustment_kind"), F.col("performed_at").alias("ref_time"),
            F.lit("I").alias("audit_kind"), F.lit("Interna").alias("audit_kind_label"),
            F.lit(None).cast("string").alias("item_kind"), clip(F.col("_reason")).alias("reason"),
        )
    )


def denial_ledger(returns: DataFrame, audits: DataFrame, payouts: DataFrame, batches: DataFrame,
                  codes: DataFrame, settings: RunSettings) -> DataFrame:
    """Insurer, audit and payout denials of the window, tagged by origin, duplicates kept."""
    s, e = settings.window_start, settings.window_end
    return (
        insurer_denials(returns, codes, s, e)
        .unionByName(audit_denials(audits, codes, s, e))
        .unionByName(payout_denials(payouts, batches, codes, s, e))
        .select(*LEDGER_COLUMNS)
    )


def denial_ledger_all_audits(returns: DataFrame, audits: DataFrame, payouts: DataFrame, batches: DataFrame,
                             codes: DataFrame, settings: RunSettings) -> DataFrame:
    """The earlier ledger: every audit and item kind, no audit amounts, labelled by audit kind."""
    s, e = settings.window_start, settings.window_end
    label = (F.when(F.col("audit_kind") == "I", "Ajuste de conta")
             .when(F.col("audit_kind") == "E", "Glosa Técnica"))
    insurer = insurer_denials(returns, codes, s, e).withColumn("audit_kind", F.lit(None).cast("string"))
    audit = _labelled_audits(audits, codes, s, e).select(
        F.lit(2).alias("origin_id"), F.lit("AUDITORIA").alias("origin"), "line_id",
        F.lit(None).cast("bigint").alias("account_id"), F.lit(0).alias("partic_seq"),
        clip(F.col("_reason")).alias("reason"), F.lit("S").alias("is_denial"),
        F.lit(None).cast("decimal(15,2)").alias("denied_value"),
        F.lit(None).cast("decimal(15,2)").alias("billed_value"), F.col("audited_at").alias("ref_time"),
        "audit_kind",
    )
    payout = payout_denials(payouts, batches, codes, s, e).withColumn(
        "account_id", F.lit(None).cast("bigint")).withColumn("audit_kind", F.lit(None).cast("string"))
    cols = [c for c in OLD_LEDGER_COLUMNS if c != "audit_kind_label"]
    return (
        insurer.select(*cols).unionByName(audit.select(*cols)).unionByName(payout.select(*cols))
        .withColumn("audit_kind_label", label)
        .select(*OLD_LEDGER_COLUMNS)
    )


def denial_percentage(original: Column, denied: Column, reported: Column) -> Column:
    """Denied part of the original amount in percent, two decimals.

    1 when the denied or the reported amount is all of it or more, else the
    reported percentage when it lies between 0 and 100, else the denied one.
    A result of 0 reads as NULL unless both amounts are 0; so does any
    percentage of an original amount of 0.
    """
    denied_pct = F.round(F.try_divide(denied * 100, original), 2)
    reported_pct = F.round(F.try_divide(reported * 100, original), 2)
    pct = (
        F.when((denied_pct >= 100) | (reported_pct >= 100), F.lit(1))
        .when((reported_pct > 0) & (reported_pct < 100), reported_pct)
        .otherwise(denied_pct)
    )
    return F.when((pct != 0) | ((denied == 0) & (reported == 0)), pct).cast("decimal(15,2)")


def denial_percentages(history: DataFrame, lines: DataFrame, audits: DataFrame, payouts: DataFrame,
                       batches: DataFrame, codes: DataFrame, start=None) -> DataFrame:
    """Oldest ledger form: denials since ``start`` from insurers, audits and payout batches, without repeats.

    Insurer denials are the latest steps of the audit history, with the
    denied part in percent and the line's account.  Audits of every kind and
    payout items only name their reason.
    """
    reasons = code_table(codes, "denial_reason", alias="_reason").withColumnRenamed("code", "reason_code")
    none = F.lit(None)
    insurer = (
        latest_audit_history(history, start).join(lines.select("line_id", "account_id"), "line_id")
        .join(reasons, "reason_code", "left")
        .select(F.lit(1).alias("origin_id"), F.lit("CONVENIO").alias("origin"), "line_id", "account_id",
                clip(F.col("_reason")).alias("reason"), F.lit("S").alias("is_denial"),
                denial_percentage(F.col("original_value"), F.col("denied_value"), F.col("reported_value")).alias(
                    "denial_pct"), F.col("history_at").alias("ref_time"))
    )
    audit = _labelled_audits(audits, codes, start, None).select(
        F.lit(2).alias("origin_id"), F.lit("AUDITORIA").alias("origin"), "line_id",
        none.cast("bigint").alias("account_id"), F.col("_reason").alias("reason"), F.lit("S").alias("is_denial"),
        none.cast("decimal(15,2)").alias("denial_pct"), F.col("audited_at").alias("ref_time"))
    payout = payout_denials(payouts, batches, codes, start, None).select(
        "origin_id", "origin", "line_id", none.cast("bigint").alias("account_id"), "reason", "is_denial",
        none.cast("decimal(15,2)").alias("denial_pct"), "ref_time")
    return insurer.unionByName(audit).unionByName(payout).distinct()


def distinct_denial_lines(returns: DataFrame) -> DataFrame:
    """Insurer denial lines with whole-row repeats removed."""
    return returns.distinct().select("return_id", "return_item_id", "line_id", "returned_at", "billed_value",
                                     "denied_value", "reason_code")
