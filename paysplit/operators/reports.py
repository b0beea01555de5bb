"""Operational reports over production, payouts, denials and reference data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysplit.functions.times import micros_between, month_start, ts, whole_days
from paysplit.operators.rules import active_shares


def unreleased_backlog(extract: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Production rows with no released payout, aged in whole days at ``as_of``."""
    age = whole_days(ts(as_of), F.col("performed_at"))
    bucket = (
        F.when(F.col("age_days") <= 30, "0-30").when(F.col("age_days") <= 60, "31-60")
        .when(F.col("age_days") <= 90, "61-90").otherwise("90+")
    )
    return (
        extract.filter(F.col("payout_id").isNull())
        .select("line_id", "partic_seq", "executor_id", "performed_at", age.alias("age_days"))
        .withColumn("bucket", bucket)
    )


def share_balance(criteria: DataFrame, shares: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rules whose active shares do not add up to exactly 100 or have NULL percentages."""
    rules = criteria.select("rule_id").distinct()
    act = active_shares(shares, as_of).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("active_shares"),
        F.sum("share_pct").cast("decimal(15,2)").alias("total_pct"),
        F.count(F.when(F.col("share_pct").isNull(), 1)).alias("null_pct"),
    )
    return (
        rules.join(act, "rule_id", "left")
        .select("rule_id", F.coalesce("active_shares", F.lit(0).cast("bigint")).alias("active_shares"),
                "total_pct", F.coalesce("null_pct", F.lit(0).cast("bigint")).alias("null_pct"))
        .filter(~F.col("total_pct").eqNullSafe(F.lit(100).cast("decimal(15,2)")) | (F.col("null_pct") > 0))
    )


def rule_coverage(matches: DataFrame) -> DataFrame:
    """Unmatched share of rows per insurer and month (``matches`` carries insurer_id, performed_at)."""
    return (
        matches.groupBy("insurer_id", month_start(F.col("performed_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("criterion_id").isNull(), 1)).alias("unmatched"))
        .withColumn("unmatched_share", F.col("unmatched").cast("double") / F.col("rows"))
    )


def stage_durations(accounts: DataFrame) -> DataFrame:
    """Hours spent per closed, classified stage, per establishment and class."""
    stages = accounts.select("establishment_id", F.explode("stages").alias("s")).filter(
        F.col("s.started_at").isNotNull() & F.col("s.ended_at").isNotNull() & F.col("s.class_id").isNotNull())
    hours = micros_between(F.col("s.started_at"), F.col("s.ended_at")).cast("double") / 3.6e9
    return (
        stages.select("establishment_id", F.col("s.class_id").alias("class_id"), hours.alias("hours"))
        .groupBy("establishment_id", "class_id")
        .agg(F.count(F.lit(1)).alias("stages"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))
    )


def denial_rate(insurer: DataFrame, accounts: DataFrame) -> DataFrame:
    """Denied over billed per account insurer and month of the return."""
    acc = accounts.select("account_id", F.col("insurer_id").alias("_ins"))
    return (
        insurer.join(acc, "account_id", "left")
        .groupBy(F.col("_ins").alias("insurer_id"), month_start(F.col("ref_time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("billed_value").cast("decimal(25,2)").alias("billed"),
             F.sum("denied_value").cast("decimal(25,2)").alias("denied"))
        .withColumn("rate", F.when(F.col("billed") != 0, F.col("denied").cast("double") / F.col("billed").cast(
            "double")))
    )


def top_procedures(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each executor's ``k`` most frequent procedures.

    Counts are aggregated per (executor, procedure) first, with map-side
    combining, so the ranking window only sorts one row per distinct
    procedure of an executor, however many lines a busy executor has.
    """
    counts = (
        lines.filter(F.col("executor_id").isNotNull())
        .groupBy("executor_id", "proc_code", "proc_origin")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("proc_value").cast("decimal(25,2)").alias("total_value"))
    )
    w = Window.partitionBy("executor_id").orderBy(F.desc("lines"), F.asc("proc_code"), F.asc("proc_origin"))
    return (
        counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        .select("executor_id", F.col("rank").cast("int").alias("rank"), "proc_code", "proc_origin", "lines",
                "total_value")
    )


def late_changes(lines: DataFrame) -> DataFrame:
    """Lines per month performed and whole calendar months until the last update."""
    lag = (
        (F.year("updated_at") - F.year("performed_at")) * 12 + F.month("updated_at") - F.month("performed_at")
    ).cast("int")
    return (
        lines.filter(F.col("updated_at").isNotNull())
        .groupBy(month_start(F.col("performed_at")).alias("month"), lag.alias("lag_months"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def forecast_by_beneficiary_month(forecast: DataFrame) -> DataFrame:
    """Forecast totals per beneficiary and month of the procedure."""
    return forecast.groupBy("beneficiary_id", month_start(F.col("performed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("line_id").alias("lines"),
        F.count(F.when(F.col("forecast_amount").isNull(), 1)).alias("null_rows"),
        F.sum("forecast_amount").cast("decimal(25,2)").alias("total"),
    )


def reconciliation(forecast: DataFrame, extract: DataFrame) -> DataFrame:
    """Forecast against released amounts per line and performer."""
    fc = (
        forecast.select("line_id", "partic_seq", "payout_id", "item_seq", "forecast_amount")
        .dropDuplicates(["line_id", "partic_seq", "payout_id", "item_seq"])
        .groupBy("line_id", "partic_seq").agg(F.sum("forecast_amount").cast("decimal(25,2)").alias("forecast"))
    )
    rel = (
        extract.filter(F.col("payout_id").isNotNull())
        .select("line_id", "partic_seq", "payout_id", "released_value")
        .dropDuplicates(["line_id", "partic_seq", "payout_id"])
        .groupBy("line_id", "partic_seq").agg(F.sum("released_value").cast("decimal(25,2)").alias("released"))
    )
    return fc.join(rel, ["line_id", "partic_seq"], "left").select(
        "line_id", "partic_seq", "forecast", "released",
        (F.col("released") - F.col("forecast")).cast("decimal(25,2)").alias("difference"))


def physician_statement(forecast: DataFrame, extract: DataFrame, ledger: DataFrame) -> DataFrame:
    """Forecast, released, reversed and denied amounts per executor and month.

    The forecast is reduced once to one row per (executor, month, line);
    both the forecast totals and the line keys that pick the denials come
    from that one aggregate, so its shuffle is computed once and reused.
    """
    month = month_start(F.col("performed_at")).alias("month")
    by_line = forecast.groupBy("executor_id", month, "line_id").agg(F.sum("forecast_amount").alias("forecast"))
    fc = by_line.groupBy("executor_id", "month").agg(F.sum("forecast").alias("forecast"))
    keys = by_line.select("executor_id", "month", "line_id")
    pays = (
        extract.filter(F.col("payout_id").isNotNull())
        .select("executor_id", month, "payout_id", "released_value", "reversal_value")
        .dropDuplicates(["executor_id", "month", "payout_id"])
        .groupBy("executor_id", "month")
        .agg(F.sum("released_value").alias("released"), F.sum("reversal_value").alias("reversed"))
    )
    per_line = ledger.groupBy("line_id").agg(F.count(F.lit(1)).alias("denial_rows"),
                                             F.sum("denied_value").alias("denied"))
    denials = (
        keys.join(per_line, "line_id")
        .groupBy("executor_id", "month")
        .agg(F.sum("denial_rows").alias("denial_rows"), F.sum("denied").alias("denied"))
    )
    zero = F.lit(0).cast("decimal(25,2)")
    return (
        fc.join(pays, ["executor_id", "month"], "left").join(denials, ["executor_id", "month"], "left")
        .select(
            "executor_id", "month",
            F.coalesce(F.col("forecast").cast("decimal(25,2)"), zero).alias("forecast"),
            F.coalesce(F.col("released").cast("decimal(25,2)"), zero).alias("released"),
            F.coalesce(F.col("reversed").cast("decimal(25,2)"), zero).alias("reversed"),
            F.coalesce(F.col("denial_rows").cast("bigint"), F.lit(0).cast("bigint")).alias("denial_rows"),
            F.coalesce(F.col("denied").cast("decimal(25,2)"), zero).alias("denied"),
        )
    )


def denied_forecast(forecast: DataFrame, ledger: DataFrame) -> DataFrame:
    """Forecast rows whose line is in the denial ledger, with origins and denied total."""
    per_line = ledger.groupBy("line_id").agg(
        F.array_sort(F.collect_set("origin")).alias("origins"),
        F.sum("denied_value").cast("decimal(25,2)").alias("denied_total"),
    )
    return forecast.join(per_line, "line_id").select(
        "line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq", "origins", "denied_total")


def distinct_encounters(lines: DataFrame, exact_below: int = 128) -> DataFrame:
    """Distinct encounters per executor and month: HyperLogLog++, exact for small groups.

    The sketch (1% relative standard deviation) is one small aggregation.
    Groups whose estimate is under ``exact_below`` are recounted exactly by
    a distinct over their lines only, since small counts are where the
    sketch's rounding shows.
    """
    base = lines.filter(F.col("executor_id").isNotNull()).select(
        "executor_id", month_start(F.col("performed_at")).alias("month"), "encounter_id")
    est = base.groupBy("executor_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("encounter_id", 0.01).alias("estimate"),
    )
    small = est.filter(F.col("estimate") < exact_below).select("executor_id", "month")
    exact = (
        base.join(small, ["executor_id", "month"], "left_semi")
        .groupBy("executor_id", "month")
        .agg(F.countDistinct("encounter_id").alias("exact"))
    )
    return est.join(exact, ["executor_id", "month"], "left").select(
        "executor_id", "month", "lines",
        F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("encounters_estimate"),
    )


def value_quantiles(payouts: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of released values per line insurer (rank error 1/accuracy)."""
    rel = payouts.filter(F.col("released_at").isNotNull() & F.col("released_value").isNotNull()).select(
        "line_id", F.col("released_value").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (
        rel.join(lines.select("line_id", "insurer_id"), "line_id")
        .groupBy("insurer_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("insurer_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def heavy_executors(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Executors with at least ``share`` of all lines.

    Per-executor counts are aggregated with map-side combining, so the
    shuffle carries one partial count per executor per task, not lines.
    """
    counts = lines.filter(F.col("executor_id").isNotNull()).groupBy("executor_id").agg(
        F.count(F.lit(1)).alias("n_exec"))
    total = counts.agg(F.sum("n_exec")).scalar()
    return counts.filter(F.col("n_exec") >= total * F.lit(share)).select(
        "executor_id", F.col("n_exec").cast("double").alias("lines_estimate"))


def forecast_by_rule_month(forecast: DataFrame) -> DataFrame:
    """Forecast totals per rule, criterion, calculation mode and month of procedure.

    Shows which payout rules drive the forecast and how much of it is still
    unpriced (NULL amounts, e.g. a missing component value or no active share).
    """
    return forecast.groupBy("rule_id", "criterion_id", "calc_mode",
                            month_start(F.col("performed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("forecast_amount").isNull(), 1)).alias("null_rows"),
        F.sum("forecast_amount").cast("decimal(25,2)").alias("total"),
    )


def denial_reasons(ledger: DataFrame) -> DataFrame:
    """Denial ledger rows and denied amounts per origin, reason and month of the reference time."""
    return ledger.groupBy("origin", "reason", month_start(F.col("ref_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_id").alias("lines"),
        F.sum("denied_value").cast("decimal(25,2)").alias("denied"),
    )
