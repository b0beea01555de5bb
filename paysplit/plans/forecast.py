"""The payout forecast and the raw extract, as single lazy DataFrame plans.

Steps: production rows of rostered physicians in the window, matched to a
criterion, filtered by the package rule, split by the rule's active shares,
priced by the criterion's calculation mode, attributed to a beneficiary and
stripped of the clear patient name.  Nothing here triggers an action.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.functions.text import mask_name
from paysplit.operators.packages import package_flag, with_package_markers
from paysplit.operators.physicians import resolve_beneficiary, roster_physicians
from paysplit.operators.pricing import priced_amount
from paysplit.operators.production import eligible_rows, extract_columns, in_window, production_rows
from paysplit.operators.rules import (
    CALC_MODES,
    attach_pricing,
    expand_shares,
    known_mode,
    match_rules,
    rule_catalogue,
)
from paysplit.functions.times import ts
from paysplit.operators import valuation
from paysplit.settings import CHANGED_SINCE_YEAR, NO_CHANGE_TIME, RunSettings
from paysplit.sources.catalogue import Tables
from paysplit.sources.layers import RAW_EXTRACT_COLUMNS

FORECAST_COLUMNS = [
    "line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq", "rule_id", "criterion_id", "calc_mode",
    "executor_id", "beneficiary_id", "beneficiary_name", "beneficiary_tax_id", "patient_name_masked",
    "performed_at", "quantity", "share_pct", "forecast_amount",
]

PRICING_COLUMNS = [
    "calc_mode", "rate_procedure", "rate_physician", "rate_anaesthetist", "rate_materials", "rate_assistants",
    "rate_operating_cost", "fixed_value",
]


def all_production(t: Tables) -> DataFrame:
    return production_rows(t.procedure_lines, t.payouts, t.payout_batches, t.accounts, t.encounters)


def production_extract(t: Tables, settings: RunSettings) -> DataFrame:
    """Eligible production rows in the window, in the extract's columns."""
    return extract_columns(in_window(eligible_rows(all_production(t), settings), settings))


def rostered(rows: DataFrame, t: Tables, settings: RunSettings) -> DataFrame:
    """Rows whose (final) executor is a physician on the roster delivery."""
    roster = roster_physicians(t.people, t.roster_feed, settings.delivery_id).select(F.col("person_id").alias("_rp"))
    return rows.join(roster, F.col("executor_id") == F.col("_rp"), "left_semi")


def without_clear_name(rows: DataFrame) -> DataFrame:
    """Rows with the patient's first name and initials in place of the name."""
    return rows.withColumn("patient_name_masked", mask_name(F.col("patient_name"))).drop("patient_name")


def matched(rows: DataFrame, criteria: DataFrame) -> DataFrame:
    """Attach the matched rule and criterion; the performer's own person is the executor matched."""
    swapped = rows.withColumnRenamed("executor_id", "_final_executor").withColumnRenamed(
        "person_id", "executor_id")
    return match_rules(swapped, criteria).withColumnRenamed("executor_id", "person_id").withColumnRenamed(
        "_final_executor", "executor_id")


def flagged(rows: DataFrame, criteria: DataFrame, zero_is_none: bool = False) -> DataFrame:
    """Add ``package_flag`` from the line's own role and insurer."""
    marked = with_package_markers(rows, criteria, role="line_role", insurer="line_insurer_id")
    return marked.withColumn("package_flag", package_flag(
        F.col("package_id"), F.col("line_id"), F.col("marker_item"), F.col("marker_package"), zero_is_none))


@dataclass(frozen=True)
class ForecastParts:
    """The stages of one forecast run, all lazy."""

    extract: DataFrame      # eligible production rows of rostered physicians in the window
    checked: DataFrame      # the same rows with their rule and the package rule's verdict
    payable: DataFrame      # after the package rule
    priced: DataFrame       # every share row with its amount, unknown modes included
    forecast: DataFrame     # priced rows of known modes, in output columns
    rejects: DataFrame      # share rows of unknown calculation modes


def forecast_stages(t: Tables, settings: RunSettings, rows: DataFrame | None = None,
                    truncate: bool = True) -> ForecastParts:
    """Build every stage of the forecast from production ``rows``.

    ``rows`` defaults to all production; incremental and streaming loads pass
    their changed rows instead.  Without ``rows`` the settings' window applies.
    """
    if rows is None:
        rows = in_window(all_production(t), settings)
    criteria = t.payout_criteria
    # Mask once per production row, before shares multiply the rows and before a run keeps any of them.
    extract = without_clear_name(rostered(eligible_rows(rows, settings), t, settings))
    checked = flagged(matched(extract, criteria), criteria)
    payable = checked.filter(F.col("package_flag") == "N")
    priced = attach_pricing(payable, rule_catalogue(criteria), PRICING_COLUMNS)
    priced = expand_shares(priced, t.rule_shares, settings.as_of)
    priced = resolve_beneficiary(priced, t.people)
    priced = priced.withColumn("forecast_amount", priced_amount(truncate))
    known = known_mode(F.col("calc_mode"))
    forecast = priced.filter(known).select(*FORECAST_COLUMNS)
    rejects = priced.filter(~known).select(*[c for c in FORECAST_COLUMNS if c != "forecast_amount"])
    return ForecastParts(extract, checked, payable, priced, forecast, rejects)


def payout_forecast(t: Tables, settings: RunSettings) -> DataFrame:
    return forecast_stages(t, settings).forecast


def beneficiary_share_drift(t: Tables, before: dt.datetime, after: dt.datetime, settings: RunSettings) -> DataFrame:
    """Beneficiaries whose percentage of a rule differs between two times, and what they are forecast at each.

    Rules whose shares are the same at both times can't differ, so only rows of the others are priced.
    """
    old, new = (valuation.shares_at(t.share_history, moment) for moment in (before, after))
    # Without invoices every payout is one row, so nothing has to be made distinct later.
    batches = t.payout_batches.withColumn("invoices", F.slice("invoices", 1, 0))
    rows = in_window(production_rows(t.procedure_lines, t.payouts, batches, t.accounts, t.encounters), settings)
    criteria = t.payout_criteria
    rows = matched(rostered(eligible_rows(rows.drop("patient_name"), settings), t, settings), criteria)
    rows = rows.join(valuation.changed_share_rules(old, new), "rule_id", "left_semi")
    rows = flagged(rows, criteria).filter(F.col("package_flag") == "N")
    rows = attach_pricing(rows, rule_catalogue(criteria), PRICING_COLUMNS).filter(known_mode(F.col("calc_mode")))
    rows = resolve_beneficiary(valuation.split_at_both(rows, old, new), t.people)
    return valuation.share_drift(rows.withColumn("forecast_amount", priced_amount()))


def raw_extract_rows(t: Tables, settings: RunSettings) -> DataFrame:
    """Forecast rows without the package filter or amounts, every mode kept, typed.

    Adds the executor's stored tax id, the package flag (package id 0 as no
    package) and the special unit value.
    """
    rows = in_window(all_production(t), settings)
    criteria = t.payout_criteria
    extract = without_clear_name(rostered(eligible_rows(rows, settings), t, settings))
    rows = flagged(matched(extract, criteria), criteria, zero_is_none=True)
    rows = attach_pricing(rows, rule_catalogue(criteria), ["calc_mode"])
    rows = expand_shares(rows, t.rule_shares, settings.as_of)
    rows = resolve_beneficiary(rows, t.people)
    tax = t.people.select(F.col("person_id").alias("_tx"), F.col("tax_id").alias(
        "executor_tax_id"))
    rows = rows.join(tax, F.col("executor_id") == F.col("_tx"), "left")
    return rows.select(*RAW_EXTRACT_COLUMNS)


def changed_candidates(t: Tables, settings: RunSettings) -> DataFrame:
    """Production rows of every line that may have changed in the window.

    A row's change time spans five tables and cannot be pushed to any scan,
    so the lines are first narrowed to those with some source record updated
    in ``[start, end + 1 minute)`` (a necessary condition once times are
    truncated to the minute): the line or a participant itself, one of its
    payouts, an invoice of a payout's batch, or its account.  Each source is
    filtered at its own scan; the exact change-time test runs afterwards.
    """
    lines = t.procedure_lines.filter(F.col("performed_at") >= ts(dt.datetime(CHANGED_SINCE_YEAR, 1, 1)))
    if settings.window_start is None or settings.window_start <= NO_CHANGE_TIME:
        return production_rows(lines, t.payouts, t.payout_batches, t.accounts, t.encounters)
    lo, hi = settings.window_start, settings.window_end + dt.timedelta(minutes=1)

    def touched(col):
        return (col >= ts(lo)) & (col < ts(hi))

    pay = t.payouts
    batches = t.payout_batches.filter(F.exists("invoices", lambda i: touched(i["updated_at"]))).select("batch_id")
    line_ids = (
        pay.filter(touched(F.col("updated_at"))).select("line_id")
        .union(pay.join(batches, "batch_id", "left_semi").select("line_id"))
        .distinct().withColumn("_by_payout", F.lit(True))
    )
    accounts = t.accounts.filter(touched(F.col("updated_at"))).select("account_id").withColumn(
        "_by_account", F.lit(True))
    itself = touched(F.col("updated_at")) | F.exists(
        F.coalesce("participants", F.array()), lambda p: touched(p["updated_at"]))
    narrowed = (
        lines.join(line_ids, "line_id", "left").join(accounts, "account_id", "left")
        .filter(itself | F.col("_by_payout").isNotNull() | F.col("_by_account").isNotNull())
        .drop("_by_payout", "_by_account")
    )
    return production_rows(narrowed, t.payouts, t.payout_batches, t.accounts, t.encounters)
