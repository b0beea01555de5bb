"""Named jobs: each takes a session and a folder of source tables and returns a DataFrame.

These are the entry points a scheduler (or a notebook) calls.  Parameters
not given take the library defaults of ``paysplit.settings``; every job reads
whole tables and lets Spark plan the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.functions import text
from paysplit.operators import denials, lookups, packages, payouts, physicians, recoveries, reports, rules, valuation
from paysplit.operators.denial_risk import denial_risk as risk_of_denial
from paysplit.operators.pricing import priced_amount
from paysplit.operators.production import payout_reversals as reversal_values
from paysplit.operators.production import (
    changed_rows,
    extract_columns,
    eligible_lines,
    eligible_rows,
    in_window,
    performers,
    with_change_time,
)
from paysplit.operators.validation import source_validation as validate_sources
from paysplit.plans import forecast as fc
from paysplit.plans import runs
from paysplit.session import stored, work_dir
from paysplit.settings import DEFAULT_SETTINGS, RunSettings
from paysplit.sources import roster
from paysplit.sources.catalogue import Tables

KEY = ["line_id", "partic_seq", "payout_id", "invoice_seq"]


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def match_rows(t: Tables) -> DataFrame:
    """Every principal and participant of every line with its matched rule and criterion."""
    acc = t.accounts.select("account_id", "insurer_id", "establishment_id")
    enc = t.encounters.select("encounter_id", "encounter_type")
    lines = t.procedure_lines.drop("insurer_id").join(acc, "account_id", "left").join(
        enc, "encounter_id", "left")
    rows = performers(lines, keep_unnamed=True).withColumnRenamed("person_id", "executor_id")
    return rules.match_rules(rows, t.payout_criteria)


# -- production -------------------------------------------------------------------------------

def production_extract(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Eligible production rows performed in the window, with payouts, invoices and reversals."""
    return fc.production_extract(_t(spark, base), settings)


def principal_production(spark: SparkSession, base: str) -> DataFrame:
    """Principal performers with their released payouts and invoices, before exclusions."""
    rows = fc.all_production(_t(spark, base)).filter(F.col("is_principal"))
    return rows.select(*KEY, "executor_id", "payout_physician_id", "participant_value", "released_value")


def participant_production(spark: SparkSession, base: str) -> DataFrame:
    """Extra performers with their own released payouts and invoices, before exclusions."""
    rows = fc.all_production(_t(spark, base)).filter(~F.col("is_principal"))
    return rows.select(*KEY, "executor_id", "role", "specialty_id", "participant_value", "physician_value")


def eligible_production(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Procedure lines passing the payout exclusion rules, with their numeric fee code."""
    t = _t(spark, base)
    return eligible_lines(t.procedure_lines, t.accounts, settings)


def change_time(spark: SparkSession, base: str) -> DataFrame:
    """Latest change time (to the minute) of every production row, and its year performed."""
    rows = with_change_time(fc.all_production(_t(spark, base)))
    return rows.select(*KEY, "change_time", F.col("performed_year").cast("int").alias("performed_year"))


def changed_production(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Eligible production rows from 2025 on whose change time lies in the window."""
    t = _t(spark, base)
    rows = changed_rows(eligible_rows(fc.changed_candidates(t, settings), settings), settings)
    return rows.select(*KEY, "executor_id", "performed_at", "change_time", "released_value", "reversal_value",
                       "is_reversed")


def payout_reversals(spark: SparkSession, base: str) -> DataFrame:
    """Largest released reversal of each released payout, and whether it is reversed."""
    return reversal_values(_t(spark, base).payouts)


def dimension_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Sector, insurer and establishment names and days to due date of each line."""
    t = _t(spark, base)
    return lookups.dimension_lookups(t.procedure_lines, t.accounts, t.reference_codes)


def code_labels(spark: SparkSession, base: str) -> DataFrame:
    """Role, procedure type, specialty and exclusion reason labels of each line."""
    t = _t(spark, base)
    return lookups.code_labels(t.procedure_lines, t.reference_codes)


def fee_codes(spark: SparkSession, base: str) -> DataFrame:
    """Numeric fee code of each line and its label."""
    t = _t(spark, base)
    return lookups.fee_codes(t.procedure_lines, t.reference_codes)


def party_names(spark: SparkSession, base: str) -> DataFrame:
    """Executor, reporting physician and patient names of each line."""
    t = _t(spark, base)
    return lookups.party_names(t.procedure_lines, t.people, t.encounters)


def billing_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Account value, protocol status, invoice number and audited flag of each line."""
    t = _t(spark, base)
    return lookups.billing_attributes(t.procedure_lines, t.accounts, t.payouts, t.payout_batches, t.audit_findings)


def encounter_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Accommodation, return-visit flag and check-up stage of each line."""
    t = _t(spark, base)
    return lookups.encounter_attributes(t.procedure_lines, t.encounters)


def current_stage(spark: SparkSession, base: str) -> DataFrame:
    """Highest open billing stage of each account, with its class and start."""
    return lookups.current_stage(_t(spark, base).accounts)


def settlement_date(spark: SparkSession, base: str) -> DataFrame:
    """Latest settlement time of each payout batch."""
    return lookups.settlement_date(_t(spark, base).payout_batches)


def denial_check_setting(spark: SparkSession, base: str) -> DataFrame:
    """Whether denial status is checked, from each encounter's establishment."""
    t = _t(spark, base)
    return lookups.denial_check_setting(t.encounters, t.reference_codes)


def price_edition(spark: SparkSession, base: str) -> DataFrame:
    """Price-list edition in force at each account's admission."""
    t = _t(spark, base)
    return lookups.price_edition(t.accounts, t.encounters, t.price_editions)


def package_rule_match(spark: SparkSession, base: str) -> DataFrame:
    """Whether package-item and package-header criteria cover each line."""
    t = _t(spark, base)
    lines = t.procedure_lines.select("line_id", "internal_proc_id", "proc_code", "proc_origin", "role", "insurer_id")
    return packages.with_package_markers(lines, t.payout_criteria).select("line_id", "marker_item", "marker_package")


def package_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether each line is payable under its billing package."""
    t = _t(spark, base)
    return packages.package_flags(t.procedure_lines, t.payout_criteria)


# -- rules and pricing ------------------------------------------------------------------------

def rule_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Priced criteria with defaults filled and descriptions cleaned."""
    return rules.rule_catalogue(_t(spark, base).payout_criteria).select(*rules.CATALOGUE_COLUMNS)


def share_catalogue(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shares labelled executor or third party, active or inactive at ``as_of``."""
    return rules.share_catalogue(_t(spark, base).rule_shares, settings.as_of).select(
        "rule_id", "item_seq", "person_id", "share_pct", "beneficiary", "party", "status")


def match_rules(spark: SparkSession, base: str) -> DataFrame:
    """Most specific valid criterion of every principal and participant."""
    return match_rows(_t(spark, base)).select("line_id", "partic_seq", "rule_id", "criterion_id")


def expand_shares(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Matched rows split into one row per active share of their rule."""
    t = _t(spark, base)
    rows = rules.expand_shares(match_rows(t), t.rule_shares, settings.as_of)
    return rows.select("line_id", "partic_seq", "rule_id", "item_seq", "share_pct", "beneficiary")


def special_values(spark: SparkSession, base: str) -> DataFrame:
    """Unit value of each mode-R row for its procedure."""
    t = _t(spark, base)
    rows = rules.attach_criterion(match_rows(t), t.payout_criteria, ["calc_mode"]).filter(F.col("calc_mode") == "R")
    rows = rules.special_unit_value(rows, t.payout_criteria)
    return rows.select("line_id", "partic_seq", "criterion_id", F.col("special_unit_value").alias("unit_value"))


def split_special(spark: SparkSession, base: str) -> DataFrame:
    """Whether each matched row is priced by special values."""
    t = _t(spark, base)
    rows = rules.attach_criterion(match_rows(t), t.payout_criteria, ["calc_mode"])
    return rows.select("line_id", "partic_seq", rules.is_special(F.col("calc_mode")).alias("special"))


def resolve_beneficiary(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Who is paid for each share row, with name and padded tax id."""
    t = _t(spark, base)
    rows = rules.expand_shares(match_rows(t), t.rule_shares, settings.as_of)
    rows = physicians.resolve_beneficiary(rows, t.people)
    return rows.select("line_id", "partic_seq", "item_seq", "beneficiary_id", "beneficiary_name",
                       "beneficiary_tax_id")


def payout_amounts(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Price each line's recorded criterion for each active share of its rule."""
    t = _t(spark, base)
    lines = t.procedure_lines.filter(F.col("recorded_criterion_id").isNotNull()).withColumn(
        "criterion_id", F.col("recorded_criterion_id")).withColumn(
        "participant_value", F.lit(0).cast("decimal(15,2)"))
    cat = rules.rule_catalogue(t.payout_criteria)
    rows = rules.attach_criterion(lines, cat, ["rule_id"] + fc.PRICING_COLUMNS)
    rows = rules.special_unit_value(rows, t.payout_criteria)
    rows = rules.expand_shares(rows, t.rule_shares, settings.as_of)
    rows = rows.filter(rules.known_mode(F.col("calc_mode")))
    return rows.select("line_id", "criterion_id", "item_seq", "calc_mode", priced_amount().alias("amount"))


def payout_forecast(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The forecast: what each beneficiary is to be paid for each payable row."""
    return fc.payout_forecast(_t(spark, base), settings)


def raw_extract(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of the raw landing: the forecast before the package filter, without amounts."""
    return fc.raw_extract_rows(_t(spark, base), settings)


# -- physicians and rosters -------------------------------------------------------------------

def physician_directory(spark: SparkSession, base: str) -> DataFrame:
    """Distinct physicians with name and tax id."""
    return physicians.physician_directory(_t(spark, base).people)


def roster_physicians(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Physicians whose tax id is on the roster delivery (every delivery when none is set)."""
    t = _t(spark, base)
    return physicians.roster_physicians(t.people, t.roster_feed, settings.delivery_id)


def roster_scan(spark: SparkSession, base: str) -> DataFrame:
    """Tax ids of every professional of every parsable roster delivery."""
    return roster.roster_scan(_t(spark, base).roster_feed)


def roster_limit(spark: SparkSession, base: str, delivery_id: int | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` professionals of a delivery (of every delivery when ``None``)."""
    feed = _t(spark, base).roster_feed
    if delivery_id is not None:
        return roster.roster_limit(feed, delivery_id, n)
    return roster.roster_entries(feed).filter(F.col("position") < n).select("delivery_id", "position", "tax_id")


def executor_tax_id(spark: SparkSession, base: str) -> DataFrame:
    """Each line's executor tax id as stored."""
    t = _t(spark, base)
    return physicians.executor_tax_id(t.procedure_lines, t.people)


def mask_names(spark: SparkSession, base: str) -> DataFrame:
    """Patient names masked to a first name and initials."""
    return _t(spark, base).encounters.select("encounter_id", text.mask_name(F.col("patient_name")).alias(
        "patient_name_masked"))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Criterion texts reduced to ASCII letters, digits and spaces."""
    return _t(spark, base).payout_criteria.select(
        "criterion_id", text.clean_text(F.col("rule_description")).alias("rule_description_clean"),
        text.clean_text(F.col("observation")).alias("observation_clean"))


def pad_tax_ids(spark: SparkSession, base: str) -> DataFrame:
    """Tax ids left-padded with zeros to 11 characters."""
    return _t(spark, base).people.select("person_id", text.pad_tax_id(F.col("tax_id")).alias("tax_id_padded"))


def tax_id_quality(spark: SparkSession, base: str) -> DataFrame:
    """Stored tax ids classified missing, valid, short, formatted or other."""
    return physicians.tax_id_quality(_t(spark, base).people)


# -- denials ----------------------------------------------------------------------------------

def standing_returns(spark: SparkSession, base: str) -> DataFrame:
    """Final insurer returns that reverse none and are not reversed."""
    return denials.standing_returns(_t(spark, base).return_denials)


def latest_return(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Denial lines of each line's latest standing return, then limited to the window."""
    return denials.latest_return(_t(spark, base).return_denials, settings.window_start, settings.window_end)


def latest_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each line's highest-numbered audit."""
    return denials.latest_audit(_t(spark, base).audit_findings)


def latest_audit_history(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each line's latest step in the audit history, if it is on or after the window start."""
    return denials.latest_audit_history(_t(spark, base).audit_history, settings.window_start)


def latest_payout_item(spark: SparkSession, base: str) -> DataFrame:
    """Each line's payouts in its highest batch, with that batch's highest item."""
    t = _t(spark, base)
    return denials.latest_payout_item(t.payouts, t.payout_batches)


def insurer_denials(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Insurer denials of the window, classified total, partial or inconsistent."""
    t = _t(spark, base)
    return denials.insurer_denials(t.return_denials, t.reference_codes, settings.window_start, settings.window_end)


def audit_denials(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Denials of the latest external audits in the window, with derived amounts."""
    t = _t(spark, base)
    return denials.audit_denials(t.audit_findings, t.reference_codes, settings.window_start, settings.window_end)


def payout_denials(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Internal denials signalled by payout batch item types in the window."""
    t = _t(spark, base)
    return denials.payout_denials(t.payouts, t.payout_batches, t.reference_codes, settings.window_start,
                                  settings.window_end)


def ledger(t: Tables, settings: RunSettings) -> DataFrame:
    """The denial ledger of the settings' window."""
    return denials.denial_ledger(t.return_denials, t.audit_findings, t.payouts, t.payout_batches,
                                 t.reference_codes, settings)


def denial_ledger(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Insurer, audit and payout denials of the window, tagged by origin."""
    return ledger(_t(spark, base), settings)


def denial_ledger_all_audits(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The earlier ledger form: every audit kind, no audit amounts."""
    t = _t(spark, base)
    return denials.denial_ledger_all_audits(t.return_denials, t.audit_findings, t.payouts, t.payout_batches,
                                            t.reference_codes, settings)


def denial_percentages(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Denials of all origins since the window start, those of insurers as a percentage of the billed amount."""
    t = _t(spark, base)
    return denials.denial_percentages(t.audit_history, t.procedure_lines, t.audit_findings, t.payouts,
                                      t.payout_batches, t.reference_codes, settings.window_start)


def denial_recovery(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How much of each line's denied amount in the window was paid later."""
    t = _t(spark, base)
    rows = denials.denial_ledger(t.return_denials.distinct(), t.audit_findings.distinct(), t.payouts, t.payout_batches,
                                 t.reference_codes, settings)
    return recoveries.denial_recovery(rows, t.payouts)


def payout_clawbacks(spark: SparkSession, base: str) -> DataFrame:
    """Payouts released before an insurer denied the procedure, and what is due back from each physician."""
    t = _t(spark, base)
    rows = denials.insurer_denials(t.return_denials.distinct(), t.reference_codes)
    return recoveries.payout_clawbacks(rows, t.payouts, t.procedure_lines)


def distinct_denial_lines(spark: SparkSession, base: str) -> DataFrame:
    """Insurer denial lines without whole-row repeats."""
    return denials.distinct_denial_lines(_t(spark, base).return_denials)


# -- payouts and reports ----------------------------------------------------------------------

def duplicate_payout_check(spark: SparkSession, base: str) -> DataFrame:
    """Lines paid twice or more to one performer within one batch."""
    return payouts.duplicate_payouts(_t(spark, base).payouts)


def payout_release_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from procedure to payout release per insurer and month."""
    t = _t(spark, base)
    return payouts.release_lag(t.payouts, t.procedure_lines)


def payout_origin_roots(spark: SparkSession, base: str) -> DataFrame:
    """Root and depth of every payout's chain of origin payouts."""
    return payouts.origin_roots(_t(spark, base).payouts, lambda df: stored(df, "payout-origins"))


def unreleased_payout_backlog(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Eligible rows without a released payout, aged at ``as_of``."""
    return reports.unreleased_backlog(fc.production_extract(_t(spark, base), settings), settings.as_of)


def share_balance_check(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rules whose active shares do not add up to 100."""
    t = _t(spark, base)
    return reports.share_balance(t.payout_criteria, t.rule_shares, settings.as_of)


def rule_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of rows no criterion matches, per insurer and month."""
    return reports.rule_coverage(match_rows(_t(spark, base)))


def account_stage_durations(spark: SparkSession, base: str) -> DataFrame:
    """Hours spent in each billing stage class, per establishment."""
    return reports.stage_durations(_t(spark, base).accounts)


def denial_rate_by_insurer(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Denied over billed amounts of insurer denials per insurer and month."""
    t = _t(spark, base)
    ins = denials.insurer_denials(t.return_denials, t.reference_codes, settings.window_start, settings.window_end)
    return reports.denial_rate(ins, t.accounts)


def top_procedures_by_physician(spark: SparkSession, base: str) -> DataFrame:
    """Each executor's ten most frequent procedures."""
    return reports.top_procedures(_t(spark, base).procedure_lines)


def late_change_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines per month performed and months until their last update."""
    return reports.late_changes(_t(spark, base).procedure_lines)


def forecast_by_physician_month(spark: SparkSession, base: str,
                                settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Forecast totals per beneficiary and month."""
    return reports.forecast_by_beneficiary_month(fc.payout_forecast(_t(spark, base), settings))


def payout_reconciliation(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Forecast against released amounts per line and performer."""
    t = _t(spark, base)
    # Both sides come from the same production rows, joined once and kept without the patients' names.
    rows = in_window(eligible_rows(fc.all_production(t), settings), settings)
    rows = stored(rows.withColumn("patient_name", F.lit(None).cast("string")), "production")
    return reports.reconciliation(fc.forecast_stages(t, settings, rows=rows).forecast, extract_columns(rows))


def physician_statement(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Forecast, released, reversed and denied amounts per executor and month."""
    t = _t(spark, base)
    # Statement rows exist only for executors of the forecast, who are all rostered, so the forecast's own
    # rostered extract holds every production row the statement sums: no second pass over production.
    parts = fc.forecast_stages(t, settings)
    return reports.physician_statement(parts.forecast, extract_columns(parts.extract), ledger(t, settings))


def denied_forecast_lines(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Forecast rows whose line is in the denial ledger of the window."""
    t = _t(spark, base)
    return reports.denied_forecast(fc.payout_forecast(t, settings), ledger(t, settings))


def approx_distinct_encounters(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct encounters per executor and month."""
    return reports.distinct_encounters(_t(spark, base).procedure_lines)


def released_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of released payout values per insurer."""
    t = _t(spark, base)
    return reports.value_quantiles(t.payouts, t.procedure_lines)


def heavy_executors(spark: SparkSession, base: str) -> DataFrame:
    """Executors with at least one percent of all lines."""
    return reports.heavy_executors(_t(spark, base).procedure_lines)


# -- changes of rules and shares --------------------------------------------------------------

def recorded_rule_impact(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Procedures whose recorded payout criterion isn't the one that applies, with the difference in payout."""
    t = _t(spark, base)
    rows = in_window(eligible_rows(fc.all_production(t), settings), settings).filter(
        F.col("recorded_criterion_id").isNotNull()).dropDuplicates(["line_id", "partic_seq"])
    terms = valuation.criterion_terms(t.payout_criteria, t.rule_shares, settings.as_of)
    return valuation.recorded_rule_impact(fc.matched(rows.drop("patient_name"), t.payout_criteria), terms)


def beneficiary_share_drift(spark: SparkSession, base: str, before: dt.datetime = dt.datetime(2025, 1, 1),
                            after: dt.datetime = DEFAULT_SETTINGS.as_of,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Beneficiaries whose share of a rule changed between two times, with the forecast amounts that moved."""
    return fc.beneficiary_share_drift(_t(spark, base), before, after, settings)


def denial_risk(spark: SparkSession, base: str, cutoff: dt.datetime = dt.datetime(2025, 11, 1)) -> DataFrame:
    """Probability that insurers deny each line performed since ``cutoff``, learned from earlier lines and returns."""
    t = _t(spark, base)
    return risk_of_denial(t.procedure_lines, t.accounts, t.encounters, t.return_denials, t.reference_codes, cutoff)


# -- runs, landing and validation -------------------------------------------------------------

def source_validation(spark: SparkSession, base: str) -> DataFrame:
    """Promise checks of every source table; a schema mismatch raises."""
    return validate_sources(spark, base)


def run_counts(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Row counts of each stage of a forecast run and per calculation mode."""
    return runs.run_counts(_t(spark, base), settings)


def audit_snapshot(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS,
                   root: str | None = None, run_id: str = "run-snapshot") -> DataFrame:
    """Snapshot a run's inputs under ``root`` (a new folder under the checkpoint folder when not given)."""
    return runs.audit_snapshot(_t(spark, base), settings, root or work_dir(spark, "snapshots"), run_id)


def dated_landing(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS,
                  root: str | None = None, run_start=None, fmt: str = "csv",
                  max_records: int | None = None) -> DataFrame:
    """Land the forecast of one run and read it back, partitioned by load date and run id.

    ``run_start`` defaults to the day after the default window's last procedures.
    """
    run_start = run_start or dt.datetime(2026, 7, 1)
    rows = fc.payout_forecast(_t(spark, base), settings).select(*runs.LANDED_COLUMNS)
    landed = runs.dated_landing(spark, rows, root or work_dir(spark, "landing"), run_start,
                                runs.run_id_for(run_start), fmt, max_records)
    return landed.select("load_date", "run_id", *runs.LANDED_COLUMNS)


# -- further reports --------------------------------------------------------------------------

def forecast_by_rule_month(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Forecast totals per rule, criterion, calculation mode and month."""
    return reports.forecast_by_rule_month(fc.payout_forecast(_t(spark, base), settings))


def denial_reasons(spark: SparkSession, base: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Denial ledger rows and amounts per origin, reason and month."""
    return reports.denial_reasons(ledger(_t(spark, base), settings))
