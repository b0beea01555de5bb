"""Production rows: each billed procedure by performer, with payouts and invoices.

A procedure line has one principal performer (its executor) and a list of
extra performers (participants).  ``production_rows`` explodes both from a
single scan of the lines, so the two branches share one pass over the fact
table and one set of joins, then attaches each performer's released payouts
and every invoice of the payout's batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysplit.functions.text import digits_number
from paysplit.functions.times import minute_or_default, within
from paysplit.settings import CHANGED_SINCE_YEAR, NO_CHANGE_TIME, RunSettings

PERFORMER_TYPE = (
    "struct<partic_seq: int, is_principal: boolean, person_id: string, provider_tax_id: string, "
    "role: string, specialty_id: bigint, participant_value: decimal(15,2), physician_value: decimal(15,2), "
    "recorded_rule_id: bigint, recorded_criterion_id: bigint, partic_updated_at: timestamp_ntz>"
)

PARTICIPANTS_TYPE = (
    "array<struct<partic_seq: int, person_id: string, provider_tax_id: string, role: string, "
    "specialty_id: bigint, sus_participated: string, credit_holder: string, sus_act_type: string, "
    "sus_service_type: string, participant_value: decimal(15,2), recorded_rule_id: bigint, "
    "recorded_criterion_id: bigint, updated_at: timestamp_ntz>>"
)


def zero_money() -> Column:
    return F.lit(0).cast("decimal(15,2)")


# Columns of the enriched production extract, in output order.
EXTRACT_COLUMNS = [
    "line_id", "partic_seq", "payout_id", "invoice_seq", "executor_id", "proc_code", "proc_origin",
    "performed_at", "account_id", "encounter_id", "insurer_id", "establishment_id", "specialty_id",
    "sector_id", "fee_code", "quantity", "proc_value", "participant_value", "released_value", "batch_id",
    "reversal_value", "is_reversed",
]


def performers(lines: DataFrame, keep_unnamed: bool = False) -> DataFrame:
    """One row per line performer: the principal (partic_seq 0) and each participant.

    Performers without a person are dropped unless ``keep_unnamed``.  Participant values that are
    NULL become 0; a participant's physician value is 0, a principal's
    participant value is 0.
    """
    principal = F.struct(
        F.lit(0).alias("partic_seq"),
        F.lit(True).alias("is_principal"),
        F.col("executor_id").alias("person_id"),
        F.col("provider_tax_id"),
        F.col("role"),
        F.col("specialty_id"),
        zero_money().alias("participant_value"),
        F.col("physician_value"),
        F.col("recorded_rule_id"),
        F.col("recorded_criterion_id"),
        F.lit(None).cast("timestamp_ntz").alias("partic_updated_at"),
    ).cast(PERFORMER_TYPE)

    def participant(p: Column) -> Column:
        return F.struct(
            p["partic_seq"], F.lit(False), p["person_id"], p["provider_tax_id"], p["role"],
            p["specialty_id"], F.coalesce(p["participant_value"], zero_money()), zero_money(),
            p["recorded_rule_id"], p["recorded_criterion_id"], p["updated_at"],
        ).cast(PERFORMER_TYPE)

    extras = F.transform(F.coalesce(F.col("participants"), F.array().cast(PARTICIPANTS_TYPE)), participant)
    everyone = F.concat(F.array(principal), extras)
    if not keep_unnamed:
        everyone = F.filter(everyone, lambda p: p["person_id"].isNotNull())
    line_cols = [c for c in lines.columns if c not in (
        "participants", "executor_id", "provider_tax_id", "role", "specialty_id", "physician_value",
        "recorded_rule_id", "recorded_criterion_id")]
    return lines.select(
        *line_cols, F.col("executor_id").alias("line_executor_id"), F.col("role").alias("line_role"),
        F.inline(everyone),
    )


def released_payouts(payouts: DataFrame, principal_reversals: bool = False) -> DataFrame:
    """Released payouts with their largest matching released reversal.

    A reversal of a payout is a released payout of status exactly ``E`` with
    the same batch, line, participant and performer, the performer being the
    physician or else the participant number as text.  Equality never
    matches NULL, so payouts of principals (NULL partic_seq) never show one;
    ``principal_reversals`` compares the participant null-safely instead, so
    principal payouts are matched to principal reversals too.
    """
    performer = F.coalesce(F.col("physician_id"), F.col("partic_seq").cast("string"))
    released = payouts.filter(F.col("released_at").isNotNull()).withColumn("performer", performer)
    reversals = (
        released.filter(F.col("status") == "E")
        .groupBy("batch_id", "line_id", "partic_seq", "performer")
        .agg(F.max("released_value").alias("reversal_value"))
        .select(*[F.col(c).alias(f"_r_{c}") for c in ("batch_id", "line_id", "partic_seq", "performer")],
                "reversal_value")
    )
    same_partic = (F.col("partic_seq").eqNullSafe(F.col("_r_partic_seq")) if principal_reversals
                   else F.col("partic_seq") == F.col("_r_partic_seq"))
    on = ((F.col("batch_id") == F.col("_r_batch_id")) & (F.col("line_id") == F.col("_r_line_id")) & same_partic
          & (F.col("performer") == F.col("_r_performer")))
    return (
        released.join(reversals, on, "left")
        .drop("_r_batch_id", "_r_line_id", "_r_partic_seq", "_r_performer", "performer")
        .withColumn("is_reversed", F.when(F.col("reversal_value").isNotNull(), "S").otherwise("N"))
    )


def payout_reversals(payouts: DataFrame) -> DataFrame:
    """Per released payout: its largest matching reversal and the S/N flag."""
    return released_payouts(payouts).select("payout_id", "reversal_value", "is_reversed")


def batch_invoices(batches: DataFrame) -> DataFrame:
    """One row per invoice of each payout batch."""
    return batches.select("batch_id", F.explode("invoices").alias("inv")).select(
        "batch_id",
        F.col("inv.invoice_seq").alias("invoice_seq"),
        F.col("inv.invoice_no").alias("invoice_no"),
        F.col("inv.updated_at").alias("invoice_updated_at"),
    )


def production_rows(lines: DataFrame, payouts: DataFrame, batches: DataFrame, accounts: DataFrame,
                    encounters: DataFrame) -> DataFrame:
    """Principal and participant production, before exclusions and windows.

    One row per performer of a line whose account and encounter exist, times
    each released payout of that line and performer (payout partic_seq NULL
    for the principal, equal for a participant), times each invoice of the
    payout's batch; a missing payout or invoice gives one row of NULLs there.
    The principal's executor is the payout's physician when set.
    """
    acc = accounts.select(
        "account_id",
        F.col("insurer_id").alias("account_insurer_id"),
        "establishment_id", "category_id", "protocol_status", "cancelled",
        F.col("updated_at").alias("account_updated_at"),
    )
    enc = encounters.select("encounter_id", "encounter_type", "patient_name")
    base = (
        lines.withColumnRenamed("updated_at", "line_updated_at")
        .withColumnRenamed("insurer_id", "line_insurer_id")
        .join(acc, "account_id")
        .join(enc, "encounter_id")
    )
    rows = performers(base)
    # Invoices join the payouts first: after the join to the lines, every row without a payout would share a NULL batch.
    pay = released_payouts(payouts).join(batch_invoices(batches), "batch_id", "left").select(
        F.col("line_id"),
        F.col("partic_seq").isNull().alias("is_principal"),
        F.coalesce(F.col("partic_seq"), F.lit(0)).alias("payout_partic_key"),
        "payout_id", "batch_id",
        F.col("physician_id").alias("payout_physician_id"),
        "released_value", F.col("status").alias("payout_status"),
        F.col("updated_at").alias("payout_updated_at"),
        "reversal_value", "is_reversed", "invoice_seq", "invoice_no", "invoice_updated_at",
    )
    rows = rows.withColumn("payout_partic_key", F.col("partic_seq"))
    joined = (
        rows.join(pay, ["line_id", "is_principal", "payout_partic_key"], "left")
        .drop("payout_partic_key")
    )
    executor = F.when(F.col("is_principal"), F.coalesce("payout_physician_id", "line_executor_id")).otherwise(
        F.col("person_id"))
    return joined.select(
        "*",
        executor.alias("executor_id"),
        F.col("account_insurer_id").alias("insurer_id"),
        digits_number(F.col("fee_code_raw")).alias("fee_code"),
        F.when(F.col("payout_id").isNull(), "N").otherwise(F.col("is_reversed")).alias("reversed_flag"),
    ).drop("is_reversed").withColumnRenamed("reversed_flag", "is_reversed")


def eligible(settings: RunSettings) -> Column:
    """The payout exclusion rules as one predicate over production rows.

    Drops fee codes in the excluded list or NULL, excluded procedure types
    (NULL passes), excluded or NULL sectors and specialties, excluded
    procedure codes, cancelled accounts and reversal payouts (status E).
    """
    fee = F.col("fee_code")
    ptype = F.col("proc_type_id")
    return (
        fee.isNotNull() & ~fee.isin(*settings.excluded_fee_codes)
        & (ptype.isNull() | ~ptype.isin(*settings.excluded_proc_types))
        & F.col("sector_id").isNotNull() & ~F.col("sector_id").isin(*settings.excluded_sectors)
        & F.col("specialty_id").isNotNull() & ~F.col("specialty_id").isin(*settings.excluded_specialties)
        & ~F.col("proc_code").isin(*settings.excluded_proc_codes)
        & F.col("cancelled").isNull()
        & ~F.col("payout_status").eqNullSafe("E")
    )


def eligible_rows(rows: DataFrame, settings: RunSettings) -> DataFrame:
    return rows.filter(eligible(settings))


def in_window(rows: DataFrame, settings: RunSettings, column: str = "performed_at") -> DataFrame:
    return rows.filter(within(F.col(column), settings.window_start, settings.window_end))


def extract_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*EXTRACT_COLUMNS)


def eligible_lines(lines: DataFrame, accounts: DataFrame, settings: RunSettings) -> DataFrame:
    """Procedure lines passing the exclusion rules on their own attributes."""
    acc = accounts.select("account_id", "cancelled")
    fee = digits_number(F.col("fee_code_raw"))
    ptype = F.col("proc_type_id")
    keep = (
        fee.isNotNull() & ~fee.isin(*settings.excluded_fee_codes)
        & (ptype.isNull() | ~ptype.isin(*settings.excluded_proc_types))
        & F.col("sector_id").isNotNull() & ~F.col("sector_id").isin(*settings.excluded_sectors)
        & F.col("specialty_id").isNotNull() & ~F.col("specialty_id").isin(*settings.excluded_specialties)
        & ~F.col("proc_code").isin(*settings.excluded_proc_codes)
        & F.col("cancelled").isNull()
    )
    return lines.join(acc, "account_id").filter(keep).select("line_id", fee.alias("fee_code"))


def with_change_time(rows: DataFrame) -> DataFrame:
    """Latest change of a production row over line, account, payout, invoice, participant.

    Each time is truncated to the minute and a NULL counts as 1989-01-01; the
    batch's own update time does not count.
    """
    parts = ["line_updated_at", "account_updated_at", "payout_updated_at", "invoice_updated_at",
             "partic_updated_at"]
    change = F.greatest(*[minute_or_default(F.col(c), NO_CHANGE_TIME) for c in parts])
    return rows.withColumn("change_time", change).withColumn("performed_year", F.year("performed_at"))


def changed_rows(rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Rows whose change time is in the window, for procedures from 2025 on.

    Reversal values that are NULL read as 0, as incremental loads report them.
    """
    rows = with_change_time(rows)
    return (
        rows.filter(within(F.col("change_time"), settings.window_start, settings.window_end))
        .filter(F.col("performed_year") >= CHANGED_SINCE_YEAR)
        .withColumn("reversal_value", F.coalesce(F.col("reversal_value"), zero_money()))
    )
