"""Payout pricing by calculation mode.

All arithmetic is exact decimal and each mode's amount is rounded half-even to
cents once.  Percentages are 100 = whole, so they are scaled by the decimal
literal 0.01 rather than divided, and kept to their four decimals: a wider type
would make Spark cut the product's last digits before the rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pct(rate: Column) -> Column:
    return (rate * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(5,4)")


def payout_amount(mode: Column, share_pct: Column, quantity: Column, proc_value: Column,
                  physician_value: Column, participant_value: Column, anaesthetist_value: Column,
                  materials_value: Column, assistants_value: Column, operating_cost_value: Column,
                  rate_procedure: Column, rate_physician: Column, rate_anaesthetist: Column,
                  rate_materials: Column, rate_assistants: Column, rate_operating_cost: Column,
                  fixed_value: Column, special_unit_value: Column, truncate: bool = True) -> Column:
    """Forecast amount of one share row in cents.

    P: as K when the procedure rate is not 0, else share times the sum of
    component value times rate over physician, anaesthetist, materials,
    assistants and operating cost (the physician value is the participant's
    when positive; the physician rate is truncated to an integer).  V: fixed
    value times quantity times share.  K: procedure value times procedure
    rate times share.  U: minus fixed value times quantity, for every share.
    R: integer part of the special unit value times quantity times share.
    NULL mode: 0.  Any NULL operand gives NULL.  Other modes give NULL too;
    callers reject those rows before pricing.
    """
    share = _pct(share_pct)
    phys_rate = rate_physician.cast("int").cast("decimal(5,2)") if truncate else rate_physician
    unit = special_unit_value.cast("bigint").cast("decimal(15,2)") if truncate else special_unit_value
    phys_value = F.when(participant_value > 0, participant_value).otherwise(physician_value)
    by_procedure = proc_value * _pct(rate_procedure) * share
    components = (
        phys_value * _pct(phys_rate) + anaesthetist_value * _pct(rate_anaesthetist)
        + materials_value * _pct(rate_materials) + assistants_value * _pct(rate_assistants)
        + operating_cost_value * _pct(rate_operating_cost)
    )
    return (
        F.when(mode.isNull(), round_cents(F.lit(0)))
        .when(mode == "P", F.when(rate_procedure != 0, round_cents(by_procedure)).otherwise(
            round_cents(components * share)))
        .when(mode == "V", round_cents(fixed_value * quantity * share))
        .when(mode == "K", round_cents(by_procedure))
        .when(mode == "U", round_cents(-(fixed_value * quantity)))
        .when(mode == "R", round_cents(unit * quantity * share))
    )


def round_cents(amount: Column) -> Column:
    """Half-even rounding to cents as decimal(15,2)."""
    return F.bround(amount, 2).cast("decimal(15,2)")


def priced_amount(truncate: bool = True) -> Column:
    """``payout_amount`` over the standard column names."""
    c = F.col
    return payout_amount(
        c("calc_mode"), c("share_pct"), c("quantity"), c("proc_value"), c("physician_value"),
        c("participant_value"), c("anaesthetist_value"), c("materials_value"), c("assistants_value"),
        c("operating_cost_value"), c("rate_procedure"), c("rate_physician"), c("rate_anaesthetist"),
        c("rate_materials"), c("rate_assistants"), c("rate_operating_cost"), c("fixed_value"),
        c("special_unit_value"), truncate,
    )


def billed_payout(payout_value: Column) -> Column:
    """The payout actually billed for a row: its payout value, 0 when there is none."""
    return F.coalesce(payout_value, F.lit(0).cast("decimal(15,2)"))
