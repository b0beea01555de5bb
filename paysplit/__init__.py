"""paysplit: physician payout forecasting and denial analysis on Spark.

The library reads hospital billing tables (procedure lines, payouts, payout
batches, accounts, encounters, people, payout criteria and shares, insurer
returns, audits and code tables), assembles billed production by performer,
matches each row to its payout criterion, splits it among the rule's
beneficiaries, prices it, and lands the results through batch, incremental or
streaming loads.  Every operator is a ``DataFrame -> DataFrame`` function so a
whole run compiles to one Catalyst plan.
"""

from paysplit.settings import RunSettings

__all__ = ["RunSettings"]
