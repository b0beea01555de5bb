"""Run parameters shared by the operators.

Operators never read the clock or the environment: every time-dependent choice
(load window, the instant shares are judged active, the roster delivery) is an
explicit field here, so a run can be replayed exactly.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# Exclusion lists of the payout eligibility rules.
EXCLUDED_FEE_CODES = (72, 73, 74)
EXCLUDED_PROC_TYPES = (85,)
EXCLUDED_SECTORS = (30,)
EXCLUDED_SPECIALTIES = (101, 102, 108)
EXCLUDED_PROC_CODES = (10104020,)

# Batch item types that do not signal an internal denial.
NON_DENIAL_ITEM_TYPES = (15, 16, 31)

# Insurer returns older than this never count as the latest return.
RETURNS_SINCE = dt.datetime(2024, 1, 1)

# Incremental loads only consider procedures performed from this year on.
CHANGED_SINCE_YEAR = 2025

# A missing update time counts as this instant when computing change times.
NO_CHANGE_TIME = dt.datetime(1989, 1, 1)

# Default first day of a full load and the re-read overlap of incremental loads.
FULL_LOAD_START = dt.datetime(2025, 11, 1)
INCREMENTAL_OVERLAP = dt.timedelta(minutes=5)


@dataclasses.dataclass(frozen=True)
class RunSettings:
    """Parameters of one forecast or ledger run.

    window_start, window_end: inclusive bounds on the procedure (or denial) time.
    as_of: the instant at which shares are judged active.
    delivery_id: the roster delivery whose physicians are forecast; ``None``
        takes the physicians of every delivery.
    institution: stamped on landed rows.
    """

    window_start: dt.datetime = dt.datetime(2024, 1, 1)
    window_end: dt.datetime = dt.datetime(2026, 12, 31, 23, 59, 59)
    as_of: dt.datetime = dt.datetime(2026, 1, 1)
    delivery_id: int | None = None
    institution: str = "default"
    excluded_fee_codes: tuple = EXCLUDED_FEE_CODES
    excluded_proc_types: tuple = EXCLUDED_PROC_TYPES
    excluded_sectors: tuple = EXCLUDED_SECTORS
    excluded_specialties: tuple = EXCLUDED_SPECIALTIES
    excluded_proc_codes: tuple = EXCLUDED_PROC_CODES

    def with_window(self, start: dt.datetime, end: dt.datetime) -> "RunSettings":
        return dataclasses.replace(self, window_start=start, window_end=end)


DEFAULT_SETTINGS = RunSettings()
