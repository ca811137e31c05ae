"""Run parameters shared by the warehouse models."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class RunParams:
    """Frozen parameters of one warehouse build.

    as_of:                reporting cut-off (business date) of the build.
    payment_lookback_days: arrival-time overlap re-read by incremental loads.
    report_start:         first month of the monthly reports.
    credible_premium:     trailing earned premium from which a loss ratio is
                          considered credible.
    history_start / history_end: range of month-end snapshots of the policy
                          history.
    processed_at:         processing timestamp stamped on loaded facts; passed
                          in so that rebuilds are repeatable.
    """

    as_of: dt.date = dt.date(2025, 12, 31)
    payment_lookback_days: int = 3
    report_start: dt.date = dt.date(2024, 1, 1)
    credible_premium: Decimal = Decimal("25000")
    history_start: dt.date = dt.date(2024, 1, 31)
    history_end: dt.date = dt.date(2025, 12, 31)
    processed_at: dt.datetime = dt.datetime(2026, 1, 1)

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)


DEFAULT_PARAMS = RunParams()
