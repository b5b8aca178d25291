"""Run parameters of a study, with the detector's published defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class StudyConfig:
    """Parameters shared by detection, enrichment and log extraction.

    start and end bound order_ts as the half-open range [start, end).
    """

    start: dt.date = dt.date(2021, 1, 1)
    end: dt.date = dt.date(2023, 1, 1)
    # Minute boundaries allowed from order to cancellation and from cancellation to reorder.
    retract_limit: int = 10
    reorder_limit: int = 10
    # Eligible order mode and the free-text order type that is excluded.
    order_mode: str = "Standard"
    excluded_desc: str = "NURSING COMMUNICATION"
    # Edit action code of a cancellation and staff record type of background accounts.
    cancel_action: int = 4
    background_record_type: int = 6
    # Audit-log window around each reorder.
    log_days_before: int = 30
    log_hours_after: int = 12
    # Planning estimate of audit-log rows per event.
    log_rows_per_event: int = 15000
    # Orders that one slice of the by-id look-ahead holds on average (bounds task size).
    slice_rows: int = 10_000

    def with_range(self, start: dt.date, end: dt.date) -> "StudyConfig":
        return replace(self, start=start, end=end)

    def with_limits(self, retract_limit: int, reorder_limit: int) -> "StudyConfig":
        return replace(self, retract_limit=retract_limit, reorder_limit=reorder_limit)
