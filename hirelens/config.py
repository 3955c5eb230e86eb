"""Values the recruiting logic depends on, gathered in one frozen object.

Nothing in the library reads the clock: ``as_of`` is always passed in, with
the default below for reports.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Event type names (lookup kind EventType) with a fixed meaning.
    role_change_type: str = "Role Change"
    ai_sourced_type: str = "AI Sourced"
    evaluation_type: str = "Evaluation"
    profile_view_type: str = "Linkedin Visited Profile"
    # Content text that marks a deleted event.
    delete_marker: str = "[removed]"
    # Date floors of the published JSON bundle and the recent-jobs mart.
    bundle_floor: dt.date = dt.date(2025, 1, 1)
    jobs_created_since: dt.date = dt.date(2024, 1, 1)
    jobs_active_since: dt.date = dt.date(2025, 1, 1)
    recent_event_days: int = 90
    # Default report date.
    as_of: dt.date = dt.date(2026, 7, 15)
    # Pipeline health thresholds: red when screens >= idle_screens without a
    # hire, or when screens exceed screens_per_hire per hire.
    idle_screens: int = 25
    screens_per_hire: int = 32
    # Fill-rate colour bands, highest first: (lower bound, band).
    fill_bands: tuple = ((120, "green"), (100, "light green"), (75, "yellow"), (50, "orange"))
    fill_band_default: str = "red"
    # The six funnel steps, in display order.
    funnel_steps: tuple = (
        "Contacted", "Positive Response", "Recruiter Screen", "Interview", "Offer", "Hired",
    )
    # A side is broadcast only when its counted row number is at most this.
    broadcast_max_rows: int = 2_000_000
    # Full-extract floor: rows at or before it are out of scope.
    extract_floor: str = "2025-01-01T00:00:00.000Z"
    # First month of the recruiter activity chart.
    monthly_since: str = "2025-01"
    activity_top_k: int = 8
    top_k: int = 10
    # Caps of the newest-records extract: applications and people, then outreach messages.
    newest_n: int = 50_000
    newest_messages_n: int = 10_000
    # People without activity for so many months are forgotten.
    retention_months: int = 24


DEFAULT_SETTINGS = Settings()
