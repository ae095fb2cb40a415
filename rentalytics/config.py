"""Run configuration shared by every report."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime

# Booking statuses that make a reservation revision count as a booking.
BOOKABLE_STATUSES = ("CONFIRMED", "INUSE", "RETURNED")

# Every status spelling the booking system itself writes.
CANONICAL_STATUSES = ("CONFIRMED", "INUSE", "RETURNED", "CANCELED", "DELETED", "PENDING")

# Statuses that take a reservation out of the monthly reserved time.
NOT_RESERVED_STATUSES = ("DELETED", "CANCELED")

# Default recoding of issue-tracker statuses for the weekly status report.
DEFAULT_STATUS_MAP = {
    "Closed": "Done",
    "Done": "Done",
    "Backlog": "Backlog",
    "Customer Review": "Awaition confrimation",
    "Clarification Required": "In review",
    "New": "In review",
    "Under Review": "In review",
    "Vendor in progress": "In development(Vendor)",
    "In Progress (Core)": "In development(Core)",
}


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one reporting run.

    ``as_of`` fixes the reported periods: the last complete Monday-Sunday week
    before the week of ``as_of`` and the calendar month before its month.
    ``profile`` is ``"default"`` or ``"regional"``; the regional profile uses
    other middle duration edges, drops deleted vehicles and collapses repeated
    vehicle assignments.
    """

    as_of: date = date(2023, 11, 15)
    run_date: date | None = None
    cutover: datetime = datetime(2020, 9, 20, 22, 0, 0)
    fleet_floor: datetime = datetime(2020, 1, 1, 0, 0, 0)
    excluded_sites: tuple[str, ...] = ("Test",)
    bookable_statuses: tuple[str, ...] = BOOKABLE_STATUSES
    profile: str = "default"
    status_map: dict = field(default_factory=lambda: dict(DEFAULT_STATUS_MAP))
    reporter_map: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.profile not in ("default", "regional"):
            raise ValueError(f"unknown profile {self.profile!r}")

    @property
    def report_date(self) -> date:
        """Date the outputs of the run are published under."""
        return self.run_date or self.as_of

    @property
    def regional(self) -> bool:
        return self.profile == "regional"

    @property
    def duration_edges(self) -> tuple[int, int, int]:
        """Lower day edges of the 1-month, 1-3-month and over-3-month buckets."""
        return (7, 29, 90) if self.regional else (7, 30, 90)

    def with_profile(self, profile: str) -> "ReportConfig":
        return replace(self, profile=profile)

    def __hash__(self):
        return hash((self.as_of, self.run_date, self.cutover, self.fleet_floor,
                     self.excluded_sites, self.bookable_statuses, self.profile,
                     tuple(sorted(self.status_map.items())),
                     tuple(sorted(self.reporter_map.items()))))
