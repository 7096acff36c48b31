"""Business parameters shared by every report and rule check.

All values are plain data so a job can be re-run with different settings without touching code.
`as_of` stands in for "now": reports never read the wall clock, so a rerun over the same tables
gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Policy:
    # Orders placed before this day are left out of most reports.
    cutoff: dt.datetime = dt.datetime(2026, 1, 1)
    # Supervisor ids whose orders are hidden from the pending list and the panel counters.
    excluded_supervisors: tuple[int, ...] = (9130,)
    # Tracking event type that means "delivered".
    delivered_event_type: int = 7
    # A new booking may be at most this many days after the invoice (or order) day.
    max_lead_days: int = 6
    # Customers allowed to book beyond `max_lead_days`.
    exempt_customers: tuple[int, ...] = (120502,)
    # Evening window, as minutes after midnight [start, end), in which create requests are refused.
    blackout_start_minute: int = 17 * 60 + 20
    blackout_end_minute: int = 20 * 60
    # Listing page sizes; anything else falls back to the first.
    page_sizes: tuple[int, ...] = (25, 50, 75, 100)
    top_reps: int = 10
    upcoming_days: int = 7
    daypart_days: int = 30
    trend_months: int = 6
    country_code: str = "55"
    min_phone_digits: int = 10
    max_phone_digits: int = 13
    code_ttl_seconds: int = 300
    # Request quotas per (address, route): (route, requests allowed, window length in minutes).
    route_quotas: tuple[tuple[str, int, int], ...] = (
        ("login", 5, 15),
        ("login_rca", 3, 10),
        ("api_kpis", 30, 1),
        ("api_graficos", 20, 1),
        ("agendamento", 10, 1),
        ("agendamento_massa", 5, 1),
    )
    # Quotas of every other route: (requests allowed, window length in minutes).
    default_quotas: tuple[tuple[int, int], ...] = ((50, 60), (200, 1440))
    # Admin phone numbers that receive login notifications, separated by white space; none disables them.
    admin_numbers: str | None = "5511900000001 5511900000002"
    # Reference time of the reports; None means "the newest booking time in the schedules table".
    as_of: dt.datetime | None = None
    status_confirmed: str = "CONFIRMADO"
    status_delivered: str = "ENTREGUE"

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)


DEFAULT_POLICY = Policy()
