"""Structured Streaming jobs that keep stored tables current from the fact streams."""

from almanac.streaming.jobs import (
    StreamTarget,
    deduplicate_payments,
    divert_late_rentals,
    maintain_current_rentals,
    maintain_daily_revenue,
    maintain_hourly_rentals,
    maintain_settlements,
    read_late_rows,
    read_overdue_alerts,
    read_settlements,
    record_rental_events,
    watch_overdue_rentals,
)

__all__ = [
    "StreamTarget",
    "deduplicate_payments",
    "divert_late_rentals",
    "maintain_current_rentals",
    "maintain_daily_revenue",
    "maintain_hourly_rentals",
    "maintain_settlements",
    "read_late_rows",
    "read_overdue_alerts",
    "read_settlements",
    "record_rental_events",
    "watch_overdue_rentals",
]
