"""Recaps and persisted snapshots of the weekly report."""

from pennantry.plans.publishing.archive import (
    recap_backfill,
    report_on_demand,
    weekly_bundle,
)
from pennantry.plans.publishing.errata import recap_errata
from pennantry.plans.publishing.recaps import league_recaps, recap_pages, recap_sections

__all__ = [
    "league_recaps",
    "recap_backfill",
    "recap_errata",
    "recap_pages",
    "recap_sections",
    "report_on_demand",
    "weekly_bundle",
]
