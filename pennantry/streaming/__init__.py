"""Streaming jobs that update tables incrementally as scores arrive.

Each job reads ``<source>/<table>.parquet`` as a file stream, persists its result in ``output`` and
resumes from there on restart. By default it processes the available files, stops, and returns the
stored result; see ``Pace`` to run indefinitely. Facts are joined with the schedule, teams and
players as of processing time, so those tables must be loaded first.
"""

from pennantry.streaming.feed import Pace
from pennantry.streaming.monitoring import (
    stream_complete_weeks,
    stream_correction_alerts,
    stream_load_sessions,
)
from pennantry.streaming.scoreboards import (
    stream_live_scores,
    stream_luck_standings,
    stream_top_performers,
)

__all__ = [
    "Pace",
    "stream_complete_weeks",
    "stream_correction_alerts",
    "stream_live_scores",
    "stream_load_sessions",
    "stream_luck_standings",
    "stream_top_performers",
]
