"""Run schedules for the refresh jobs."""

from collections.abc import Sequence
from datetime import datetime

# Default run times that the refresh jobs use to replay the load history.
ROUTINE_RUNS = (datetime(2026, 1, 1), datetime(2026, 3, 1), datetime(2026, 5, 1))
LEGACY_RUNS = (datetime(2026, 2, 1), datetime(2026, 5, 1))


def with_load_cutoffs(
    run_times: Sequence[datetime],
) -> list[tuple[datetime, datetime | None]]:
    """Pair each run time with its exclusive load-time cutoff. The last run has no cutoff, so it reads all rows."""
    return list(zip(run_times, [*run_times[:-1], None]))
