"""The run clock, passed to every run as an argument so that runs are reproducible."""

from datetime import datetime, timedelta

# Default run time in UTC: the 2024 year-end close.
DEFAULT_CLOCK = datetime(2025, 2, 1)

# Initial watermark for an empty target table.
MIN_TIMESTAMP = datetime(1900, 1, 1)

# Fact rows are timestamped in the warehouse's local time, which has a fixed UTC offset (no DST).
LOCAL_OFFSET = timedelta(hours=3)


def get_load_timestamp(clock: datetime) -> datetime:
    """Return the ``loaddate`` for fact rows written by a run at ``clock``."""
    return clock + LOCAL_OFFSET
