"""Time slots used by the jobs: hourly error windows and 5-minute polls.

Both are tumbling slots counted from the epoch, so they are UTC slots
whatever the session time zone.  Streaming aggregations use ``F.window``
with the same widths so that watermarks apply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the dead-letter windows, in seconds.
ERROR_WINDOW_SECONDS = 3600
# Interval between two listings of the landing folders, in seconds.
POLL_INTERVAL_SECONDS = 300


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_start(ts: str | Column, seconds: int) -> Column:
    """Start of the half-open slot ``[start, start + seconds)`` holding ``ts``,
    counted from the epoch (so hours and 5-minute slots are UTC slots)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def window_start(ts: str | Column, seconds: int = ERROR_WINDOW_SECONDS) -> Column:
    """Start of the tumbling error window holding ``ts``."""
    return slot_start(ts, seconds)


def window_end(ts: str | Column, seconds: int = ERROR_WINDOW_SECONDS) -> Column:
    return slot_start(ts, seconds) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def poll_start(discovered_ts: str | Column, seconds: int = POLL_INTERVAL_SECONDS) -> Column:
    """Start of the polling slot whose listing first saw the file."""
    return slot_start(discovered_ts, seconds)


def arrival_time(arrival_ts: str | Column, discovered_ts: str | Column) -> Column:
    """When a line arrived: the relay's stamp, else the file's discovery time."""
    return F.coalesce(_col(arrival_ts), _col(discovered_ts))
