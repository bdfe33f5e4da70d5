"""Event-time arithmetic on epoch milliseconds.

Windows are epoch-aligned and half-open, so the start of the window holding an
instant is a pure integer computation; nothing here reads the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP, rounded down."""
    return F.unix_millis(_col(ts))


def floor_ms(ms, size_ms: int) -> Column:
    """Start, in epoch ms, of the ``size_ms`` window holding ``ms`` (exact for negatives)."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(size_ms).cast("long"))


def fits_timestamp(ms) -> Column:
    """Whether a TIMESTAMP can hold the instant and the start of its day; NULL for NULL."""
    most = (2**63 - 1) // 1000
    return _col(ms).between(-most + DAY_MS, most)


def ms_to_timestamp(ms) -> Column:
    """A TIMESTAMP instant from epoch milliseconds."""
    return F.timestamp_millis(_col(ms))


def utc_date_of_ms(ms) -> Column:
    """The UTC calendar date of an epoch-ms instant."""
    day_start = floor_ms(ms, DAY_MS)
    return F.date_from_unix_date((day_start / F.lit(DAY_MS)).cast("int"))


def utc_date_of_timestamp(ts) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return utc_date_of_ms(epoch_ms(ts))
