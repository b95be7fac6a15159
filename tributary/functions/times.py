"""Time conversions between timestamps, epoch milliseconds and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(ts))


def millis_to_text(ms: Column | str, zone: str = "UTC") -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` wall time in ``zone``.

    The fraction of a second is dropped, so 1700000000999 gives
    ``2023-11-14 22:13:20`` in UTC, whatever the session time zone is.
    """
    local = F.timestamp_millis(_col(ms)).cast("timestamp_ntz")
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), local)
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


def processing_time() -> Column:
    """The micro-batch's start time, one value per batch, for stamping rows."""
    return F.current_timestamp()
