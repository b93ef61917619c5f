"""Time expressions, all aligned to the epoch and independent of time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SECONDS = {"seconds": 1, "minutes": 60, "hours": 3600}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_micros(interval: str) -> int:
    """Microseconds in an interval such as ``"2 minutes"``."""
    n, unit = interval.split()
    return int(n) * _UNIT_SECONDS[unit.rstrip("s") + "s"] * 1_000_000


def from_epoch(c: str | Column, unit: str = "seconds") -> Column:
    """Epoch seconds or minutes to a timestamp, multiplied in 64 bits."""
    return F.timestamp_seconds(_col(c).cast("bigint") * F.lit(_UNIT_SECONDS[unit]))


def floor_to(c: str | Column, micros: int) -> Column:
    """Truncate a timestamp down to a multiple of ``micros`` since the epoch."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def hour_start(c: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return floor_to(c, 3_600_000_000)


def to_second(c: str | Column) -> Column:
    """Drop the fraction of a second (rounding down, also before 1970)."""
    return floor_to(c, 1_000_000)


def bucket(c: str | Column, n: int) -> Column:
    """A join key derived as the value modulo ``n``, as an integer."""
    return F.pmod(_col(c), F.lit(n)).cast("int")


def processing_time() -> Column:
    """The processing time of the query; constant within a micro-batch."""
    return F.current_timestamp()


def defined_at() -> Column:
    """The time the expression was built, as a constant (not re-read per batch)."""
    import datetime as dt

    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
