"""Day arithmetic for trailing windows, retention and time zones.

A window of ``N`` days ending at run date ``T`` holds day ``d`` when ``T-N <= d < T``
("default" bounds, N complete days) or, with ``bounds="strict"``, when ``T-N < d < T``.
Both exclude the run date itself, which is still being written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDS = ("default", "strict")


def check_bounds(bounds: str) -> str:
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}, got {bounds!r}")
    return bounds


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_in_days(day, as_of) -> Column:
    """Whole days from ``day`` to the run date: 1 for the day before it, 0 for the run date.

    ``as_of`` is a date, or a Column when each row carries its own run date.
    """
    run = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.datediff(run, _col(day))


def in_trailing_window(day, as_of: dt.date, days: int, bounds: str = "default") -> Column:
    """Predicate: ``day`` is inside the ``days``-long window that ends before ``as_of``.

    Written as a plain range on the day column so that it prunes partitions and pushes down
    into Parquet scans.
    """
    check_bounds(bounds)
    d = _col(day)
    start = as_of - dt.timedelta(days=days)
    lower = d >= F.lit(start) if bounds == "default" else d > F.lit(start)
    return lower & (d < F.lit(as_of))


def windows_containing(day, as_of, windows, bounds: str = "default") -> Column:
    """Array of the window lengths whose window holds ``day`` (empty when none does).

    Every window ends at the run date, so a day of age ``a`` is in window ``N`` exactly when
    ``a <= N`` (``a < N`` for strict bounds).  Exploding this array tags a row only with the
    windows it belongs to, without a join against a window table.
    """
    check_bounds(bounds)
    age = age_in_days(day, as_of)
    arr = F.array(*[F.lit(int(n)) for n in windows])
    if bounds == "default":
        return F.filter(arr, lambda n: (age >= 1) & (n >= age))
    return F.filter(arr, lambda n: (age >= 1) & (n > age))


def utc_midnight(day) -> Column:
    """00:00 UTC of a date, as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86400))


def local_date(ts, zone) -> Column:
    """Calendar date of the instant ``ts`` in the IANA zone ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that instant
    (daylight saving and half-hour offsets included); the date is then read from the raw
    microseconds so that the session time zone plays no part.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), _col(zone)))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000_000)).cast("int"))
