"""Clocks, wall times and time zones.

Stored instants are ``timestamp`` (UTC); local hours are ``timestamp_ntz``
wall-clock values.  The conversions here give the same answer whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the municipal forecasts and of the load audit stamps.
MEXICO_CITY = "America/Mexico_City"

# Fixed offset the run log applies to task times: five hours behind UTC.
RUN_LOG_SHIFT_HOURS = 5

# Layout of a run-hour label, e.g. 2023-09-05T12.
RUN_HOUR_FORMAT = "yyyy-MM-dd'T'HH"


def wall_literal(value) -> Column:
    """A wall-clock literal (``timestamp_ntz``) from a naive ``datetime``.

    A plain ``lit(datetime)`` becomes a zoned ``timestamp`` read in the local
    zone of the Python process, which would shift local hours whenever that
    zone or the session's is not UTC; going through text avoids both."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_clock(instant: Column, zone: str) -> Column:
    """The wall-clock time (``timestamp_ntz``) that ``zone`` showed at ``instant``."""
    return F.convert_timezone(None, F.lit(zone), instant)


def utc_wall_clock(instant: Column) -> Column:
    return wall_clock(instant, "UTC")


def run_hour_label(instant: Column, zone: str = MEXICO_CITY) -> Column:
    """Local hour label of an instant, such as ``2023-09-05T12``."""
    return F.date_format(wall_clock(instant, zone), RUN_HOUR_FORMAT)


def audit_stamp(run_ts: Column | None = None, zone: str = MEXICO_CITY) -> Column:
    """One local wall-clock stamp for every row of a load.

    ``current_timestamp()`` is fixed once per query, so all rows of a write
    share it; pass ``run_ts`` to pin the clock (tests, replays).
    """
    return wall_clock(run_ts if run_ts is not None else F.current_timestamp(), zone)


def shifted_wall_time(instant: Column, hours: int = RUN_LOG_SHIFT_HOURS) -> Column:
    """UTC wall-clock time of ``instant`` moved back by a fixed number of hours."""
    return utc_wall_clock(instant) - F.make_dt_interval(F.lit(0), F.lit(hours))


def utc_wall_to_instant(wall: Column) -> Column:
    """Read a wall-clock value as a UTC time and return that instant, to the second."""
    return F.timestamp_seconds(F.unix_timestamp(wall))


def instant_seconds(instant: Column) -> Column:
    """Seconds since the epoch, with microsecond fraction, of a ``timestamp``."""
    return F.unix_micros(instant) / F.lit(1_000_000.0)


def day_of_month(c: Column) -> Column:
    """Day of the month of a time or date text (``dia_local::date`` then DAY)."""
    return F.dayofmonth(c.cast("date"))


def whole_hour(wall: Column) -> Column:
    """A wall-clock value cut to its hour, whatever the session's zone."""
    return wall - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(wall), F.date_part(F.lit("SECOND"), wall))
