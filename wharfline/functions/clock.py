"""Load-clock arithmetic.

Load times are wall-clock times (timestamp_ntz) at a fixed UTC offset.  The
conversion works on epoch microseconds, so it does not depend on the session
time zone of whoever runs the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharfline.schemas import LOAD_CLOCK_OFFSET_HOURS

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def wall_micros(ts: Column, offset_hours: int = LOAD_CLOCK_OFFSET_HOURS) -> Column:
    """Epoch microseconds of an instant's wall-clock reading at a UTC offset."""
    return F.unix_micros(ts) + F.lit(offset_hours * _MICROS_PER_HOUR)


def ntz_from_micros(micros: Column) -> Column:
    """timestamp_ntz whose wall-clock reading is the given epoch microseconds."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def wall_time(ts: Column, offset_hours: int = LOAD_CLOCK_OFFSET_HOURS) -> Column:
    """The instant ``ts`` as wall-clock time at UTC+offset_hours."""
    return ntz_from_micros(wall_micros(ts, offset_hours))


def zone_time(ts: Column, zone: str) -> Column:
    """The instant ``ts`` as wall-clock time in a named zone, whatever its offset ('Asia/Kolkata' is at +5:30)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz_from_micros(F.unix_micros(ts)))


def instant_of(wall: Column, offset_hours: int = LOAD_CLOCK_OFFSET_HOURS) -> Column:
    """The instant at which a clock at UTC+offset_hours shows ``wall`` (a timestamp_ntz)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall) - F.lit(offset_hours * _MICROS_PER_HOUR))


def wall_date(ts: Column, offset_hours: int = LOAD_CLOCK_OFFSET_HOURS) -> Column:
    """Calendar date of the instant ``ts`` at UTC+offset_hours."""
    return F.to_date(wall_time(ts, offset_hours))


def cycle_of(ts: Column, offset_hours: int = LOAD_CLOCK_OFFSET_HOURS) -> Column:
    """Load cycle of an arrival: its wall time truncated to the minute, plus one minute.

    The scheduler runs once a minute, so anything that lands during a minute is
    picked up by the run at the start of the next one.
    """
    m = wall_micros(ts, offset_hours)
    return ntz_from_micros(m - F.pmod(m, F.lit(_MICROS_PER_MINUTE)) + F.lit(_MICROS_PER_MINUTE))


def coming_cycle(offset_hours: int = LOAD_CLOCK_OFFSET_HOURS) -> dt.datetime:
    """The load cycle that picks up what lands now, as wall time."""
    wall = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, second=0, microsecond=0)
    return wall + dt.timedelta(hours=offset_hours, minutes=1)


def ntz_literal(value: str) -> Column:
    """A timestamp_ntz literal from 'yyyy-MM-dd HH:mm:ss' text."""
    return F.to_timestamp_ntz(F.lit(value))


def instant_literal(wall: str, offset_hours: int = LOAD_CLOCK_OFFSET_HOURS) -> Column:
    """The instant whose wall time at UTC+offset_hours is ``wall``."""
    micros = F.unix_micros(F.to_timestamp(F.lit(wall + f"+{offset_hours:02d}:00"), "yyyy-MM-dd HH:mm:ssXXX"))
    return F.timestamp_micros(micros)


def ntz_value(value) -> Column:
    """A timestamp_ntz literal from a Python datetime, read as wall time (no zone conversion)."""
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))
