"""Epoch seconds, UTC wall clock and local wall clock in named zones.

Every conversion goes through ``TIMESTAMP_NTZ`` values, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(epoch_seconds: Column | str) -> Column:
    """UTC wall-clock time of an epoch instant."""
    return F.timestamp_add("SECOND", F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds, _epoch())


def local_wall_clock(epoch_seconds: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of an epoch instant in a named zone, daylight saving included."""
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, utc_wall_clock(epoch_seconds))


def utc_offset_seconds(epoch_seconds: Column | str, zone: Column | str) -> Column:
    """The zone's offset from UTC at that instant, in seconds."""
    return F.timestamp_diff("SECOND", utc_wall_clock(epoch_seconds), local_wall_clock(epoch_seconds, zone)).cast("int")


def local_to_epoch(local: Column | str, zone: Column | str) -> Column:
    """Epoch seconds of a local wall-clock time in a named zone.

    An ambiguous time (autumn) takes the earlier instant; a skipped time
    (spring) moves forward by the length of the gap.
    """
    z = F.col(zone) if isinstance(zone, str) else zone
    loc = F.col(local) if isinstance(local, str) else local
    return F.timestamp_diff("SECOND", _epoch(), F.convert_timezone(z, F.lit("UTC"), loc))
