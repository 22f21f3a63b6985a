"""Epoch-millisecond arithmetic done exactly in 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdpulse.schemas import MAX_EVENT_MS, MIN_EVENT_MS


def floor_to(ms: Column, length_ms: int) -> Column:
    """Start of the ``length_ms`` bucket holding ``ms``, flooring negatives."""
    return ms - F.pmod(ms, F.lit(int(length_ms)))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (an instant), rounded down."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def epoch_ms_of_utc_wall_clock(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC, whatever the session zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts_ntz)
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def guarded_event_ms(client_ms: Column) -> Column:
    """The client time as event time, or null when no timestamp can hold it."""
    return F.when(client_ms.between(MIN_EVENT_MS, MAX_EVENT_MS), client_ms)
