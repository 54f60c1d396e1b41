"""Column expressions for event times, event kinds and speeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event kinds at equal time are taken in this order: an accident opening, a ride
# starting, a ride ending, an accident clearing.
RANK_OPEN, RANK_START, RANK_END, RANK_CLEAR = 0, 1, 2, 3
N_RANKS = 4


def ts_us(ts: str | Column = "ts") -> Column:
    """Event time in microseconds since the epoch."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def ride_rank(is_start: str = "is_start") -> Column:
    return F.when(F.col(is_start), F.lit(RANK_START)).otherwise(F.lit(RANK_END))


def accident_rank(is_cleared: str = "is_cleared") -> Column:
    return F.when(F.col(is_cleared), F.lit(RANK_CLEAR)).otherwise(F.lit(RANK_OPEN))


def event_ord(ts: str | Column, rank: Column) -> Column:
    """One long that orders rides against accidents: time first, then kind."""
    return ts_us(ts) * N_RANKS + rank


def duration_ms(start_ts: str, end_ts: str) -> Column:
    return F.unix_millis(F.col(end_ts)) - F.unix_millis(F.col(start_ts))


def avg_speed(distance: str = "travel_distance", start_ts: str = "start_ts",
              end_ts: str = "end_ts") -> Column:
    """Distance per hour: distance / duration in ms * 3,600,000.

    NULL when the distance is NULL or the duration is zero; a negative distance
    or duration gives a negative speed.
    """
    dur = duration_ms(start_ts, end_ts)
    return F.when(dur != 0, F.col(distance) / dur.cast("double") * F.lit(3_600_000.0))


def ride_ord() -> Column:
    """Order value of a ride event: time, then START before END."""
    return event_ord("ts", ride_rank())


def ride_fields_of_ord(o: Column) -> dict[str, Column]:
    """What a ride order value determines: kind, time in microseconds, time."""
    rank = F.pmod(o, F.lit(N_RANKS))  # also of times before 1970
    t_us = F.call_function("div", o - rank, F.lit(N_RANKS).cast("long"))
    return {"is_start": rank == RANK_START, "t_us": t_us,
            "ts": F.timestamp_micros(t_us)}
