"""Builders for small hand-made inputs."""

from datetime import datetime, timedelta

from metrogrid.schemas import ACCIDENT_EVENT, RIDE_EVENT

# Naive datetimes are UTC: the test process runs with TZ=UTC.
T0 = datetime(2026, 3, 2, 8, 0)
# A pickup and drop-off well inside the city box, a few cells apart.
IN_A = (-73.99, 40.75)
IN_B = (-73.97, 40.76)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def ride(ride_id, minute, is_start, start=IN_A, end=IN_B, passengers=1, distance=None):
    return (ride_id, None if minute is None else at(minute), is_start, start[0], start[1],
            end[0], end[1], passengers, distance)


def accident(accident_id, minute, is_cleared, place=IN_A):
    return (accident_id, None if minute is None else at(minute), place[0], place[1], is_cleared)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, RIDE_EVENT)


def accidents_df(spark, rows):
    return spark.createDataFrame(rows, ACCIDENT_EVENT)
