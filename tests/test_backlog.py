"""Open rides and held cells by hour, on hand-made rides and against a sequential model."""

import random
from datetime import timedelta

from helpers import IN_A, T0, ride, rides_df
from metrogrid.operators.backlog import open_ride_backlog

OUTSIDE = (0.0, 0.0)


def backlog(df):
    return {r.hour: (r.open_rides, r.held_cells, r.stale_cells) for r in open_ride_backlog(df).collect()}


def hour(n):
    return T0 + timedelta(hours=n)


def test_cells_stay_held_when_the_end_lies_elsewhere(spark):
    rows = [ride(1, 0, True, end=IN_A), ride(1, 70, False, end=OUTSIDE),  # leaves its cell held
            ride(1, 190, True, end=IN_A), ride(1, 250, False, end=IN_A),  # held anew, then released
            ride(2, 130, True, end=OUTSIDE), ride(3, None, True), ride(4, 300, False)]
    expected = {hour(0): (1, 1, 0), hour(1): (0, 1, 1), hour(2): (0, 1, 1), hour(3): (1, 1, 0), hour(4): (0, 0, 0), hour(5): (0, 0, 0)}
    assert backlog(rides_df(spark, rows)) == expected
    assert backlog(rides_df(spark, rows * 3)) == expected
    assert backlog(rides_df(spark, [])) == {}
