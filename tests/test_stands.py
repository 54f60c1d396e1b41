"""Taxi stands: what is promised about counts, distances and cost, recomputed by numpy."""

import os

import numpy as np
import pytest

from helpers import IN_A, IN_B, ride, rides_df
from metrogrid.operators.cleansing import rides_in_area
from metrogrid.operators.stands import taxi_stand_sites
from metrogrid.sources.tables import read_ride_events

KM = np.array([84.4, 111.2])


def check(events, sites):
    pickups = np.array([(r.start_lon, r.start_lat) for r in rides_in_area(events).where("is_start").collect()]) * KM
    stands = taxi_stand_sites(events, sites).orderBy("site_id").collect()
    assert [s.site_id for s in stands] == list(range(1, min(sites, len(np.unique(pickups, axis=0))) + 1))
    places = np.array([(s.lon, s.lat) for s in stands]) * KM
    squares = ((pickups[:, None] - places) ** 2).sum(axis=2)
    nearest, cost = squares.argmin(axis=1), squares.min(axis=1).sum()
    assert sum(s.pickups for s in stands) == len(pickups)
    for i, stand in enumerate(stands):
        own = nearest == i
        assert stand.pickups == own.sum() > 0
        assert stand.mean_km == pytest.approx(np.sqrt(squares[own, i]).mean(), abs=1e-6)
    moved = np.array([pickups[nearest == i].mean(axis=0) for i in range(len(stands))])
    assert ((pickups - moved[nearest]) ** 2).sum() >= 0.99 * cost - 1e-9
    assert cost <= 3 / sites * ((pickups - pickups.mean(axis=0)) ** 2).sum() + 1e-9


@pytest.mark.parametrize("scale,sites", [("sf0.01", 50), ("sf0.001", 7), ("sf0.001", 1)])
def test_stands_of_the_city(spark, data_root, scale, sites):
    check(read_ride_events(spark, os.path.join(data_root, scale, "ride_events.parquet")), sites)


def test_few_distinct_pickups(spark):
    rows = [ride(1, 0, True, IN_A)] * 5 + [ride(2, None, True, IN_B), ride(3, 0, False), ride(4, 0, True, (0.0, 0.0))]
    check(rides_df(spark, rows), 4)
    check(rides_df(spark, rows), 2)
    assert taxi_stand_sites(rides_df(spark, []), 4).count() == 0


def test_crowded_square_still_gives_all_stands(spark):
    """All pickups in one small square, fewer squares than stands."""
    check(rides_df(spark, [ride(i, 0, True, (-73.99 + i * 1e-6, 40.75)) for i in range(60)]), 12)
