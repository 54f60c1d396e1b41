"""Pickup hot spots: neighbours at the edges, repeated rows, and tables without pickups."""

import pytest

from helpers import IN_A, T0, ride, rides_df
from metrogrid.operators.hotspots import pickup_hotspots


def test_corner_box_and_repeated_rows(spark):
    rows = [ride(1, 0, True, start=(-74.30, 40.45)), ride(2, 0, True), ride(3, 5, True), ride(4, 130, True), ride(5, 0, False)]
    once = {(r.hour, r.cell_id): r for r in pickup_hotspots(rides_df(spark, rows)).collect()}
    twice = {(r.hour, r.cell_id): r for r in pickup_hotspots(rides_df(spark, rows * 2)).collect()}
    corner = [key for key in once if key[1] in (0, 1, 300, 301)]
    assert len(corner) == 8 and len(once) == 8 + 27
    assert (once[T0, 0].pickups, once[T0, 0].nearby, once[T0, 1].pickups) == (1, 1, 0)
    assert max(r.nearby for r in once.values()) == 3
    assert once.keys() == twice.keys()
    assert all(twice[key].z_score == pytest.approx(r.z_score) and twice[key].nearby == 2 * r.nearby for key, r in once.items())


def test_no_pickups(spark):
    assert pickup_hotspots(rides_df(spark, [ride(1, 0, False, start=IN_A), ride(2, None, True)])).count() == 0
