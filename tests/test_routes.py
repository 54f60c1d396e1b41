"""Route cells: hand-made segments and an exact brute force on random ones."""

import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from metrogrid.functions.events import ride_fields_of_ord, ride_ord

from helpers import IN_A, IN_B, rides_df

SIDE, COLS = 2000, 300


def lonlat(x, y):
    return ((x - 74_300_000) / 1e6, (y + 40_450_000) / 1e6)


def brute_force_cells(a, b):
    """Cells whose half-open square holds a point of the closed segment a-b."""
    (ax, ay), (bx, by) = a, b
    out = set()
    for col in range(min(ax, bx) // SIDE, max(ax, bx) // SIDE + 1):
        for row in range(min(ay, by) // SIDE, max(ay, by) // SIDE + 1):
            lo, lo_closed, hi, hi_closed = Fraction(0), True, Fraction(1), True
            ok = True
            for p, d, c0 in ((ax, bx - ax, col * SIDE), (ay, by - ay, row * SIDE)):
                c1 = c0 + SIDE
                if d == 0:
                    ok &= c0 <= p < c1
                    continue
                t0, t1 = Fraction(c0 - p, d), Fraction(c1 - p, d)
                if d > 0:   # t >= t0 (closed), t < t1 (open)
                    bounds = ((t0, True), (t1, False))
                else:       # t <= t0 (closed), t > t1 (open)
                    bounds = ((t1, False), (t0, True))
                (l, lc), (h, hc) = bounds
                if l > lo or (l == lo and not lc):
                    lo, lo_closed = l, lc
                if h < hi or (h == hi and not hc):
                    hi, hi_closed = h, hc
            if ok and (lo < hi or (lo == hi and lo_closed and hi_closed)):
                out.add(row * COLS + col)
    return sorted(out)


def test_order_values_before_1970(spark):
    rows = rides_df(spark, [(1, datetime(1969, 12, 31, 23, 59, 59, 7), kind, *IN_A, *IN_B, 1, None) for kind in (True, False)])
    fields = ride_fields_of_ord(ride_ord())
    assert rows.where((fields["is_start"] == F.col("is_start")) & (fields["ts"] == F.col("ts"))).count() == 2
