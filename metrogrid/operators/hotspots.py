"""Places and hours whose pickups stand out from the whole city's.

Each grid cell in each hour is a box. A box's score compares the pickups in and
around it with what as many boxes would hold if all pickups were dealt at random
(the Getis-Ord statistic), in standard deviations. Counts are combined by box
first, and only boxes with pickups are added to their neighbours, so that the work
follows the occupied boxes and not the events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.functions.events import ts_us
from metrogrid.functions.geo import CITY_GRID, GridSpec
from metrogrid.operators.popularity import ride_event_cells
from metrogrid.session import checkpoint_root

HOUR_US = 3_600_000_000


def pickup_hotspots(events: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Boxes with pickups in them or in a box at most one column, row and hour away.

    `pickups` are the box's own, `nearby` those of its neighbourhood, itself
    included. `z_score` is NULL if all boxes hold the same. All cells count in every
    hour from the first pickup to the last; repeated rows count again.
    """
    checkpoint_root(events.sparkSession)
    boxes = ride_event_cells(events, grid).where("is_start").groupBy(
        F.floor(ts_us("ts") / F.lit(HOUR_US)).alias("h"), F.floor(F.col("cell_id") / grid.n_cols).alias("r"),
        (F.col("cell_id") % grid.n_cols).cast("long").alias("c")).agg(F.count("*").alias("x")).checkpoint()
    total = boxes.agg(F.min("h").alias("first"), F.max("h").alias("last"), F.sum("x").alias("x"),
                      F.sum(F.col("x") * F.col("x")).alias("squares")).first()
    first, last = total["first"] or 0, total["last"] or 0
    n, x, squares = grid.n_cells * (last - first + 1), total["x"] or 0, total["squares"] or 0
    mean, deviation = x / n, math.sqrt(n * squares - x * x) / n

    def around(name: str, low: int, high: int) -> Column:
        return F.sequence(F.greatest(F.col(name) - 1, F.lit(low)), F.least(F.col(name) + 1, F.lit(high)))

    ends = {"h": (first, last), "r": (0, grid.n_rows - 1), "c": (0, grid.n_cols - 1)}
    spread, own, boxes_near = boxes, F.lit(True), F.lit(1)
    for name, (low, high) in ends.items():
        spread = spread.withColumn(f"to_{name}", F.explode(around(name, low, high)))
        own = own & (F.col(name) == F.col(f"to_{name}"))
        boxes_near = boxes_near * F.size(around(f"to_{name}", low, high))
    sums = spread.groupBy("to_h", "to_r", "to_c").agg(
        F.coalesce(F.sum(F.when(own, F.col("x"))), F.lit(0)).alias("pickups"), F.sum("x").alias("nearby"))
    w = boxes_near.cast("double")
    score = (F.col("nearby") - mean * w) / (deviation * F.sqrt((n * w - w * w) / max(n - 1, 1))) if deviation else F.lit(None)
    return sums.select(F.timestamp_micros(F.col("to_h") * HOUR_US).alias("hour"),
                       (F.col("to_r") * grid.n_cols + F.col("to_c")).cast("int").alias("cell_id"),
                       "pickups", "nearby", score.cast("double").alias("z_score"))
