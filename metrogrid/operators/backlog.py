"""How many rides, and cells of rides, are open at the end of each hour.

The alert jobs hold a ride in a cell from a START whose route crosses the cell
until the ride's next END there. An END that reports another route, or lies
outside the box, leaves cells held for ever. The backlog shows how large that
state is and how much of it is stale.

What is open at the end of an hour follows from the last event of each ride (or
ride and cell) in the hour. Rows are therefore combined by hour before anything
is put in order: no ride has more rows to sort than the data has hours. Each
change then counts once, in its hour, and running sums give the totals. Only ride
events are shuffled, never their many cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.functions.events import N_RANKS, ride_ord, ts_us
from metrogrid.functions.geo import CITY_GRID, GridSpec, ride_in_box
from metrogrid.operators.routes import gather_rides, with_route_cells

HOUR_US = 3_600_000_000
NEVER = 2**63 - 1


def _latest(condition: Column) -> Column:
    return F.max(F.when(condition, F.col("ord")))


def open_ride_backlog(events: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Per UTC hour with an event, counts at the moment when it ends.

    `open_rides`: rides with no END after their latest START. `held_cells`: pairs
    of ride and cell that the alert jobs hold open. `stale_cells`: those of them
    whose ride has had an END since its latest START in the cell. STARTs count if
    they lie in the box, ENDs wherever they lie; at equal times a START comes
    first. Events without a time are left out, and repeated rows change nothing.
    """
    timed = events.where(F.col("ts").isNotNull()).select(
        "ride_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat",
        F.floor(ts_us("ts") / F.lit(HOUR_US)).alias("hour"), ride_ord().alias("ord"))
    inside = F.coalesce(ride_in_box(grid), F.lit(False))

    ride_hours = timed.groupBy("ride_id", "hour").agg(
        _latest(F.col("is_start") & inside).alias("start"), _latest(~F.col("is_start")).alias("end"))
    by_ride = Window.partitionBy("ride_id").orderBy("hour")
    later = by_ride.rowsBetween(1, Window.unboundedFollowing)
    ride_hours = ride_hours.withColumn(
        "next_end_hour", F.min(F.when(F.col("end").isNotNull(), F.col("hour"))).over(later))
    is_open = F.col("start") > F.coalesce("end", F.lit(-2**63))
    # Hours whose only events are STARTs outside the box change nothing.
    known = F.when(F.coalesce("start", "end").isNotNull(), F.coalesce(is_open, F.lit(False)).cast("int"))
    before = F.last("_open", ignorenulls=True).over(by_ride.rowsBetween(Window.unboundedPreceding, -1))
    rides = ride_hours.withColumn("_open", known).select(
        "hour", F.coalesce(F.col("_open") - F.coalesce(before, F.lit(0)), F.lit(0)).alias("open_rides"))

    # The hour from which the cells of a START are stale if they are still held: that
    # of the ride's next END. It never decreases from one START of a ride to the next.
    route = ["start_lon", "start_lat", "end_lon", "end_lat"]
    used = timed.where(inside)
    stale_from = F.when(F.col("end") > F.col("ord"), F.col("hour")).otherwise(F.coalesce("next_end_hour", F.lit(NEVER)))
    starts = used.where("is_start").join(ride_hours.select("ride_id", "hour", "end", "next_end_hour"), ["ride_id", "hour"]).select(
        "ride_id", "ord", *route, stale_from.alias("stale_from"))
    ends = used.where("not is_start").select("ride_id", "ord", *route, F.lit(None).cast("long").alias("stale_from"))
    crossed = with_route_cells(gather_rides(starts.unionByName(ends), grid), grid)
    pair = ["ride_id", "first_col", "cell_id"]
    is_start = F.col("stale_from").isNotNull()
    cell_hours = crossed.groupBy(*pair, F.floor(F.col("ord") / F.lit(N_RANKS * HOUR_US)).alias("hour")).agg(
        _latest(is_start).alias("cell_start"), _latest(~is_start).alias("cell_end"), F.max("stale_from").alias("stale_from"))
    by_cell = Window.partitionBy(*pair).orderBy("hour")
    held = cell_hours.withColumn("until", F.lead("hour").over(by_cell)).where(
        F.col("cell_start") > F.coalesce("cell_end", F.lit(-2**63)))
    is_stale = (F.col("stale_from") < F.coalesce("until", F.lit(NEVER))).cast("int")
    change = lambda hour, held, stale: F.struct(hour.alias("hour"), held.alias("held_cells"), stale.alias("stale_cells"))
    cells = held.select(F.inline(F.array(
        change(F.col("hour"), F.lit(1), F.lit(0)),
        change(F.when(is_stale == 1, F.col("stale_from")).otherwise(F.col("hour")), F.lit(0), is_stale),
        change(F.col("until"), F.lit(-1), -is_stale)))).where("hour is not null")

    counts = ["open_rides", "held_cells", "stale_cells"]
    changes = rides.unionByName(cells, allowMissingColumns=True).groupBy("hour").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])
    # One row per hour of the data.
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"),
                          *[F.sum(name).over(so_far).alias(name) for name in counts])
