"""Validation of event tables: rows the time and area based jobs cannot use.

Each check gives the first reason that applies; rows that pass give nothing.
Quarantines are plain filters, so they run in the same scan stage as the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.functions.geo import CITY_GRID, GridSpec, in_box_flag
from metrogrid.schemas import ACCIDENT_COLUMNS, RIDE_COLUMNS


def _bad_number(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def _valid_lon(c: str) -> Column:
    return F.coalesce(F.col(c).between(-180.0, 180.0), F.lit(False))


def _valid_lat(c: str) -> Column:
    return F.coalesce(F.col(c).between(-90.0, 90.0), F.lit(False))


def ride_event_problem(grid: GridSpec = CITY_GRID) -> Column:
    """First failing check of a ride event (no_time, bad_coordinate,
    outside_area), or NULL for a usable event."""
    coords = ["start_lon", "start_lat", "end_lon", "end_lat"]
    bad_coord = F.lit(False)
    for c in coords:
        bad_coord = bad_coord | _bad_number(c)
    bad_coord = (bad_coord | ~_valid_lon("start_lon") | ~_valid_lon("end_lon")
                 | ~_valid_lat("start_lat") | ~_valid_lat("end_lat"))
    inside = in_box_flag("start_lon", "start_lat", grid) & in_box_flag("end_lon", "end_lat", grid)
    return (F.when(F.col("ts").isNull(), "no_time")
             .when(bad_coord, "bad_coordinate")
             .when(~inside, "outside_area"))


def ride_events_quarantine(events: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Ride events without a time, with an invalid coordinate, or outside the box."""
    return (events.withColumn("reason", ride_event_problem(grid))
                  .where(F.col("reason").isNotNull())
                  .select(*RIDE_COLUMNS, "reason"))


def accident_events_quarantine(accidents: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Accident reports without a time, without a position, or outside the box."""
    reason = (F.when(F.col("ts").isNull(), "no_time")
               .when(_bad_number("lon") | _bad_number("lat"), "no_position")
               .when(~in_box_flag("lon", "lat", grid), "outside_area"))
    return (accidents.withColumn("reason", reason)
                     .where(F.col("reason").isNotNull())
                     .select(*ACCIDENT_COLUMNS, "reason"))


def ride_event_quality_hourly(events: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Per UTC hour of event time and kind: all events, usable ones, and those
    set aside by reason; events without a time form one row with NULL hour.

    A feed-health report: a rising share of bad or out-of-area events points
    at a faulty producer long before the trip numbers drift.
    """
    problem = ride_event_problem(grid)

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))
    return (events.select(F.date_trunc("hour", "ts").alias("hour_start"), "is_start",
                          problem.alias("problem"))
                  .groupBy("hour_start", "is_start")
                  .agg(F.count(F.lit(1)).alias("events"),
                       count_if(F.col("problem").isNull()).alias("usable"),
                       count_if(F.col("problem") == "bad_coordinate").alias("bad_coordinate"),
                       count_if(F.col("problem") == "outside_area").alias("outside_area"),
                       count_if(F.col("problem") == "no_time").alias("no_time")))
