"""Ride cleansing: keep events whose pickup and drop-off lie in the city box
and publish them as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from metrogrid.functions.geo import CITY_GRID, GridSpec, ride_in_box
from metrogrid.sources.lines import ride_events_from_lines
from metrogrid.sources.messages import encode_ride_messages


def rides_in_area(events: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Events whose four coordinates lie in the box, whatever their kind or time."""
    return events.where(ride_in_box(grid))


def ride_cleansing(events: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """In-box events as (key, value) messages; repeated rows stay repeated."""
    return encode_ride_messages(rides_in_area(events, grid))


def ride_cleansing_from_lines(lines: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Cleansing fed from raw ride-file lines: parse, keep in-box, encode."""
    return ride_cleansing(ride_events_from_lines(lines), grid)
