"""Day-by-day loads of the trips table and of the sliding-window counts table.

Each load reads one UTC day of ride events and writes only folders that belong
to that day, replacing them whole, so loading a day again (or re-running a
load that stopped half way) leaves the tables as after one load.

Trips: a load pairs the STARTs carried from the previous loaded day with the
day's events, writes the trips whose END falls on the day to
``trips/end_day=<day>`` and the still-open STARTs to ``carry/day=<day>``, then
adds the day to ``loads``.
Days must be loaded in ascending order.

Window counts: a load writes the day's window counts to
``contrib/load_day=<day>``, then rebuilds the two window days it touches (a
window starting before midnight also counts events after it) in
``counts/window_day=<day>`` from the contributions of the loads that feed
them. Days may be loaded in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.functions.geo import CITY_GRID, GridSpec
from metrogrid.operators.incremental import pairing_step
from metrogrid.operators.popularity import sliding_cell_counts
from metrogrid.operators.trips import event_time_order
from metrogrid.schemas import RIDE_COLUMNS, RIDE_EVENT, TRIP_COLUMNS
from metrogrid.session import work_dir
from metrogrid.sources.tables import read_if_present, read_ride_events, table_path

COUNT_COLUMNS = ["window_start", "window_end", "is_start", "cell_id", "cnt"]


def _day_rows(events: DataFrame, day: dt.date) -> DataFrame:
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return events.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def event_days(events: DataFrame) -> list[dt.date]:
    """UTC days holding events, in order (one small row per day)."""
    days = events.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("d")).distinct()
    return sorted(r.d for r in days.collect())


def _carried_before(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """STARTs left open by the latest load before `day`, which may have left none."""
    loads = read_if_present(spark, f"{store}/loads")
    last = None if loads is None else loads.where(F.col("loaded") < F.lit(day)).agg(F.max("loaded")).first()[0]
    if last is None:
        return spark.createDataFrame([], RIDE_EVENT)
    return spark.read.schema(RIDE_EVENT).parquet(f"{store}/carry/day={last.isoformat()}")


def load_trip_day(spark: SparkSession, events: DataFrame, day: dt.date, store: str) -> None:
    """Pair one day's events with the carried STARTs and store trips and carry."""
    carried = _carried_before(spark, store, day)
    rows = carried.unionByName(_day_rows(events, day).select(*RIDE_COLUMNS))
    trips, still_open = pairing_step(rows, None, event_time_order(), "ts", RIDE_COLUMNS)
    trips.write.mode("overwrite").parquet(f"{store}/trips/end_day={day.isoformat()}")
    still_open.write.mode("overwrite").parquet(f"{store}/carry/day={day.isoformat()}")
    spark.createDataFrame([(day,)], "loaded date").write.mode("append").parquet(f"{store}/loads")


def read_trips(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/trips").select(*TRIP_COLUMNS)


def load_window_day(spark: SparkSession, events: DataFrame, day: dt.date, store: str,
                    grid: GridSpec = CITY_GRID) -> None:
    """Store one day's window counts and rebuild the window days they touch."""
    counts = sliding_cell_counts(_day_rows(events, day), grid)
    counts.write.mode("overwrite").parquet(f"{store}/contrib/load_day={day.isoformat()}")
    contrib = spark.read.parquet(f"{store}/contrib")
    for window_day in (day - dt.timedelta(days=1), day):
        feeding = [window_day, window_day + dt.timedelta(days=1)]
        merged = (contrib.where(F.col("load_day").isin(feeding))
                         .where(F.to_date("window_start") == F.lit(window_day))
                         .groupBy("window_start", "window_end", "is_start", "cell_id")
                         .agg(F.sum("cnt").alias("cnt")))
        merged.write.mode("overwrite").parquet(f"{store}/counts/window_day={window_day.isoformat()}")


def read_window_counts(spark: SparkSession, store: str) -> DataFrame:
    counts = read_if_present(spark, f"{store}/counts")
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                         "is_start boolean, cell_id int, cnt bigint")
    return counts.select(*COUNT_COLUMNS)


def incremental_trip_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load every day of the folder's ride events in order; return the trips table."""
    store = store or work_dir(spark, "trip-load")
    events = read_ride_events(spark, table_path(folder, "ride_events"))
    for day in event_days(events):
        load_trip_day(spark, events, day, store)
    return read_trips(spark, store)


def incremental_window_counts(spark: SparkSession, folder: str,
                              store: str | None = None) -> DataFrame:
    """Load every day of the folder's ride events; return the window counts table."""
    store = store or work_dir(spark, "window-load")
    events = read_ride_events(spark, table_path(folder, "ride_events"))
    for day in event_days(events):
        load_window_day(spark, events, day, store)
    return read_window_counts(spark, store)
