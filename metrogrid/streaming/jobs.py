"""Streaming jobs over event tables, restartable from a checkpoint.

Each `run_*` function starts a stream that keeps its checkpoint and tables in a
store folder. With `available_now`, the default, it returns once everything
present has been read; without, it runs until stopped. Results are the same in
whatever order and however late events arrive. The `(spark, folder)` functions
run one over the folder's tables below the shared checkpoint folder and return
what it found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrogrid.functions.geo import CITY_GRID, GridSpec
from metrogrid.operators import alerts
from metrogrid.operators.cleansing import ride_cleansing
from metrogrid.operators.popularity import (WINDOW_LENGTH, WINDOW_SLIDE, check_threshold,
                                            popular_cells, ride_event_cells)
from metrogrid.operators.routes import with_route_cells, with_stripes
from metrogrid.operators.trips import pair_trips_in_arrival_order, starts_without_news, trip_speeds, with_speed
from metrogrid.schemas import (ACCIDENT_EVENT, ALERT_COLUMNS, MESSAGE_COLUMNS, RIDE_COLUMNS,
                               RIDE_EVENT, SPEED_COLUMNS, TOPIC_MESSAGE)
from metrogrid.session import work_dir
from metrogrid.sources.messages import corrupt_ride_messages, decode_ride_messages
from metrogrid.sources.tables import table_path
from metrogrid.streaming import keyed
from metrogrid.streaming.sources import stream_table

SPEED = T.StructType([
    RIDE_EVENT["ride_id"], T.StructField("start_ts", T.TimestampType()), T.StructField("end_ts", T.TimestampType()),
    RIDE_EVENT["travel_distance"], T.StructField("avg_speed", T.DoubleType())])
SLOT = T.StructField("slot", T.LongType())
ALERT = T.StructType([
    T.StructField("cell_id", T.IntegerType()), T.StructField("cause", T.StringType()),
    T.StructField("alert_ts", T.TimestampType()), RIDE_EVENT["ride_id"], T.StructField("start_ts", T.TimestampType()),
    *[RIDE_EVENT[c] for c in ("start_lon", "start_lat", "end_lon", "end_lat")]])


def _table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return stream_table(spark, table_path(folder, name), schema)


# Cleansing: stateless, written by the file sink exactly once.

def run_ride_cleansing_stream(spark: SparkSession, rides: DataFrame, out: str, store: str,
                              grid: GridSpec = CITY_GRID, available_now: bool = True,
                              servers: str | None = None):
    """Append cleansed messages to the folder `out` (exactly once), or, with
    `servers`, to the topic named `out` (at least once)."""
    messages = ride_cleansing(rides, grid).writeStream
    if servers:
        writer = (messages.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", out))
    else:
        writer = messages.format("parquet").option("path", out)
    writer = writer.option("checkpointLocation", f"{store}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ride_cleansing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """In-box ride events, streamed from the folder, as keyed JSON messages."""
    store = work_dir(spark, "cleansing-stream")
    run_ride_cleansing_stream(spark, _table_stream(spark, folder, "ride_events", RIDE_EVENT),
                              f"{store}/out", store)
    return spark.read.parquet(f"{store}/out").select("key", "value")


# Topic ingestion: every (topic, partition, offset) once.

def _ingest(rows: DataFrame, tables: keyed.BatchStore) -> None:
    place = ["topic", "partition", "offset"]
    tables.write(rows.select(*MESSAGE_COLUMNS), "incoming")
    new = tables.read("incoming", TOPIC_MESSAGE, own=True).drop("batch").dropDuplicates(place)
    low, high = new.agg(F.min("offset"), F.max("offset")).first()
    # Only the offsets concerned are read from the table.
    known = tables.read("messages", TOPIC_MESSAGE).where(
        F.col("offset").isNull() | F.col("offset").between(low, high)).select(*[F.col(c).alias(f"_{c}") for c in place])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
    tables.write(new.join(known, same[0] & same[1] & same[2], "left_anti"), "messages")


def run_ingest_ride_topic(messages: DataFrame, store: str, available_now: bool = True):
    """Append messages to a raw table, each once, however often and late it is delivered."""
    return keyed.run_batches(messages, store, _ingest, available_now)


def ingested_messages(spark: SparkSession, store: str) -> DataFrame:
    return keyed.BatchStore(spark, store).read("messages", TOPIC_MESSAGE).select(*MESSAGE_COLUMNS)


def ingest_ride_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of a topic read as a stream, each (topic, partition, offset) once."""
    store = work_dir(spark, "topic-ingest")
    run_ingest_ride_topic(_table_stream(spark, folder, "ride_messages", TOPIC_MESSAGE), store)
    return ingested_messages(spark, store)


# Popular places: a running aggregate, upserted by key.

def run_popular_places_stream(spark: SparkSession, rides: DataFrame, store: str,
                              grid: GridSpec = CITY_GRID, available_now: bool = True):
    """Keep sliding-window counts in the stream's state (no event is dropped
    for lateness) and write each batch's changed counts to
    ``updates/batch=<id>``; a key's latest count is its current one."""
    counts = (ride_event_cells(rides, grid)
              .groupBy(F.window("ts", WINDOW_LENGTH, WINDOW_SLIDE).alias("w"), "is_start", "cell_id")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "is_start", "cell_id", "cnt"))

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{store}/updates/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{store}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_window_counts(spark: SparkSession, store: str) -> DataFrame:
    """The latest count of every key (counts only grow, so the largest)."""
    return (spark.read.parquet(f"{store}/updates")
                 .groupBy("window_start", "window_end", "is_start", "cell_id")
                 .agg(F.max("cnt").alias("cnt")))


def popular_places_stream(spark: SparkSession, folder: str, threshold: int = 3) -> DataFrame:
    check_threshold(threshold)
    store = work_dir(spark, "popular-stream")
    run_popular_places_stream(spark, _table_stream(spark, folder, "ride_events", RIDE_EVENT), store)
    return popular_cells(current_window_counts(spark, store), threshold)


# Trips in event-time order.

def _slot(time: str) -> Column:
    """The hour of a time. A ride's trips are kept in versions by the hour of their END."""
    return F.floor(F.unix_micros(time) / F.lit(3_600_000_000))


def _touch(tables: keyed.BatchStore, events: DataFrame, neighbor: Callable[[str], Column]) -> DataFrame:
    """Store and return the hours, by ride, of a batch's events and of their
    `neighbor` (F.lag or F.lead) in `events`, all events of these rides."""
    slots = events.select("ride_id", _slot("ts").alias("slot")).distinct().withColumn(
        "beside", neighbor("slot").over(Window.partitionBy("ride_id").orderBy("slot")))
    new = tables.read("events", RIDE_EVENT, own=True).select("ride_id", _slot("ts").alias("slot")).distinct()
    tables.write(slots.join(new, ["ride_id", "slot"], "left_semi").select(
        "ride_id", F.explode(F.array_compact(F.array("slot", "beside"))).alias("slot")).distinct(), "touched")
    return tables.read("touched", T.StructType([RIDE_EVENT["ride_id"], SLOT]), own=True).drop("batch")


def _trips(rows: DataFrame, tables: keyed.BatchStore) -> None:
    """An event changes the trip that ends with it and the one that ends with the
    next event of its ride. Only the hours of these get a new version, so that an
    id with events all the time doesn't have all its trips written again."""
    _, events = keyed.keep_events(rows.where("ts is not null"), tables, RIDE_EVENT, "ride_id")
    touched = _touch(tables, events, F.lead)
    tables.write(trip_speeds(events).withColumn("slot", _slot("end_ts")).join(touched, ["ride_id", "slot"], "left_semi"), "results")


def run_trip_stream(rides: DataFrame, store: str, available_now: bool = True):
    """Keep the trips of all rides up to date, paired in event-time order."""
    return keyed.run_batches(rides, store, _trips, available_now)


def current_trips(spark: SparkSession, store: str) -> DataFrame:
    """Trips and speeds as of the last batch of a trip stream."""
    return keyed.latest_results(spark, store, T.StructType([*SPEED.fields, SLOT]), "ride_id", "slot").select(*SPEED_COLUMNS)


def trip_speeds_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and speeds of ride events read as a stream, in event-time order."""
    store = work_dir(spark, "trip-stream")
    run_trip_stream(_table_stream(spark, folder, "ride_events", RIDE_EVENT), store)
    return current_trips(spark, store)


# Rides that nothing is heard of for long. A later row may disprove an alert.

CLOCK = T.StructType([RIDE_EVENT["ts"]])
LONG_RIDE = T.StructType([
    RIDE_EVENT["ride_id"], T.StructField("start_ts", T.TimestampType()),
    *[RIDE_EVENT[c] for c in ("start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt")]])
LONG_RIDE_HOURS = 2.0


def _long_rides(rows: DataFrame, tables: keyed.BatchStore, limit_hours: float) -> None:
    """An event decides about its own ride's START just before it, and about itself."""
    _, events = keyed.keep_events(rows.where("ts is not null"), tables, RIDE_EVENT, "ride_id")
    touched = _touch(tables, events, F.lag)
    found = starts_without_news(events, round(limit_hours * 3_600_000_000)).withColumn("slot", _slot("start_ts"))
    tables.write(found.join(touched, ["ride_id", "slot"], "left_semi"), "results")
    tables.write(tables.read("events", RIDE_EVENT, own=True).agg(F.max("ts").alias("ts")), "clock")


def run_long_ride_stream(rides: DataFrame, store: str, limit_hours: float = LONG_RIDE_HOURS, available_now: bool = True):
    """Keep alerts up to date of rides whose START is followed by no event for more
    than `limit_hours`: stranded rides, or rides whose END was lost."""
    return keyed.run_batches(rides, store, partial(_long_rides, limit_hours=limit_hours), available_now)


def current_long_rides(spark: SparkSession, store: str, limit_hours: float = LONG_RIDE_HOURS) -> DataFrame:
    """The alerts that stand as of the last batch; `limit_hours` is that of the stream."""
    last = keyed.BatchStore(spark, store).read("clock", CLOCK).agg(F.unix_micros(F.max("ts"))).first()[0]
    found = keyed.latest_results(spark, store, T.StructType([*LONG_RIDE.fields, T.StructField("next_ts", T.TimestampType()), SLOT]),
                                 "ride_id", "slot")
    over = F.lit(last) - F.unix_micros("start_ts") > round(limit_hours * 3_600_000_000)
    return found.where(F.col("next_ts").isNotNull() | over).select(*LONG_RIDE.fieldNames())


def long_ride_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Rides of a stream that run for over two hours without news."""
    store = work_dir(spark, "long-ride-stream")
    run_long_ride_stream(_table_stream(spark, folder, "ride_events", RIDE_EVENT), store)
    return current_long_rides(spark, store)


# Trips from the topic, in arrival order.

ARRIVAL = T.StructType([RIDE_EVENT[c] for c in ("ride_id", "ts", "is_start", "travel_distance")]
                       + [TOPIC_MESSAGE[c] for c in ("timestamp", "partition", "offset")])


def _arrival_trips(rows: DataFrame, tables: keyed.BatchStore) -> None:
    tables.write(corrupt_ride_messages(rows), "corrupt")
    decoded = decode_ride_messages(rows).where("ride_id is not null")
    touched, events = keyed.keep_events(decoded, tables, ARRIVAL, "ride_id")
    keyed.write_version(with_speed(pair_trips_in_arrival_order(events)), touched, tables)


def run_average_speed_stream(messages: DataFrame, store: str, available_now: bool = True):
    """Keep the trips of a topic's rides up to date, paired in arrival order.
    Messages that can't be decoded are kept in the store's table `corrupt`."""
    return keyed.run_batches(messages, store, _arrival_trips, available_now)


def current_arrival_trips(spark: SparkSession, store: str) -> DataFrame:
    """Trips and speeds as of the last batch of a speed stream."""
    return keyed.latest_results(spark, store, SPEED, "ride_id").select(*SPEED_COLUMNS)


def average_ride_speed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and speeds from the topic read as a stream, in arrival order."""
    store = work_dir(spark, "speed-stream")
    run_average_speed_stream(_table_stream(spark, folder, "ride_messages", TOPIC_MESSAGE), store)
    return current_arrival_trips(spark, store)


# Accident alerts over two streams. An alert depends on the events of its cell only.

CELL = T.StructType([T.StructField("cell_id", T.IntegerType())])
# Ride events by the stripes of the grid that their routes cross, a folder for each.
STRIPE = 50
ROUTE = T.StructType([*[RIDE_EVENT[c] for c in ("ride_id", *alerts.ROUTE)],
                      *[T.StructField(c, T.LongType()) for c in ("ord", "first_col", "last_col")]])


def _alerts(rows: DataFrame, tables: keyed.BatchStore, grid: GridSpec) -> None:
    """A ride event is stored once for each stripe that it crosses, not for each of its
    cells. A batch reads the stripes, and expands routes on the cells, that its own
    events touch and that ever had an accident."""
    rides = alerts.usable_rides(rows.where("kind = 'ride'").select(*RIDE_COLUMNS), grid)
    tables.write(with_stripes(rides, STRIPE, grid), "routes", "first_col")
    tables.write(rows.where("kind = 'accident'").select(*ACCIDENT_EVENT.fieldNames()), "accidents")
    accidents = alerts.usable_accidents(tables.read("accidents", ACCIDENT_EVENT), grid)
    reported = alerts.usable_accidents(tables.read("accidents", ACCIDENT_EVENT, own=True), grid)
    # Tables of cells have at most one row for each cell of the grid.
    crossed = with_route_cells(tables.read("routes", ROUTE, own=True), grid).join(
        F.broadcast(alerts.cells_with_accidents(accidents)), "cell_id", "left_semi")
    tables.write(crossed.select("cell_id").union(reported.select("cell_id")).distinct(), "touched")
    touched = tables.read("touched", CELL, own=True).select("cell_id")
    stripe = F.floor(F.col("cell_id") % grid.n_cols / STRIPE) * STRIPE
    stripes = [r[0] for r in touched.select(stripe).distinct().collect()]  # a few for the whole grid
    routes = tables.read("routes", ROUTE).where(F.col("first_col").isin(stripes)).drop("batch")
    tables.write(alerts.alerts_in_cells(routes, accidents.join(F.broadcast(touched), "cell_id", "left_semi"), grid), "results")


def tagged_events(rides: DataFrame, accidents: DataFrame) -> DataFrame:
    """Rides and accident reports in one stream, tagged by `kind`."""
    return (rides.withColumn("kind", F.lit("ride"))
                 .unionByName(accidents.withColumn("kind", F.lit("accident")), allowMissingColumns=True)
                 .where(F.col("ts").isNotNull()))


def run_accident_alert_stream(rides: DataFrame, accidents: DataFrame, store: str,
                              grid: GridSpec = CITY_GRID, available_now: bool = True):
    """Keep the alerts of all cells up to date, from a ride stream and an accident stream."""
    return keyed.run_batches(tagged_events(rides, accidents), store, partial(_alerts, grid=grid), available_now)


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Alerts as of the last batch of an alert stream."""
    return keyed.latest_results(spark, store, ALERT, "cell_id", few_keys=True).select(*ALERT_COLUMNS)


def accident_delays_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Accident alerts from ride and accident events read as two streams."""
    store = work_dir(spark, "alert-stream")
    run_accident_alert_stream(_table_stream(spark, folder, "ride_events", RIDE_EVENT),
                              _table_stream(spark, folder, "accident_events", ACCIDENT_EVENT), store)
    return current_alerts(spark, store)
