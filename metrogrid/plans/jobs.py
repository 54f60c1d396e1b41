"""Batch jobs over a folder of event tables.

Each function takes a session and the folder holding the Parquet tables
(`ride_events`, `accident_events`, `ride_messages`, `ride_lines`), reads what it
needs with declared schemas and returns the job's result as a DataFrame.
`write_result` stores any of them as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrogrid.operators import alerts, backlog, cleansing, hotspots, popularity, quality, routes, stands, trips
from metrogrid.sources import lines as line_source
from metrogrid.sources import messages as message_source
from metrogrid.sources.tables import (read_accident_events, read_ride_events, read_ride_lines,
                                      read_ride_messages, spread, table_path)

# Threshold used when a caller gives none: a cell is popular with more than
# three pickups (or drop-offs) in a window.
DEFAULT_POPULARITY_THRESHOLD = 3
DEFAULT_LATENESS_MS = 10 * 60 * 1000


def _rides(spark: SparkSession, folder: str) -> DataFrame:
    return read_ride_events(spark, table_path(folder, "ride_events"))


def _accidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_accident_events(spark, table_path(folder, "accident_events"))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    # Decoding JSON is the costly part of every message job: use all cores.
    return spread(read_ride_messages(spark, table_path(folder, "ride_messages")))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    # Parsing text lines is the costly part of every line job: use all cores.
    return spread(read_ride_lines(spark, table_path(folder, "ride_lines")))


# Raw lines and messages.

def parse_ride_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_source.parse_ride_lines(_lines(spark, folder))


def rejected_ride_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_source.rejected_ride_lines(_lines(spark, folder))


def decode_ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    return message_source.decode_ride_messages(_messages(spark, folder))


def corrupt_ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    return message_source.corrupt_ride_messages(_messages(spark, folder))


def dedupe_ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    return message_source.dedupe_ride_messages(_messages(spark, folder))


def late_ride_messages(spark: SparkSession, folder: str,
                       delay_ms: int = DEFAULT_LATENESS_MS) -> DataFrame:
    return message_source.late_ride_messages(_messages(spark, folder), delay_ms)


# Validation.

def ride_events_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ride_events_quarantine(_rides(spark, folder))


def accident_events_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accident_events_quarantine(_accidents(spark, folder))


def ride_event_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ride_event_quality_hourly(_rides(spark, folder))


# Cleansing.

def ride_cleansing(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.ride_cleansing(_rides(spark, folder))


def ride_cleansing_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.ride_cleansing_from_lines(_lines(spark, folder))


# Trips and speeds.

def pair_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trips.pair_trips(_rides(spark, folder))


def trip_speeds(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_speeds(_rides(spark, folder))


def clean_trip_speeds(spark: SparkSession, folder: str) -> DataFrame:
    return trips.clean_trip_speeds(_rides(spark, folder))


def unpaired_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    return trips.unpaired_ride_events(_rides(spark, folder))


def cell_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trips.cell_speed_profile(_rides(spark, folder))


def average_ride_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and speeds from the cleansed-rides topic, paired in arrival order."""
    decoded = message_source.decode_ride_messages(_messages(spark, folder))
    return trips.with_speed(trips.pair_trips_in_arrival_order(decoded))


# Popular places.

def sliding_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.sliding_cell_counts(_rides(spark, folder))


def popular_places(spark: SparkSession, folder: str,
                   threshold: int = DEFAULT_POPULARITY_THRESHOLD) -> DataFrame:
    return popularity.popular_places(_rides(spark, folder), threshold)


# Routes and accident alerts.

def ride_route_cells(spark: SparkSession, folder: str) -> DataFrame:
    # Every ride becomes dozens of rows where it is read: use all cores for that.
    return routes.ride_route_cells(spread(_rides(spark, folder)))


def accident_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.accident_intervals(_accidents(spark, folder))


def alerts_on_ride_start(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alerts_on_ride_start(_rides(spark, folder), _accidents(spark, folder))


def alerts_on_accident_open(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alerts_on_accident_open(_rides(spark, folder), _accidents(spark, folder))


def accident_delays(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.accident_delays(_rides(spark, folder), _accidents(spark, folder))


def alerted_trip_speeds(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alerted_trip_speeds(_rides(spark, folder), _accidents(spark, folder))


def open_ride_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.open_ride_backlog(_rides(spark, folder))


def taxi_stand_sites(spark: SparkSession, folder: str, sites: int = 50) -> DataFrame:
    return stands.taxi_stand_sites(_rides(spark, folder), sites)


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.pickup_hotspots(_rides(spark, folder))


def write_result(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a job's result as a Parquet table."""
    df.write.mode(mode).parquet(path)


# Jobs with explicit inputs and outputs, as scheduled in production.

def run_ride_cleansing(spark: SparkSession, rides_path: str, output: str,
                       servers: str | None = None) -> None:
    """Cleanse the ride events at `rides_path`; write the messages to the folder
    `output`, or to the topic named `output` on `servers` when given."""
    messages = cleansing.ride_cleansing(read_ride_events(spark, rides_path))
    if servers:
        message_source.write_topic(messages, servers, output)
    else:
        write_result(messages, output)


def run_average_ride_speed(spark: SparkSession, servers: str, group: str, topic: str,
                           output: str) -> None:
    """Read the whole cleansed-rides topic as consumer `group`, pair trips in
    arrival order and write their speeds to `output`."""
    messages = message_source.read_topic(spark, servers, topic, group)
    decoded = message_source.decode_ride_messages(messages)
    write_result(trips.with_speed(trips.pair_trips_in_arrival_order(decoded)), output)


def run_popular_places(spark: SparkSession, rides_path: str, threshold: int, output: str) -> None:
    """Popular places of the ride events at `rides_path` into `output`."""
    popularity.check_threshold(threshold)
    write_result(popularity.popular_places(read_ride_events(spark, rides_path), threshold), output)


def run_accident_delays(spark: SparkSession, rides_path: str, accidents_path: str,
                        output: str) -> None:
    """Accident alerts from the two event tables into `output`."""
    rides = read_ride_events(spark, rides_path)
    write_result(alerts.accident_delays(rides, read_accident_events(spark, accidents_path)), output)


def run_line_parsing(spark: SparkSession, lines_path: str, events_output: str,
                     quarantine_output: str) -> None:
    """Parse a raw ride-line table: accepted events to one table, rejected
    lines with reasons to the quarantine table."""
    lines = spread(read_ride_lines(spark, lines_path))
    write_result(line_source.parse_ride_lines(lines), events_output)
    write_result(line_source.rejected_ride_lines(lines), quarantine_output)


def load_ride_archive(spark: SparkSession, archive: str, events_output: str, quarantine_output: str) -> None:
    """Parse a raw ride file (or a folder of them) of any size: accepted events with
    their line numbers to one table, rejected lines with reasons to the other."""
    lines = line_source.read_ride_files(spark, archive)
    write_result(line_source.parse_ride_lines(lines), events_output)
    write_result(line_source.rejected_ride_lines(lines), quarantine_output)
