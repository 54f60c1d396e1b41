"""Streams equal their batch forms, whatever the order in which files arrive, and across restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, duckdb_rows
from helpers import  ride, rides_df
from metrogrid.plans import incremental, jobs
from metrogrid.schemas import RIDE_EVENT, TOPIC_MESSAGE
from metrogrid.sources.messages import decode_ride_messages
from metrogrid.sources.tables import read_ride_events, read_ride_messages, table_path
from metrogrid.sql import reference_sql
from metrogrid.streaming import jobs as streams
from metrogrid.streaming.sources import stream_table

PARTS = 4


def deliver(df, time_col, path, parts):
    """Add slices of time of `df` to the table at `path`, in the order `parts`. A few
    rows of each slice are delivered with another one."""
    t = F.unix_micros(time_col)
    low, high = df.agg(F.min(t), F.max(t)).first()
    part = F.least(F.floor((t - low) / ((high - low) / PARTS)), F.lit(PARTS - 1))
    part = F.pmod(F.coalesce(part, F.lit(0)) + (F.abs(F.hash(*df.columns)) % 20 == 0).cast("int"), F.lit(PARTS))
    for i in parts:
        df.where(part == i).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_long_ride_alerts_are_withdrawn(spark, scratch_dir):
    table, store = f"{scratch_dir}/rides.parquet", f"{scratch_dir}/store"
    alerts = []
    for rows in ([ride(1, 0, True), ride(2, 0, True), ride(2, 60, False)],         # nothing is late yet
                 [ride(3, 121, True), ride(1, 0, True)],                             # 1 is late; a repeated row changes nothing
                 [ride(1, 130, False)],                                              # its END came after the limit
                 [ride(1, 90, True), ride(4, 500, False), ride(5, None, True)]):     # news of 1 after all, and 3 is late
        rides_df(spark, rows).coalesce(1).write.mode("append").parquet(table)
        streams.run_long_ride_stream(stream_table(spark, table, RIDE_EVENT), store)
        alerts.append(sorted(r.ride_id for r in streams.current_long_rides(spark, store).collect()))
    assert alerts == [[], [1], [1], [3]]


def test_long_ride_alerts_in_any_order(spark, small, scratch_dir):
    events = read_ride_events(spark, table_path(small, "ride_events"))
    table, store = f"{scratch_dir}/rides.parquet", f"{scratch_dir}/store"
    for parts in ((3, 0), (2, 1)):
        deliver(events, "ts", table, parts)
        streams.run_long_ride_stream(stream_table(spark, table, RIDE_EVENT), store)
    want = duckdb_rows(reference_sql("long_ride_alerts"), small)
    assert diff_rows(streams.current_long_rides(spark, store).toPandas(), want) == ""


def test_ingest_keeps_late_messages_and_drops_late_copies(spark, small, scratch_dir):
    messages = read_ride_messages(spark, table_path(small, "ride_messages")).dropDuplicates(["topic", "partition", "offset"])
    table, store = f"{scratch_dir}/messages.parquet", f"{scratch_dir}/store"
    weeks_later = messages.limit(50).withColumn("timestamp", F.col("timestamp") + F.expr("interval 30 days"))
    deliver(messages, "timestamp", table, (3, 1))
    streams.run_ingest_ride_topic(stream_table(spark, table, TOPIC_MESSAGE, 1), store)
    deliver(messages, "timestamp", table, (0, 2, 3))
    weeks_later.write.mode("append").parquet(table)
    streams.run_ingest_ride_topic(stream_table(spark, table, TOPIC_MESSAGE, 1), store)
    got = streams.ingested_messages(spark, store).select("topic", "partition", "offset", "value")
    assert diff_rows(got.toPandas(), messages.select("topic", "partition", "offset", "value").toPandas()) == ""


def test_stream_runs_until_stopped(spark, scratch_dir):
    table, store = f"{scratch_dir}/rides.parquet", f"{scratch_dir}/store"
    rides_df(spark, [ride(1, 0, True)]).write.parquet(table)
    query = streams.run_trip_stream(stream_table(spark, table, RIDE_EVENT), store, available_now=False)
    try:
        query.processAllAvailable()
        assert streams.current_trips(spark, store).count() == 0
        rides_df(spark, [ride(1, 9, False)]).write.mode("append").parquet(table)
        query.processAllAvailable()
        assert query.isActive and streams.current_trips(spark, store).count() == 1
    finally:
        query.stop()


def test_start_is_not_carried_past_a_day_that_used_it(spark, scratch_dir):
    day = 24 * 60
    events = rides_df(spark, [ride(1, 0, True), ride(1, day, False), ride(1, 2 * day, False)])
    for n in range(3):
        incremental.load_trip_day(spark, events, dt.date(2026, 3, 2 + n), scratch_dir)
    assert incremental.read_trips(spark, scratch_dir).count() == 1


@pytest.mark.parametrize("stream_job,batch_job", [
    (streams.ride_cleansing_stream, "ride_cleansing"),
    (streams.popular_places_stream, "popular_places"),
    (streams.trip_speeds_stream, "trip_speeds"),
    (streams.average_ride_speed_stream, "average_ride_speed"),
    (streams.accident_delays_stream, "accident_delays"),
    (incremental.incremental_trip_load, "pair_trips"),
    (incremental.incremental_window_counts, "sliding_cell_counts"),
])
def test_stream_forms_on_odd_tables(spark, data_root, stream_job, batch_job):
    folder = os.path.join(data_root, "odd")
    got = stream_job(spark, folder).toPandas()
    want = getattr(jobs, batch_job)(spark, folder).toPandas()
    assert diff_rows(got, want) == ""
