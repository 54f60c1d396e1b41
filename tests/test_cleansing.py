"""Cleansing jobs over whole tables: decoding their messages gives back the
in-box rows exactly, one message per row, keyed by ride id."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from metrogrid.functions.geo import ride_in_box
from metrogrid.plans import jobs
from metrogrid.schemas import RIDE_COLUMNS
from metrogrid.sources.lines import parse_ride_lines
from metrogrid.sources.messages import decode_ride_messages
from metrogrid.sources.tables import read_ride_events, read_ride_lines, table_path


def decoded(spark, messages):
    topic = messages.select("key", "value", F.lit("rides-clean").alias("topic"),
                            F.lit(0).alias("partition"),
                            F.monotonically_increasing_id().alias("offset"),
                            F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestamp_type"))
    return decode_ride_messages(topic)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ride_cleansing_round_trip(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    msgs = jobs.ride_cleansing(spark, folder)
    back = decoded(spark, msgs)
    assert back.where(F.col("key") != F.col("ride_id").cast("string")).count() == 0
    events = read_ride_events(spark, table_path(folder, "ride_events"))
    want = events.where(ride_in_box())
    assert diff_rows(back.select(*RIDE_COLUMNS).toPandas(), want.toPandas()) == ""


def test_ride_cleansing_from_lines_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    back = decoded(spark, jobs.ride_cleansing_from_lines(spark, folder))
    parsed = parse_ride_lines(read_ride_lines(spark, table_path(folder, "ride_lines")))
    want = parsed.where(ride_in_box()).select(*RIDE_COLUMNS)
    assert diff_rows(back.select(*RIDE_COLUMNS).toPandas(), want.toPandas()) == ""


def test_run_jobs_write_tables(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    rides = table_path(folder, "ride_events")
    jobs.run_ride_cleansing(spark, rides, os.path.join(scratch_dir, "clean"))
    jobs.run_popular_places(spark, rides, 1, os.path.join(scratch_dir, "popular"))
    jobs.run_accident_delays(spark, rides, table_path(folder, "accident_events"),
                             os.path.join(scratch_dir, "alerts"))
    jobs.run_line_parsing(spark, table_path(folder, "ride_lines"), os.path.join(scratch_dir, "ev"),
                          os.path.join(scratch_dir, "bad"))
    assert spark.read.parquet(os.path.join(scratch_dir, "clean")).count() == \
        jobs.ride_cleansing(spark, folder).count()
    assert spark.read.parquet(os.path.join(scratch_dir, "popular")).count() == \
        jobs.popular_places(spark, folder, 1).count()
    lines = read_ride_lines(spark, table_path(folder, "ride_lines")).count()
    assert (spark.read.parquet(os.path.join(scratch_dir, "ev")).count()
            + spark.read.parquet(os.path.join(scratch_dir, "bad")).count()) == lines
    with pytest.raises(ValueError):
        jobs.run_popular_places(spark, rides, 2.5, os.path.join(scratch_dir, "never"))
