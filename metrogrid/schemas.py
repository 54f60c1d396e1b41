"""Declared schemas of the inputs and outputs. Nothing is inferred."""

from pyspark.sql import types as T

RIDE_EVENT = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("travel_distance", T.DoubleType()),
])
RIDE_COLUMNS = [f.name for f in RIDE_EVENT.fields]

ACCIDENT_EVENT = T.StructType([
    T.StructField("accident_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("is_cleared", T.BooleanType()),
])
ACCIDENT_COLUMNS = [f.name for f in ACCIDENT_EVENT.fields]

# Column layout of a message topic, as a streaming message source delivers it.
TOPIC_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])
MESSAGE_COLUMNS = [f.name for f in TOPIC_MESSAGE.fields]

# Raw ride files, one row per physical line.
RIDE_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# JSON payload of a ride message; ts stays text and is parsed strictly later.
RIDE_JSON = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("travel_distance", T.DoubleType()),
])

TRIP_COLUMNS = ["ride_id", "start_ts", "end_ts", "travel_distance"]
SPEED_COLUMNS = TRIP_COLUMNS + ["avg_speed"]
ALERT_COLUMNS = ["cell_id", "cause", "alert_ts", "ride_id", "start_ts",
                 "start_lon", "start_lat", "end_lon", "end_lat"]
