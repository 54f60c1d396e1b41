"""Ride events as keyed JSON messages on a topic: encode, decode, audit.

The topic carries one ride event per message: the key is the ride id as text,
the value a JSON object. Rows here have the column layout of a streaming
message source (key, value, topic, partition, offset, timestamp,
timestamp_type), whether they come from a broker or from message files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.functions.events import ts_us
from metrogrid.schemas import RIDE_JSON, TOPIC_MESSAGE

TOPIC = "rides-clean"
# Timestamps in messages: UTC with milliseconds, e.g. 2026-03-02T00:00:47.154Z.
JSON_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
JSON_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
# JSON white space allowed around a message value.
_JSON_SPACE = " \t\r\n"

DECODED_COLUMNS = ["partition", "offset", "timestamp", "key", "ride_id", "ts", "is_start",
                   "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt",
                   "travel_distance"]


def encode_ride_messages(events: DataFrame) -> DataFrame:
    """Ride events as (key, value) messages: key is the ride id as UTF-8
    decimal text, value a UTF-8 JSON object with NULL fields omitted.

    Doubles are written in their shortest exact form, so decoding returns the
    same values; keying by ride id keeps a ride's messages in one partition.
    """
    body = F.struct(
        "ride_id", F.date_format("ts", JSON_TS_FORMAT).alias("ts"), "is_start",
        "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "travel_distance")
    return events.select(
        F.col("ride_id").cast("string").cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "true"}).cast("binary").alias("value"))


def _value_text() -> Column:
    return F.btrim(F.col("value").cast("string"), F.lit(_JSON_SPACE))


def _is_json_object(text: Column) -> Column:
    """The text is exactly one JSON object: the only element of an array, valid as
    a field of another object, and without single-quoted names."""
    strict = F.from_json(text, "ride_id string, _bad string",
                         {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false"})
    return (text.startswith("{") & text.endswith("}")
            & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
            & F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
            & strict["_bad"].isNull())


def _decodable() -> Column:
    return F.coalesce(F.col("value").isNotNull() & _is_json_object(_value_text()), F.lit(False))


def decode_ride_messages(messages: DataFrame) -> DataFrame:
    """Typed ride events from messages whose value is one JSON object.

    Fields are read by exact name with a declared schema; a missing field, a
    JSON null or a value of another JSON type gives NULL for that column only.
    Undecodable messages are left to `corrupt_ride_messages`.
    """
    text = _value_text()
    body = F.from_json(text, RIDE_JSON, {"allowNonNumericNumbers": "false"})
    ts_text = body["ts"]
    ts = F.when(ts_text.rlike(JSON_TS_PATTERN), F.try_to_timestamp(ts_text, F.lit(JSON_TS_FORMAT)))
    return (messages.where(_decodable())
                    .select("partition", "offset", "timestamp",
                            F.col("key").cast("string").alias("key"), body.alias("_b"), ts.alias("ts"))
                    .select("partition", "offset", "timestamp", "key", "_b.ride_id", "ts",
                            "_b.is_start", "_b.start_lon", "_b.start_lat", "_b.end_lon",
                            "_b.end_lat", "_b.passenger_cnt", "_b.travel_distance"))


def corrupt_ride_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: tombstones and values that are not
    exactly one JSON object, with key and value copied unchanged."""
    reason = F.when(F.col("value").isNull(), "tombstone").otherwise("malformed")
    return (messages.where(~_decodable())
                    .select("partition", "offset", "timestamp", "key", "value", reason.alias("reason")))


def dedupe_ride_messages(messages: DataFrame) -> DataFrame:
    """Keep the first arrival of every distinct (key, value) byte pair.

    Arrival order is (timestamp, partition, offset). A partial aggregate
    collapses copies before the shuffle, so one message redelivered many times
    does not end up as many rows in one task.
    """
    first = F.min_by(F.struct(*[c for c in TOPIC_MESSAGE.fieldNames()]),
                     F.struct("timestamp", "partition", "offset"))
    return (messages.groupBy("key", "value").agg(first.alias("m"))
                    .select(*[F.col(f"m.{c}").alias(c) for c in TOPIC_MESSAGE.fieldNames()]))


def late_ride_messages(messages: DataFrame, delay_ms: int = 10 * 60 * 1000,
                       chunk_us: int = 15 * 60 * 1_000_000) -> DataFrame:
    """Messages whose event time lags the latest event time seen before them.

    Considers decoded messages with a ts, in arrival order (timestamp,
    partition, offset). max_prior_ts is the greatest ts strictly earlier in
    that order. The running maximum is computed per arrival-time chunk, and the
    maximum of all earlier chunks comes from one row per chunk, so no task
    holds the whole topic.
    """
    if delay_ms < 0:
        raise ValueError("delay_ms must not be negative")
    rows = (decode_ride_messages(messages).where(F.col("ts").isNotNull())
            .select("partition", "offset", "timestamp", "ts")
            .withColumn("_chunk", F.floor(ts_us("timestamp") / F.lit(chunk_us))))
    per_chunk = rows.groupBy("_chunk").agg(F.max("ts").alias("_chunk_max"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("_chunk", F.max("_chunk_max").over(earlier).alias("_before"))
    in_chunk = (Window.partitionBy("_chunk").orderBy("timestamp", "partition", "offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    marked = (rows.withColumn("_in", F.max("ts").over(in_chunk))
                  .join(F.broadcast(carried), "_chunk", "left")
                  .withColumn("max_prior_ts", F.greatest("_in", "_before")))
    lag_us = ts_us("max_prior_ts") - ts_us("ts")
    return (marked.where(lag_us > F.lit(delay_ms * 1000))
                  .select("partition", "offset", "timestamp", "ts", "max_prior_ts",
                          (F.unix_millis(F.col("max_prior_ts")) - F.unix_millis(F.col("ts")))
                          .alias("lateness_ms")))


def read_topic(spark, servers: str, topic: str, group: str | None = None,
               streaming: bool = False, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a topic on a broker. Needs the Kafka connector on the
    classpath; the result has the message column layout used here."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
                    .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load().select(*TOPIC_MESSAGE.fieldNames())


def write_topic(messages: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publish (key, value) messages to a topic (batch). Needs the Kafka connector."""
    (messages.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
