"""Streams whose results depend on all events of a key, exact in any order of arrival.

Trips and alerts follow from the order of all events of a ride or a cell, and an
event may arrive at any time, also long after newer ones. So a stream keeps every
event. A micro-batch adds its events, computes the results of the keys that they
touch anew from all their events, and writes these as the keys' latest version.
Readers take each key's latest version.

A batch writes below a folder of its own attempt and then adds the attempt to the
`commits` table. Attempts that aren't there don't count, so a batch that is cut
off leaves no trace in the results, and one that Spark runs again after its commit
changes nothing. Nothing is replaced or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrogrid.sources.tables import read_if_present

COMMIT = T.StructType([T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
# Kept events are stored in folders by a hash of their key; a batch reads those of its keys.
BUCKETS = 16


class BatchStore:
    """The tables of one stream as its committed batches, and `attempt`, left them."""

    def __init__(self, spark: SparkSession, path: str, batch: int = -1, attempt: str | None = None):
        self.spark, self.path, self.batch, self.attempt = spark, path, batch, attempt
        commits = read_if_present(spark, f"{path}/commits", COMMIT)
        self.commits = spark.createDataFrame([], COMMIT) if commits is None else commits

    def write(self, rows: DataFrame, table: str, *partitions: str) -> None:
        """Add rows to `table`, marked with the batch's number."""
        writer = rows.withColumn("batch", F.lit(self.batch).cast("long")).write
        writer.partitionBy(*partitions).parquet(f"{self.path}/{table}/attempt={self.attempt}")

    def read(self, table: str, schema: T.StructType, own: bool = False) -> DataFrame:
        """Rows of `table` with columns `schema` and `batch`; with `own`, those of this attempt."""
        full = T.StructType([*schema.fields, COMMIT["batch"], COMMIT["attempt"]])
        rows = read_if_present(self.spark, f"{self.path}/{table}", full)
        if rows is None:
            return self.spark.createDataFrame([], full).drop("attempt")
        if own:
            return rows.where(F.col("attempt") == self.attempt).drop("attempt")
        valid = self.commits.select("attempt").union(self.spark.createDataFrame([(self.attempt,)], "attempt string"))
        # One row for each batch.
        return rows.join(F.broadcast(valid), "attempt", "left_semi").drop("attempt")

    def commit(self) -> None:
        done = self.spark.createDataFrame([(self.batch, self.attempt)], COMMIT)
        done.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")


def run_batches(source: DataFrame, store: str, step: Callable[[DataFrame, BatchStore], None],
                available_now: bool = True):
    """Start a stream that applies `step` to each batch once. With `available_now`
    it returns when all present input is read, else it runs until stopped."""
    def process(rows: DataFrame, batch: int) -> None:
        tables = BatchStore(rows.sparkSession, store, batch, uuid.uuid4().hex)
        if tables.commits.where(F.col("batch") == batch).isEmpty():
            step(rows, tables)
            tables.commit()

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", f"{store}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def same_key(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose `key` is in `keys`; null is a key like any other."""
    wanted = keys.select(F.col(key).alias("_key"))
    return rows.join(wanted, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def keep_events(rows: DataFrame, tables: BatchStore, schema: T.StructType, key: str) -> tuple[DataFrame, DataFrame]:
    """Keep a batch's events. Returns the keys they touch and all events of these."""
    stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    tables.write(rows.select(*schema.fieldNames()).withColumn("bucket", bucket), "events", "bucket")
    touched = tables.read("events", stored, own=True).select(key, "bucket").distinct()
    buckets = [r[0] for r in touched.select("bucket").distinct().collect()]  # at most BUCKETS
    events = tables.read("events", stored).where(F.col("bucket").isin(buckets))
    return touched.select(key), same_key(events, touched, key).select(*schema.fieldNames())


def write_version(results: DataFrame, touched: DataFrame, tables: BatchStore) -> None:
    """Make `results` the latest version of all `touched` keys, also of those without any."""
    tables.write(results, "results")
    tables.write(touched, "touched")


def latest_results(spark: SparkSession, store: str, schema: T.StructType, *keys: str, few_keys: bool = False) -> DataFrame:
    """The latest version of every key's results; a key may have several columns.
    With `few_keys`, such as the cells of a grid, results are read without a shuffle."""
    tables = BatchStore(spark, store)
    latest = tables.read("touched", T.StructType([schema[key] for key in keys])).groupBy(
        *[F.col(key).alias(f"_{key}") for key in keys]).agg(F.max("batch").alias("_latest"))
    latest = F.broadcast(latest) if few_keys else latest
    same = F.col("batch") == F.col("_latest")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return tables.read("results", schema).join(latest, same, "left_semi").select(*schema.fieldNames())
