"""Raw CSV ride files, one row per physical line, into typed ride events.

Every line is either accepted as a ride event or quarantined with a reason,
so no input line is lost. Parsing is column expressions only: one pattern for
the form of the line, then each field is trimmed and cast once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogrid.schemas import RIDE_COLUMNS, RIDE_EVENT

# The fields of a line, by the event column that each becomes.
FILE_COLUMNS = ["ride_id", "ts", "is_start", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt",
                "travel_distance"]
N_FIELDS = len(FILE_COLUMNS)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_BLANKS = r"[ \t]*"
_NUMBER = r"(?:[+-]?[0-9]+(?:\.[0-9]+)?)?"
# The form of a whole line; whether its kind is known and its values exist is checked apart.
_FORM = "^" + ",".join(_BLANKS + field + _BLANKS for field in [
    r"[+-]?[0-9]+", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", r"[^,]*",
    *[_NUMBER] * 4, r"[0-9]*", _NUMBER]) + r"\z"

LINE_SOURCE_COLUMNS = ["file_name", "line_no"]


def _body() -> Column:
    """The line without one trailing carriage return."""
    line = F.col("line")
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _typed(field: Column, name: str) -> Column:
    """The value of a trimmed field, or null if it is empty or has none."""
    if name == "ts":
        return F.try_to_timestamp(field, F.lit(TIME_FORMAT))
    if name == "is_start":
        return F.when(F.upper(field) == "START", True).when(F.upper(field) == "END", False)
    return field.try_cast(RIDE_EVENT[name].dataType)


def _classified(lines: DataFrame) -> DataFrame:
    """Lines with the columns of a ride event, null where a field has no value, and
    a `reason`, null when accepted."""
    split = lines.withColumn("_body", _body()).withColumn("_parts", F.split("_body", ",", -1))
    trimmed = [F.btrim(F.get("_parts", i), F.lit(" \t")) for i in range(N_FIELDS)]
    typed = split.select("*", trimmed[0].alias("_first"), (trimmed[FILE_COLUMNS.index("passenger_cnt")] == "").alias("_no_count"),
                         *[_typed(field, name).alias(name) for field, name in zip(trimmed, FILE_COLUMNS)])
    valid = (F.col("_body").rlike(_FORM) & F.col("ride_id").isNotNull() & F.col("ts").isNotNull()
             & F.col("is_start").isNotNull() & (F.col("_no_count") | F.col("passenger_cnt").isNotNull()))
    return typed.withColumn("reason", F.when(F.col("_body").rlike(r"^[ \t]*\z"), "empty")
                            .when(F.col("_first") == "ride_id", "header")
                            .when(F.size("_parts") != N_FIELDS, "field_count")
                            .when(~F.coalesce(valid, F.lit(False)), "bad_value"))


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Accepted ride events with the file and line they came from."""
    return _classified(lines).where(F.col("reason").isNull()).select(*LINE_SOURCE_COLUMNS, *RIDE_COLUMNS)


def rejected_ride_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not accepted, unchanged, with the first reason that applies:
    empty, header, field_count or bad_value."""
    return (_classified(lines).where(F.col("reason").isNotNull())
                              .select(*LINE_SOURCE_COLUMNS, "line", "reason"))


def ride_events_from_lines(lines: DataFrame) -> DataFrame:
    """Accepted events in the typed ride event layout."""
    return parse_ride_lines(lines).select(*RIDE_COLUMNS)


def read_ride_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV ride files as text, one row per physical line, in the line
    layout (file_name, line_no, line). Only a newline ends a line.

    A large file is read by many tasks, each with some of its blocks. The lines of
    all blocks are counted first; a line's number is its place in its block plus
    the lines of the blocks before it.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file_name", "_block", (
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # One row for each block of spark.sql.files.maxPartitionBytes: under 1 MB for each TB.
    return lines.join(F.broadcast(shifts), ["file_name", "_block"]).select(
        "file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
