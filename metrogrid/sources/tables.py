"""Readers for the typed event tables, always with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from metrogrid.schemas import ACCIDENT_EVENT, RIDE_EVENT, RIDE_LINE, TOPIC_MESSAGE


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    # Parquet written with or without a time zone both carry instants here.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, stamps) and isinstance(found, stamps):
        return True
    return declared == found


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, have[field.name]):
            problems.append(f"{field.name}: expected {field.dataType.simpleString()}, "
                            f"found {have[field.name].simpleString()}")
    if problems:
        raise ValueError(f"{what} does not match its declared schema: " + "; ".join(problems))


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC: parsing and formatting times, UTC days and hours
    all follow the session time zone, so the jobs pin it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet at `path` with `schema`, after checking the files' own schema.

    The check reads only file footers. Reading with the declared schema keeps
    Spark from inferring anything and lets it prune columns and push filters.
    """
    use_utc(spark)
    check_schema(spark.read.parquet(path).schema, schema, what)
    return spark.read.schema(schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is no such path. A table that
    is there but can't be read is an error."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_ride_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RIDE_EVENT, "ride events")


def read_accident_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ACCIDENT_EVENT, "accident events")


def read_ride_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TOPIC_MESSAGE, "ride messages")


def read_ride_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RIDE_LINE, "ride lines")


def table_path(folder: str, name: str) -> str:
    """Path of table `name` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it arrives in fewer splits than that.

    A small table stored as one file with one row group is read by a single
    task; for CPU-heavy parsing that leaves every other core idle. Inputs that
    already come in at least as many splits as there are cores (any large
    table) are returned unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
