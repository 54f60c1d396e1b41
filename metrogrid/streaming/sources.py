"""File streams with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from metrogrid.sources.tables import use_utc


def stream_files(spark: SparkSession, folder: str, schema: T.StructType,
                 pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in `folder` whose names match `pattern`.

    New files dropped into the folder are picked up by later micro-batches; the
    stream's checkpoint remembers which files were read.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet table at `path`, a file or a folder of part files."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A plain path would have to be a folder; a pattern may also match a file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
