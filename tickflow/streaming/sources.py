"""Streaming file sources."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.schema import LINE_SCHEMA, event_schema
from tickflow.sources.tables import is_folder


def stream_parquet(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream.

    ``path`` may name a folder, whatever its name ends with, or one
    ``*.parquet`` file (its folder is then watched for files of that name).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.rstrip("/").endswith(".parquet") and not is_folder(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        return reader.parquet(folder)
    return reader.parquet(path)


def stream_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of feed lines ``(file_name, line_no, value)`` as a stream."""
    return stream_parquet(spark, path, LINE_SCHEMA)


def stream_feed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed text files landing under ``folder``, one row per line.

    The streaming text source has no line numbers, so ``line_no`` is null;
    ``file_name`` comes from the file metadata.
    """
    lines = spark.readStream.option("recursiveFileLookup", "true").text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("int").alias("line_no"), "value"
    )


def stream_events(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Staged events in the common schema as a stream."""
    return stream_parquet(spark, path, event_schema(), max_files)
