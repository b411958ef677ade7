"""Raw feed lines.

Feeds land as text files, one record per line, under ``<root>/csv/<date>/``
and ``<root>/json/<date>/``.  The operators work on a table of lines
``(file_name, line_no, value)``, so that a bad line can be traced to its
origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.schema import LINE_SCHEMA


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (a folder or glob) as ``(file_name, value)``.

    A line feed, a carriage return or the two together end a line; the end of
    the last line starts no further one.  Large files are split across tasks.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines as in ``read_feed_lines`` with their ``line_no`` in the file, from 1.

    Each split of a file numbers its own lines where it is read; the lines of
    the splits before it are added from a count per split.  That count is a
    second scan of the files, so use this only where line numbers are needed.
    """
    # Both scans cut the files into the same splits, and a row's running id
    # counts on from the first row of its split.
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__start"),
        "value",
        F.monotonically_increasing_id().alias("__at"),
    )
    splits = lines.groupBy(F.col("file_name").alias("__file"), F.col("__start").alias("__from")).agg(
        F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__lines")
    )
    earlier = Window.partitionBy("__file").orderBy("__from").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "__file", "__from", (F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift")
    )
    same = (F.col("file_name") == F.col("__file")) & (F.col("__start") == F.col("__from"))
    number = (F.col("__at") + F.col("__shift") + 1).cast("int")
    return lines.join(splits, same).select("file_name", number.alias("line_no"), "value")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of feed lines ``(file_name, line_no, value)``."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def scan_raw_lines(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Both feeds as one table of lines, each tagged with its feed."""
    cols = ["file_name", "line_no", "value"]
    return csv_lines.select(F.lit("csv").alias("feed"), *cols).unionByName(
        json_lines.select(F.lit("json").alias("feed"), *cols)
    )
