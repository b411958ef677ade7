"""Streaming ingest of the feeds and of their bad lines.

Parsing is the same stateless projection as the batch ingest, so each line
gives the same row whatever micro-batch carries it.  The Parquet file sink
commits every batch through its own log together with the checkpoint, so a
restart after a stop neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.normalize import parse_csv_lines, parse_json_lines
from tickflow.schema import BAD, EVENT_COLUMNS


def parsed_feed_stream(spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Both streaming feeds parsed and tagged with their feed."""
    c = parse_csv_lines(csv_lines.select("file_name", "line_no", "value")).withColumn("feed", F.lit("csv"))
    j = parse_json_lines(spark, json_lines.select("file_name", "line_no", "value")).withColumn("feed", F.lit("json"))
    return c.unionByName(j)


def start_stream_ingest(
    spark: SparkSession,
    csv_lines: DataFrame,
    json_lines: DataFrame,
    staged_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append staged events, one folder per class, as feed lines stream in."""
    events = parsed_feed_stream(spark, csv_lines, json_lines).select(*EVENT_COLUMNS)
    writer = (events.writeStream.format("parquet").partitionBy("partition")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(staged_root)


def start_stream_quarantine(
    spark: SparkSession,
    csv_lines: DataFrame,
    json_lines: DataFrame,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every bad line, with origin and reason, to a quarantine table.

    Each batch reports its ``lines`` and how many were ``bad`` as the observed
    metrics ``feeds``.  As they count all lines, the bad ones are picked after
    parsing; a filter moved into the parse would parse a line again for every
    field that it tests.
    """
    is_bad = F.col("rec_type") == BAD
    parsed = parsed_feed_stream(spark, csv_lines, json_lines).observe(
        "feeds", F.count(F.lit(1)).alias("lines"), F.count_if(is_bad).alias("bad")
    )
    bad = parsed.where(is_bad).select(
        "feed", "file_name", "line_no", F.col("value").alias("raw_line"), "reject_reason"
    )
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(quarantine_root)
