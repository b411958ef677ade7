"""Ingest: raw feed lines to the staged event table.

Both feeds are parsed by map-only projections and written in one pass,
split by record class.  Bad lines become ``B`` rows; the quarantine table
keeps their origin, raw text and reason next to the staged events.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickflow.operators.normalize import parse_feeds, quarantine_bad_lines
from tickflow.schema import EVENT_COLUMNS, PRICE_TYPE
from tickflow.session import stage_table
from tickflow.sources.feeds import read_feed_files, read_feed_lines
from tickflow.sources.tables import write_by_record_class


class MalformedFeedError(ValueError):
    """Raised by strict ingest when a line cannot be read as its type."""


def ingest_feeds(spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Staged events of both feeds: one row per line, T, Q or B.

    The parsed rows are written once below the checkpoint folder and read
    back.  Parsing is a wide projection; fusing it with later filters and
    aggregates would make Spark's optimizer inline and re-derive those
    expressions at every step, so the parse is kept a stage of its own, as
    the stored staged table is in the full pipeline.
    """
    return stage_table(parse_feeds(spark, csv_lines, json_lines).select(*EVENT_COLUMNS), "staged")


def run_ingest(
    spark: SparkSession,
    csv_lines: DataFrame,
    json_lines: DataFrame,
    staged_root: str,
    quarantine_root: str | None = None,
    price_type: DecimalType = PRICE_TYPE,
) -> None:
    """Write the staged table (replaced whole) and, if asked, the quarantine table.

    Prices are rounded half up to ``price_type``.

    With a quarantine target both tables come from one parse: the parsed
    rows are kept in executor memory and disk between the two writes (a
    lost block is recomputed from its input lines).
    """
    parsed = parse_feeds(spark, csv_lines, json_lines, price_type)
    if quarantine_root is None:
        write_by_record_class(parsed.select(*EVENT_COLUMNS), staged_root)
        return
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_by_record_class(parsed.select(*EVENT_COLUMNS), staged_root)
        quarantine_bad_lines(parsed).write.mode("overwrite").parquet(quarantine_root)
    finally:
        parsed.unpersist()


def run_ingest_folders(
    spark: SparkSession,
    csv_path: str,
    json_path: str,
    staged_root: str,
    quarantine_root: str | None = None,
    price_type: DecimalType = PRICE_TYPE,
) -> None:
    """Load delivered text files into the staged table (replaced whole).

    ``csv_path`` and ``json_path`` name folders or globs.  How lines are spread
    over files changes nothing.  Lines are numbered only for a quarantine table.
    """
    def read(path: str) -> DataFrame:
        if quarantine_root is not None:
            return read_feed_files(spark, path)
        return read_feed_lines(spark, path).withColumn("line_no", F.lit(None).cast("int"))

    run_ingest(spark, read(csv_path), read(json_path), staged_root, quarantine_root, price_type)


def run_strict_ingest(spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame, staged_root: str) -> None:
    """Ingest that fails, writing nothing, when any line is malformed.

    A line of an unknown type is a valid ``B`` row; a blank or short CSV
    line, invalid JSON, a missing ``event_type`` or a ``T``/``Q`` line with a
    field that does not parse is malformed.  The check is a filtered scan
    that stops at the first malformed line, run before the target is touched.
    """
    parsed = parse_feeds(spark, csv_lines, json_lines)
    bad = parsed.where(F.col("malformed")).select("feed", "file_name", "line_no", "reject_reason").limit(1).collect()
    if bad:
        b = bad[0]
        raise MalformedFeedError(f"malformed line {b.file_name}:{b.line_no} ({b.feed}): {b.reject_reason}")
    write_by_record_class(parsed.select(*EVENT_COLUMNS), staged_root)
