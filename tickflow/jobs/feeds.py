"""Jobs over the raw feed lines: scanning, normalising, classifying, quarantining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tickflow.jobs.common import csv_lines, json_lines
from tickflow.operators import normalize as n
from tickflow.plans.ingest import (
    MalformedFeedError, ingest_feeds as _ingest, run_ingest, run_ingest_folders, run_strict_ingest,
)
from tickflow.schema import PRICE_TYPE, event_schema
from tickflow.session import fresh_work_path
from tickflow.sources import feeds as src
from tickflow.sources.tables import read_events


def scan_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line of both feeds, tagged with its feed."""
    return src.scan_raw_lines(csv_lines(spark, root), json_lines(spark, root))


def normalize_csv_feed(spark: SparkSession, root: str) -> DataFrame:
    """CSV lines as typed common events, bad lines as B rows."""
    return n.normalize_csv_feed(csv_lines(spark, root))


def normalize_json_feed(spark: SparkSession, root: str) -> DataFrame:
    """JSON lines as typed common events, bad lines as B rows."""
    return n.normalize_json_feed(spark, json_lines(spark, root))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return n.parse_feeds(spark, csv_lines(spark, root), json_lines(spark, root))


def classify_records(spark: SparkSession, root: str) -> DataFrame:
    """Each line of both feeds tagged T, Q or B."""
    return n.classify_records(_parsed(spark, root))


def feed_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: lines, trades, quotes and bad records."""
    return n.feed_line_counts(_parsed(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bad lines with origin, raw text and reason, written next to the staged events."""
    out = fresh_work_path(spark, "ingest")
    run_ingest(spark, csv_lines(spark, root), json_lines(spark, root), f"{out}/staged", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Staged events of both feeds, written by class and read back."""
    out = fresh_work_path(spark, "ingest")
    run_ingest(spark, csv_lines(spark, root), json_lines(spark, root), f"{out}/staged")
    return read_events(spark, f"{out}/staged")


def ingest_text_folders(spark: SparkSession, root: str, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """Staged events of the text files below ``data/csv`` and ``data/json`` of ``root``.

    Files lie two levels deep, in a folder for each delivery.  The events are
    written by class and read back.
    """
    staged = f"{fresh_work_path(spark, 'ingest')}/staged"
    data = f"{root.rstrip('/')}/data"
    run_ingest_folders(spark, f"{data}/csv/*/*", f"{data}/json/*/*", staged, price_type=price_type)
    return read_events(spark, staged, price_type)


def strict_ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Strict ingest: the staged events, or no rows when any line is malformed."""
    out = fresh_work_path(spark, "strict-ingest")
    try:
        run_strict_ingest(spark, csv_lines(spark, root), json_lines(spark, root), f"{out}/staged")
    except MalformedFeedError:
        return spark.createDataFrame([], event_schema())
    return read_events(spark, f"{out}/staged")


def ingest_feeds_in_memory(spark: SparkSession, root: str) -> DataFrame:
    """Staged events of both feeds without storing them."""
    return _ingest(spark, csv_lines(spark, root), json_lines(spark, root))
