"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.corrections import latest_events, latest_sized_trades, split_classes
from tickflow.sources.feeds import read_line_table
from tickflow.sources.tables import read_events
from tickflow.session import stage_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def tick_events(spark: SparkSession, root: str) -> DataFrame:
    """The staged event table."""
    return read_events(spark, table_path(root, "tick_events"))


def late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """A later staged batch in the same schema."""
    return read_events(spark, table_path(root, "late_ticks"))


def sized_trades(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable trades of the feed that carries trade sizes."""
    return latest_sized_trades(spark.read.parquet(table_path(root, "sized_trades")))


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_line_table(spark, table_path(root, "csv_lines"))


def json_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_line_table(spark, table_path(root, "json_lines"))


def eod(spark: SparkSession, root: str) -> DataFrame:
    """Latest trades and quotes of the staged events, staged once as a table.

    The end-of-day rows feed several branches of most jobs; storing them
    once (as the end-of-day load does) means every branch reads a pruned
    columnar table instead of re-running the correction aggregate.
    """
    return stage_table(latest_events(tick_events(spark, root)), "eod")


def eod_classes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Latest (trades, quotes) of the staged events."""
    return split_classes(eod(spark, root))
