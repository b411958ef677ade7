"""Named views over stored tables, for teams that query them with SQL.

``register_tables`` exposes each ``<root>/<name>.parquet`` table as a
temporary view, and ``register_frames`` names intermediate DataFrames, so
``spark.sql`` queries and CTEs can join them; Catalyst plans SQL and
DataFrame code the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_tables(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register ``<root>/<name>.parquet`` as a temporary view called ``name``."""
    for name in names:
        spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").createOrReplaceTempView(name)


def register_frames(frames: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
