"""The stored tables and how they are laid out.

* staged events: ``<root>/partition=<T|Q|B>/`` — replaced whole on each run.
* end-of-day trades and quotes: ``<root>/trade_dt=<date>/`` — a run replaces
  only the dates it writes (dynamic partition overwrite), so a batch of
  dates can be re-run after a stop without touching other dates.
* enriched quotes: ``<root>/date=<date>/`` — same rule.

Readers take the table root and filter on the partition column, so Spark
prunes folders instead of listing or reading other dates and classes.
Writers use Spark's commit protocol: a failed write raises and leaves no
partial partition behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.schema import (
    ENRICHED_COLUMNS, EVENT_COLUMNS, PRICE_TYPE, QUOTE_COLUMNS, TRADE_COLUMNS, event_schema,
)


def _schema_of(columns: list[str], price_type: T.DecimalType = PRICE_TYPE) -> T.StructType:
    fields = {f.name: f for f in event_schema(price_type).fields}
    return T.StructType([T.StructField(c, fields[c].dataType) for c in columns])


def enriched_schema(price_type: T.DecimalType = PRICE_TYPE) -> T.StructType:
    from tickflow.schema import avg_type, movement_type

    base = {f.name: f.dataType for f in event_schema(price_type).fields}
    types = {
        **base,
        "last_trade_pr": price_type,
        "last_mov_avg_pr": avg_type(price_type),
        "bid_pr_mv": movement_type(price_type),
        "ask_pr_mv": movement_type(price_type),
    }
    return T.StructType([T.StructField(c, types[c]) for c in ENRICHED_COLUMNS])


# ---------------------------------------------------------------- readers

def read_events(spark: SparkSession, path: str, price_type: T.DecimalType = PRICE_TYPE) -> DataFrame:
    """A table in the 13-column common event schema."""
    return spark.read.schema(event_schema(price_type)).parquet(path).select(*EVENT_COLUMNS)


def scan_record_class(spark: SparkSession, staged_root: str, rec_class: str) -> DataFrame:
    """Rows of one record class from the staged table; other class folders are pruned."""
    df = spark.read.schema(event_schema()).parquet(staged_root)
    return df.where(F.col("partition") == F.lit(rec_class)).select(*EVENT_COLUMNS)


def scan_trade_date(spark: SparkSession, root: str, columns: list[str], dates: list) -> DataFrame:
    """Rows of the given trade dates from a table partitioned by ``trade_dt``.

    ``None`` in ``dates`` selects the rows stored without a date.  The
    filter is on the partition column, so other date folders are pruned.
    """
    df = spark.read.schema(_schema_of(columns)).parquet(root)
    known = [d for d in dates if d is not None]
    cond = F.col("trade_dt").isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("trade_dt").isNull()
    return df.where(cond).select(*columns)


def read_eod_trades(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_schema_of(TRADE_COLUMNS)).parquet(root).select(*TRADE_COLUMNS)


def read_eod_quotes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_schema_of(QUOTE_COLUMNS)).parquet(root).select(*QUOTE_COLUMNS)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched quotes, with ``trade_dt`` restored from the ``date=`` folders."""
    schema = enriched_schema()
    stored = T.StructType([f for f in schema.fields if f.name != "trade_dt"] + [T.StructField("date", T.DateType())])
    df = spark.read.schema(stored).parquet(root)
    return df.withColumnRenamed("date", "trade_dt").select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- writers

def write_by_record_class(events: DataFrame, staged_root: str) -> None:
    """Write the staged table, one folder per class, replacing the target whole."""
    (events.select(*EVENT_COLUMNS).write
     .mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("partition").parquet(staged_root))


def write_by_trade_date(rows: DataFrame, root: str, overwrite: str = "dynamic") -> None:
    """Write rows one folder per ``trade_dt``, replacing only the dates written.

    With ``overwrite="static"`` the whole target is replaced instead.  Rows
    are clustered by date first, and Spark splits large dates, so the number
    of files follows the amount of data and not the number of tasks.
    """
    (rows.hint("rebalance", "trade_dt").write
     .mode("overwrite").option("partitionOverwriteMode", overwrite)
     .partitionBy("trade_dt").parquet(root))


def write_analytical(enriched: DataFrame, root: str) -> None:
    """Write enriched quotes one folder per ``date``, replacing only those dates.

    A failed write raises; nothing is swallowed.  Rows are sorted by event
    time within each file.
    """
    out = enriched.select(*ENRICHED_COLUMNS).withColumnRenamed("trade_dt", "date")
    (out.hint("rebalance", "date").sortWithinPartitions("date", "event_tm").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(root))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def partition_values(spark: SparkSession, root: str, column: str) -> list:
    """Values of a date partition column, from the folder names alone.

    Lists ``<root>/<column>=<value>`` folders without opening any file; the
    Hive null folder gives None.  A missing root gives an empty list.
    """
    import datetime as dt

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not path_exists(spark, root):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(f"{column}="):
            continue
        value = name.split("=", 1)[1]
        out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value))
    return out
