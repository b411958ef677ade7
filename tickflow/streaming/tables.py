"""Streaming upserts into the end-of-day tables and derived tables.

Corrections can arrive at any time and must replace earlier versions, and
no event is ever dropped for being late, so a watermark cannot bound the
state.  The state lives in the stored tables instead: every micro-batch is
reduced to its latest versions, merged with the stored rows of the trade
dates it touches, and those dates are rewritten.  The merge is a maximum
over the union, so replaying a batch after a restart changes nothing and
batch order does not matter.  Derived tables (moving averages, enriched
quotes, minute bars) are then recomputed for the dates the batch can
change and replace only those dates.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.corrections import latest_events, merge_latest
from tickflow.plans.eod import read_eod, write_eod
from tickflow.schema import EOD_ORDER
from tickflow.sources.tables import path_exists


class EodUpsert:
    """``foreachBatch`` handler that upserts a batch into the end-of-day tables.

    ``on_dates`` is called after each batch with the trade dates the batch
    touched (None stands for a null date).  ``checkpoint`` is that of the
    stream: batches are numbered anew in a new one, so their staged rows are
    kept apart by its id.
    """

    def __init__(
        self,
        trade_root: str,
        quote_root: str,
        staging_root: str,
        on_dates: Callable[[SparkSession, list], None] | None = None,
        checkpoint: str | None = None,
    ):
        self.trade_root = trade_root
        self.quote_root = quote_root
        self.staging_root = staging_root
        self.on_dates = on_dates
        self.checkpoint = checkpoint

    def _stream(self, spark: SparkSession) -> str:
        """The id in the stream's checkpoint, or a fixed name for batches without a stream."""
        if self.checkpoint is None:
            return "direct"
        return json.loads(spark.read.text(f"{self.checkpoint}/metadata").first()[0])["id"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = latest_events(batch)
        touched_rows = incoming.select("trade_dt").distinct().collect()
        if not touched_rows:
            return
        touched = [r.trade_dt for r in touched_rows]
        # Spark cannot overwrite folders it is reading, so the merged dates
        # are staged first; the staging folder is unique to the batch. If it is
        # complete, this is a replay, and the stored dates may be half replaced:
        # only the staged rows are whole then.
        staging = f"{self.staging_root}/{self._stream(spark)}/batch={batch_id}"
        if not path_exists(spark, f"{staging}/_SUCCESS"):
            merged = incoming
            if path_exists(spark, self.trade_root) or path_exists(spark, self.quote_root):
                merged = merge_latest(self._stored(spark, touched), incoming)
            merged.select(*EOD_ORDER).write.mode("overwrite").parquet(staging)
        write_eod(spark.read.parquet(staging).select(*EOD_ORDER), self.trade_root, self.quote_root)
        if self.on_dates is not None:
            self.on_dates(spark, touched)

    def _stored(self, spark: SparkSession, dates: list) -> DataFrame:
        """Stored rows of the given dates (folders of other dates are pruned).

        A table not written yet reads as empty.
        """
        from tickflow.schema import QUOTE_COLUMNS, TRADE_COLUMNS
        from tickflow.sources.tables import scan_trade_date

        empty = spark.createDataFrame([], eod_schema())
        parts = [empty]
        if path_exists(spark, self.trade_root):
            parts.append(scan_trade_date(spark, self.trade_root, TRADE_COLUMNS, dates))
        if path_exists(spark, self.quote_root):
            parts.append(scan_trade_date(spark, self.quote_root, QUOTE_COLUMNS, dates))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out.select(*EOD_ORDER)


def eod_schema():
    """The 12 end-of-day columns (common schema without ``partition``)."""
    from pyspark.sql import types as T

    from tickflow.schema import event_schema

    fields = {f.name: f for f in event_schema().fields}
    return T.StructType([fields[c] for c in EOD_ORDER])


def start_eod_upsert(
    events: DataFrame,
    handler: EodUpsert,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of a stream of staged events."""
    handler.checkpoint = checkpoint
    writer = events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_eod(spark: SparkSession, handler: EodUpsert) -> DataFrame:
    """The end-of-day tables as they stand."""
    return read_eod(spark, handler.trade_root, handler.quote_root)

