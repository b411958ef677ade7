"""Corrections: pick the latest version of every event.

An event is identified by ``EVENT_KEY``.  The same event can arrive again
as a correction (later ``arrival_tm``) or as an exact redelivery.  The kept
version has the greatest arrival time (null arrivals lose), and versions
tied on arrival are ordered by their payload, nulls lowest, so copies
collapse to one row and the choice never depends on input order.

Selection is one aggregation per class: ``max`` of a struct that leads with
the arrival time and then the payload.  Spark's struct ordering puts nulls
first, which is exactly "nulls lowest".  The aggregation runs partially on
the map side, so redelivered copies and hot keys shrink before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.joins import join_null_safe
from tickflow.schema import (
    EOD_ORDER, EVENT_KEY, QUOTE, QUOTE_COLUMNS, QUOTE_PAYLOAD, TRADE,
    TRADE_COLUMNS, TRADE_PAYLOAD,
)


def _latest(rows: DataFrame, key: list[str], order: list[str], rest: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (then ``rest``), nulls lowest."""
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    agg = rows.groupBy(*key).agg(best)
    return agg.select(*key, *[F.col(f"__best.{c}").alias(c) for c in order + rest])


def latest_trades(events: DataFrame) -> DataFrame:
    """Latest version of each trade, with the 8 end-of-day trade columns."""
    trades = events.where(F.col("rec_type") == TRADE)
    out = _latest(trades, ["rec_type", *EVENT_KEY], ["arrival_tm", *TRADE_PAYLOAD], [])
    return out.select(*TRADE_COLUMNS)


def latest_quotes(events: DataFrame, known: Column | None = None) -> DataFrame:
    """Latest version of each quote, with the 11 end-of-day quote columns.

    Given a condition ``known``, a column of that name is added: the payload of
    the latest version among the rows that meet it, null if none does.
    """
    quotes = events.where(F.col("rec_type") == QUOTE)
    if known is None:
        return _latest(quotes, ["rec_type", *EVENT_KEY], ["arrival_tm", *QUOTE_PAYLOAD], []).select(*QUOTE_COLUMNS)
    version = F.struct("arrival_tm", *QUOTE_PAYLOAD)
    both = quotes.groupBy("rec_type", *EVENT_KEY).agg(F.max(version).alias("__best"), F.max(F.when(known, version)).alias("known"))
    return both.select("*", "__best.*").select(*QUOTE_COLUMNS, "known")


def latest_sized_trades(trades: DataFrame) -> DataFrame:
    """Latest version of each trade of a feed with sizes, without unusable ones.

    Versions tied on arrival and price go to the greatest size.  Trades with
    no symbol, time, price or size, or with a size below 0, are left out
    after the selection, so a correction can withdraw a trade.
    """
    kept = _latest(trades, EVENT_KEY, ["arrival_tm", "trade_pr", "trade_size"], [])
    known = F.col("symbol").isNotNull() & F.col("event_tm").isNotNull() & F.col("trade_pr").isNotNull()
    return kept.where(known & (F.col("trade_size") >= 0))


def latest_events(events: DataFrame, ties: str = "one") -> DataFrame:
    """Latest version of every trade and quote in one pass; bad rows are dropped.

    Trades and quotes are selected apart (the class is part of the key) and
    keep their own payloads: trade rows have null bid and ask columns, quote
    rows a null trade price.  The 12 end-of-day columns are returned.

    With ``ties="all"`` every row tied on its key's latest arrival is kept,
    exact copies included, instead of one row per key.
    """
    rows = events.where(F.col("rec_type").isin(TRADE, QUOTE))
    if ties == "all":
        return latest_arrival_rows(rows).select(*EOD_ORDER)
    if ties != "one":
        raise ValueError(f"ties must be 'one' or 'all', not {ties!r}")
    payload = ["trade_pr", *QUOTE_PAYLOAD]
    out = _latest(rows, ["rec_type", *EVENT_KEY], ["arrival_tm", *payload], [])
    return out.select(*EOD_ORDER)


def latest_arrival_rows(rows: DataFrame) -> DataFrame:
    """Every row whose arrival equals the latest arrival of its own class and key.

    The latest arrival per key is a partial (map-side) aggregate; the rows
    are then matched to it on the full key and arrival, nulls matching.
    """
    key = ["rec_type", *EVENT_KEY]
    maxima = rows.groupBy(*key).agg(F.max("arrival_tm").alias("arrival_tm"))
    return join_null_safe(rows, maxima, [*key, "arrival_tm"], "left_semi")


def project_trades(rows: DataFrame) -> DataFrame:
    """Trade rows with the 8 end-of-day trade columns."""
    return rows.where(F.col("rec_type") == TRADE).select(*TRADE_COLUMNS)


def project_quotes(rows: DataFrame) -> DataFrame:
    """Quote rows with the 11 end-of-day quote columns."""
    return rows.where(F.col("rec_type") == QUOTE).select(*QUOTE_COLUMNS)


def split_classes(eod: DataFrame) -> tuple[DataFrame, DataFrame]:
    """End-of-day rows split into (trades, quotes) with their own columns."""
    return project_trades(eod), project_quotes(eod)


def max_arrival_per_key(events: DataFrame) -> DataFrame:
    """Greatest non-null arrival time per class and event key."""
    rows = events.where(F.col("rec_type").isin(TRADE, QUOTE))
    return rows.groupBy("rec_type", *EVENT_KEY).agg(F.max("arrival_tm").alias("arrival_tm"))


def latest_arrival_semi_join(events: DataFrame) -> DataFrame:
    """Literal correction rule matching on arrival time alone.

    Per class, keep every row whose ``arrival_tm`` equals the latest arrival
    of *some* event key of that class.  Superseded versions survive when
    their arrival happens to be another key's latest; copies all stay.  The
    set of latest arrival times is one row per distinct time per class (file
    arrival times), reduced by a partial aggregation before the semi join.
    """
    rows = events.where(F.col("rec_type").isin(TRADE, QUOTE)).select(*EOD_ORDER)
    maxima = (max_arrival_per_key(rows)
              .where(F.col("arrival_tm").isNotNull())
              .select("rec_type", "arrival_tm").distinct())
    return rows.join(maxima, ["rec_type", "arrival_tm"], "left_semi").select(*EOD_ORDER)


def _price(rec_type: Column) -> Column:
    return F.when(rec_type == TRADE, F.col("trade_pr")).otherwise(F.col("bid_pr"))


def correction_audit(events: DataFrame) -> DataFrame:
    """Every corrected event: number of distinct versions and first and kept price."""
    rows = events.where(F.col("rec_type").isin(TRADE, QUOTE)).select(*EOD_ORDER).distinct()
    order = F.struct("arrival_tm", "trade_pr", *QUOTE_PAYLOAD, _price(F.col("rec_type")).alias("price"))
    agg = rows.groupBy("rec_type", *EVENT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("arrival_tm").alias("first_arrival_tm"),
        F.max("arrival_tm").alias("last_arrival_tm"),
        F.min(order).alias("__first"),
        F.max(order).alias("__last"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "rec_type", *EVENT_KEY, "versions", "first_arrival_tm", "last_arrival_tm",
        F.col("__first.price").alias("first_price"),
        F.col("__last.price").alias("last_price"),
    )


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Trade and quote rows occurring more than once with identical content."""
    cols = [c for c in events.columns if c != "partition"]
    rows = events.where(F.col("rec_type").isin(TRADE, QUOTE))
    counted = rows.groupBy(*cols, "partition").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(*cols, "copies")


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: latest version per class and key over stored and incoming rows.

    Order of batches does not matter and merging a batch twice changes
    nothing, because the rule is a maximum over the union.
    """
    cols = list(EOD_ORDER)
    both = stored.select(*cols).unionByName(incoming.select(*cols))
    return latest_events(both.withColumn("partition", F.col("rec_type")))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are not in ``before`` (added or changed), nulls matching."""
    return join_null_safe(after.select(*EOD_ORDER), before.select(*EOD_ORDER), EOD_ORDER, "left_anti")
