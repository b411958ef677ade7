"""Time-series operators on symbol-day timelines.

A series is one symbol on one trade date, over all exchanges.  The
operators here answer "as of time t" questions: the 30-minute moving
average at a trade, the last trade at or before a quote, running counts,
ranks and the day's close.

Design for scale
----------------
A plain window partitioned by series puts a whole symbol-day in one task,
and one very active symbol can hold a large share of all rows.  Three steps
keep every task bounded:

1. *Pre-aggregate to instants.*  Rows are first grouped by
   ``(series, event_tm)`` with partial (map-side) aggregation: sums, counts
   and the winning trade of the instant.  Everything "as of t" depends on
   the rows at or before t only through these per-instant values, so ties
   at one instant, however many, collapse before any shuffle.
2. *Cut long series into ranges of equal row count.*  A histogram over time
   of the series that exceed ``TASK_ROWS`` says where to cut.  Running values
   cross the cuts through one carried row for each range.  Series that fit in
   a task, usually nearly all, stay whole.
3. *Sweep instead of sliding.*  A moving sum adds each instant at its time and
   subtracts it just after it leaves the frame, so it is one running sum and
   no row is copied between ranges.  Decimals keep the sums exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickflow.functions.numeric import exact_mean
from tickflow.functions.time import MICROS_PER_MINUTE, MICROS_PER_SECOND, micros
from tickflow.operators.joins import join_null_safe
from tickflow.schema import PRICE_TYPE, SERIES, avg_type, movement_type
from tickflow.session import stage_table

WINDOW_US = 30 * MICROS_PER_MINUTE
# Rows of a series from which on it is cut into ranges of about this size.
TASK_ROWS = 1_000_000
# Cells of the histogram that says where to cut; a cell is never cut.
CELL_US = MICROS_PER_SECOND

_FIRST_KEY = -(2 ** 62)


def _agg(kind: str, col: Column) -> Column:
    if kind == "max":
        return F.max(col)
    if kind == "sum":
        return F.sum(col)
    raise ValueError(f"unknown running aggregate {kind!r}")


def time_ranges(rows: DataFrame, series: list[str], task_rows: int = TASK_ROWS) -> DataFrame | None:
    """``rows`` with ``__b``, the number of their time range; None if every series fits in a task.

    ``rows`` is a stored table with the sort key ``__key`` in microseconds.  A
    range holds at most ``task_rows`` rows and those of one histogram cell.
    """
    long = rows.groupBy(*series).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > task_rows).drop("__n")
    if long.isEmpty():
        return None
    rows = rows.withColumn("__cell", F.floor(F.col("__key") / F.lit(CELL_US)))
    cells = (join_null_safe(rows.where(F.col("__key").isNotNull()), long, series, "left_semi")
             .groupBy(*series, "__cell").agg(F.count(F.lit(1)).alias("__n")))
    earlier = Window.partitionBy(*series).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cuts = cells.select(
        *series, "__cell", F.floor(F.coalesce(F.sum("__n").over(earlier), F.lit(0)) / F.lit(task_rows)).alias("__b")
    )
    return join_null_safe(rows, cuts, [*series, "__cell"], "left").drop("__cell").fillna(0, ["__b"])


def prefix_by_time(
    instants: DataFrame,
    series: list[str],
    time_col: str,
    specs: dict[str, tuple[str, str]],
    task_rows: int = TASK_ROWS,
    descending: bool = False,
) -> DataFrame:
    """Running aggregates over time within each series, ties included.

    ``instants`` holds rows keyed by ``(series, time_col)``; rows sharing an
    instant are peers and get the same outputs.  ``specs``
    maps an output name to ``(input column, "max" | "sum")``; the output is
    the aggregate over all rows of the series at or before the row's time
    (at or after it when ``descending``).  Nulls are ignored; a running sum
    over no values is null.  A row with a null time compares with nothing:
    its outputs are null and it counts for no other row.  The instants are
    stored once, as they are counted before they are summed.
    """
    us = micros(F.col(time_col))
    stored = stage_table(instants.withColumn("__key", -us if descending else us), "instants")
    timed = F.col("__key").isNotNull()

    def running(rows: DataFrame, within: list[str], *more: str) -> DataFrame:
        upto = (Window.partitionBy(*within).orderBy("__key")
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return rows.select(
            *instants.columns,
            *[F.when(timed, _agg(kind, F.when(timed, F.col(src))).over(upto)).alias(name)
              for name, (src, kind) in specs.items()],
            *more,
        )

    d = time_ranges(stored, series, task_rows)
    if d is None:
        return running(stored, series)
    totals = d.where(timed).groupBy(*series, "__b").agg(
        *[_agg(kind, F.col(src)).alias(name) for name, (src, kind) in specs.items()]
    )
    earlier = Window.partitionBy(*series).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *series,
        "__b",
        *[_agg(kind, F.col(name)).over(earlier).alias(src) for name, (src, kind) in specs.items()],
        F.lit(_FIRST_KEY).cast("long").alias("__key"),
        F.lit(True).alias("__carry"),
    )
    both = d.withColumn("__carry", F.lit(False)).unionByName(carry, allowMissingColumns=True)
    return running(both, [*series, "__b"], "__carry").where(~F.col("__carry")).drop("__carry")


def trade_instants(trades: DataFrame) -> DataFrame:
    """Per series and instant: price sum and counts, and the winning trade.

    The winner among trades tied on one instant has the greatest
    ``(event_seq_nb, exchange)``.
    """
    return trades.groupBy(*SERIES, "event_tm").agg(
        F.sum("trade_pr").alias("inst_sum"),
        F.count("trade_pr").alias("inst_n"),
        F.count(F.lit(1)).alias("inst_trades"),
        F.max(F.struct("event_seq_nb", "exchange", "trade_pr")).alias("inst_win"),
    )


def instant_frames(
    instants: DataFrame,
    width_us: int = WINDOW_US,
    task_rows: int = TASK_ROWS,
    price_type: DecimalType = PRICE_TYPE,
) -> DataFrame:
    """Moving average over ``[t - width, t]`` at every trade instant.

    Adds ``frame_sum``, ``frame_n`` (priced trades), ``frame_trades`` and
    ``mov_avg_pr``, the exact mean rounded half up to the average type.
    """
    parts = {"frame_sum": "inst_sum", "frame_n": "inst_n", "frame_trades": "inst_trades"}
    enter = instants.withColumn("__in", F.lit(True))
    # An instant leaves the frames of all later times than its own plus the width.
    leave = instants.where(F.col("event_tm").isNotNull()).select(
        *SERIES,
        F.timestamp_add("MICROSECOND", F.lit(width_us + 1), F.col("event_tm")).alias("event_tm"),
        *[(-F.col(src)).cast(instants.schema[src].dataType).alias(src) for src in parts.values()],
        F.lit(False).alias("__in"),
    )
    swept = prefix_by_time(
        enter.unionByName(leave, allowMissingColumns=True), SERIES, "event_tm",
        {name: (src, "sum") for name, src in parts.items()}, task_rows,
    ).where(F.col("__in"))
    # A trade with no time has only its untimed peers in its frame, as in a
    # SQL range window.
    timed = F.col("event_tm").isNotNull()
    framed = swept.select(
        *instants.columns, *[F.when(timed, F.col(name)).otherwise(F.col(src)).alias(name) for name, src in parts.items()]
    )
    return framed.withColumn(
        "mov_avg_pr", exact_mean(F.col("frame_sum"), F.col("frame_n"), avg_type(price_type))
    )


def moving_avg_price(
    trades: DataFrame,
    width_us: int = WINDOW_US,
    task_rows: int = TASK_ROWS,
    price_type: DecimalType = PRICE_TYPE,
) -> DataFrame:
    """Each trade with the mean trade price of its series over ``[t - width, t]``.

    Both frame ends, ties and the trade itself are included; frames never
    reach into another day.  ``frame_trades`` counts the trades in the frame.
    """
    frames = instant_frames(trade_instants(trades), width_us, task_rows, price_type)
    stats = frames.select(*SERIES, "event_tm", "mov_avg_pr", "frame_trades")
    return join_null_safe(trades, stats, [*SERIES, "event_tm"], "left")


def closing_prices(frames: DataFrame) -> DataFrame:
    """Close per series: the moving average at the day's last trade instant."""
    last = frames.groupBy(*SERIES).agg(F.max(F.struct("event_tm", "mov_avg_pr")).alias("__last"))
    return last.select(
        *SERIES,
        F.col("__last.event_tm").alias("last_trade_tm"),
        F.when(F.col("__last.event_tm").isNotNull(), F.col("__last.mov_avg_pr")).alias("close_pr"),
    )


def closing_price_with_ties(trades: DataFrame, frames: DataFrame) -> DataFrame:
    """One row per trade tied on its series' last event time, with the close."""
    closes = closing_prices(frames).withColumnRenamed("last_trade_tm", "event_tm")
    return join_null_safe(trades, closes, [*SERIES, "event_tm"], "inner")


def prior_trading_dates(trade_dates: DataFrame, other_dates: DataFrame | None = None) -> DataFrame:
    """For every date, the latest earlier date having any trade (or null).

    The input is one row per calendar date, so the single ordered window
    here spans at most one row per day of history.
    """
    dates = trade_dates.select("trade_dt", F.lit(True).alias("has_trade"))
    if other_dates is not None:
        dates = dates.unionByName(other_dates.select("trade_dt", F.lit(False).alias("has_trade")))
    dates = (dates.where(F.col("trade_dt").isNotNull())
             .groupBy("trade_dt").agg(F.max("has_trade").alias("has_trade")))
    earlier = Window.orderBy("trade_dt").rowsBetween(Window.unboundedPreceding, -1)
    return dates.select(
        "trade_dt",
        F.max(F.when(F.col("has_trade"), F.col("trade_dt"))).over(earlier).alias("prior_dt"),
    )


def attach_prior_close(
    rows: DataFrame, trade_dates: DataFrame, closes: DataFrame, row_dates: DataFrame | None = None
) -> DataFrame:
    """Add ``prior_dt`` and the symbol's ``close_pr`` on that day; rows are kept.

    ``rows`` needs ``trade_dt`` and ``symbol``.  ``closes`` has one row per
    series, so the join keeps the row count.  ``row_dates`` lists the dates
    of ``rows`` when a cheaper source than ``rows`` itself is at hand.
    """
    dates = row_dates if row_dates is not None else rows.select("trade_dt")
    priors = prior_trading_dates(trade_dates, dates.distinct())
    # One row for each calendar date, so it is small at any scale.
    with_prior = rows.join(F.broadcast(priors), "trade_dt", "left")
    c = closes.select(
        F.col("trade_dt").alias("__close_dt"),
        F.col("symbol").alias("__close_symbol"),
        "close_pr",
    )
    cond = (with_prior["prior_dt"] == c["__close_dt"]) & (with_prior["symbol"] == c["__close_symbol"])
    return with_prior.join(c, cond, "left").drop("__close_dt", "__close_symbol")


def price_movement(rows: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """Bid and ask minus the prior close; null when either side is null."""
    mv = movement_type(price_type)
    return rows.withColumn("bid_pr_mv", (F.col("bid_pr") - F.col("close_pr")).cast(mv)).withColumn(
        "ask_pr_mv", (F.col("ask_pr") - F.col("close_pr")).cast(mv)
    )


def last_trade_at_instants(frames: DataFrame, query_instants: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Latest trade at or before each queried instant of a series.

    ``frames`` holds trade instants with their winner and moving average;
    ``query_instants`` holds ``(trade_dt, symbol, event_tm)`` rows.  Among
    trades at one instant the greatest ``(event_seq_nb, exchange)`` wins.
    Returns one row per queried instant with ``last_trade_pr`` and
    ``last_mov_avg_pr`` (null before the day's first trade).
    """
    win = F.struct(
        F.col("event_tm").alias("t"),
        F.col("inst_win.event_seq_nb").alias("seq"),
        F.col("inst_win.exchange").alias("exchange"),
        F.col("inst_win.trade_pr").alias("price"),
        F.col("mov_avg_pr").alias("avg"),
    )
    timed = frames.where(F.col("event_tm").isNotNull())
    trade_side = timed.select(*SERIES, "event_tm", win.alias("w"), F.lit(False).alias("q"))
    # One row per queried instant (a hash aggregate); an instant may then
    # hold a trade row and a query row, which the range window treats as peers.
    query_side = query_instants.select(*SERIES, "event_tm").distinct().select(
        *SERIES, "event_tm", F.lit(None).cast(trade_side.schema["w"].dataType).alias("w"), F.lit(True).alias("q")
    )
    inst = trade_side.unionByName(query_side)
    run = prefix_by_time(inst, SERIES, "event_tm", {"last": ("w", "max")}, task_rows)
    return run.where(F.col("q")).select(
        *SERIES,
        "event_tm",
        F.col("last.price").alias("last_trade_pr"),
        F.col("last.avg").alias("last_mov_avg_pr"),
    )


def asof_last_trade(
    quotes: DataFrame,
    trades: DataFrame,
    width_us: int = WINDOW_US,
    task_rows: int = TASK_ROWS,
    price_type: DecimalType = PRICE_TYPE,
) -> DataFrame:
    """Each quote with the price and moving average of the latest trade at or before it.

    Same series, any exchange; a trade at the quote's own instant counts.
    No time limit, nothing carries across days, the quote count is kept.
    """
    frames = instant_frames(trade_instants(trades), width_us, task_rows, price_type)
    at = last_trade_at_instants(frames, quotes.select(*SERIES, "event_tm"), task_rows)
    return join_null_safe(quotes, at, [*SERIES, "event_tm"], "left")


def running_trade_count(timeline: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Number of the series' trades at or before each row's time, ties included."""
    inst = (timeline.select(*SERIES, "event_tm", F.when(F.col("rec_type") == "T", 1).otherwise(0).alias("c"))
            .groupBy(*SERIES, "event_tm").agg(F.sum("c").cast("long").alias("c")))
    run = prefix_by_time(inst, SERIES, "event_tm", {"event_partition": ("c", "sum")}, task_rows)
    counts = run.select(*SERIES, "event_tm", F.coalesce("event_partition", F.lit(0)).cast("long").alias("event_partition"))
    return join_null_safe(timeline, counts, [*SERIES, "event_tm"], "left")


def rank_by_recency(trades: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``time_rank`` = 1 + number of the series' trades strictly later in time."""
    inst = trades.groupBy(*SERIES, "event_tm").agg(F.count(F.lit(1)).alias("c"))
    run = prefix_by_time(inst, SERIES, "event_tm", {"later_or_same": ("c", "sum")}, task_rows, descending=True)
    ranks = run.select(
        *SERIES, "event_tm",
        (F.coalesce(F.col("later_or_same") - F.col("c"), F.lit(0)) + 1).cast("int").alias("time_rank"),
    )
    return join_null_safe(trades, ranks, [*SERIES, "event_tm"], "left")


def fill_from_group_head(
    timeline: DataFrame,
    trades: DataFrame,
    width_us: int = WINDOW_US,
    task_rows: int = TASK_ROWS,
    price_type: DecimalType = PRICE_TYPE,
) -> DataFrame:
    """Every timeline row with the latest trade's price and average at or before it.

    Trades at an instant count for every row at that instant, so trade and
    quote rows at one time see the same winning trade.
    """
    frames = instant_frames(trade_instants(trades), width_us, task_rows, price_type)
    at = last_trade_at_instants(frames, timeline.select(*SERIES, "event_tm"), task_rows)
    return join_null_safe(timeline, at, [*SERIES, "event_tm"], "left")
