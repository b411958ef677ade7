"""Market-quality reports on latest trades and quotes.

All reports are grouped aggregations (with map-side partial aggregation) or
as-of lookups built on the running scans of ``timeline``; none
collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickflow.functions.numeric import exact_mean
from tickflow.functions.time import MICROS_PER_MINUTE, micros, truncate_micros
from tickflow.operators.joins import join_null_safe
from tickflow.operators.timeline import TASK_ROWS, instant_frames, prefix_by_time, trade_instants
from tickflow.schema import PRICE_TYPE, SERIES, avg_type, movement_type, spread_type

_ORDER_FIELDS = ("event_tm", "event_seq_nb", "exchange", "trade_pr")


def _bars(trades: DataFrame, keys: list[Column | str]) -> DataFrame:
    order = F.struct(*_ORDER_FIELDS)
    return trades.groupBy(*keys).agg(
        F.min(order).alias("__open"),
        F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"),
        F.max(order).alias("__last"),
        F.count(F.lit(1)).alias("trades"),
    )


def daily_trade_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, last price and trade count per symbol-day."""
    b = _bars(trades, SERIES)
    return b.select(
        *SERIES,
        F.col("__open.trade_pr").alias("open_pr"), "high_pr", "low_pr",
        F.col("__last.trade_pr").alias("last_pr"), "trades",
    )


def minute_trade_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, last price and trade count per symbol and minute; empty minutes give no row."""
    minute = truncate_micros(F.col("event_tm"), MICROS_PER_MINUTE).alias("minute")
    b = _bars(trades, [*SERIES, minute])
    return b.select(
        *SERIES, "minute",
        F.col("__open.trade_pr").alias("open_pr"), "high_pr", "low_pr",
        F.col("__last.trade_pr").alias("last_pr"), "trades",
    )


def realized_volatility(trades: DataFrame, step_us: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """How strongly each symbol-day's price moved from one clock mark to the next.

    Marks are the whole steps of the clock from the first at or after the
    series' first trade to the first at or after its last; a mark's price is
    that of the latest trade up to it.  ``realized_vol`` is the root of the
    sum of squared log returns between marks, ``max_move`` the greatest of
    them.  A step without trades has a return of 0 and changes neither, so
    only steps with trades are kept; they are still counted in ``returns``.
    Trades without a date, symbol, time or positive price are left out.
    """
    known = F.col("trade_dt").isNotNull() & F.col("symbol").isNotNull() & F.col("event_tm").isNotNull()
    mark = F.ceil(micros(F.col("event_tm")) / F.lit(step_us)).cast("long").alias("mark")
    steps = trades.where(known & (F.col("trade_pr") > 0)).groupBy(*SERIES, mark).agg(
        F.max(F.struct("event_tm", "event_seq_nb", "exchange", "trade_pr")).alias("__last")
    )
    price = F.col("__last.trade_pr").cast("double")
    # One row for each step that has trades, whatever their number.
    earlier = F.lag(price).over(Window.partitionBy(*SERIES).orderBy("mark"))
    moves = steps.select(*SERIES, "mark", F.log(price / earlier).alias("move"))
    return moves.groupBy(*SERIES).agg(
        (F.max("mark") - F.min("mark")).alias("returns"),
        F.sqrt(F.coalesce(F.sum(F.col("move") * F.col("move")), F.lit(0.0))).alias("realized_vol"),
        F.coalesce(F.max(F.abs("move")), F.lit(0.0)).alias("max_move"),
    )


def quote_spread_daily(quotes: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """Per symbol-day: quotes, exact mean / min / max spread, locked, crossed, mean sizes."""
    spread = (F.col("ask_pr") - F.col("bid_pr")).cast(spread_type(price_type))
    agg = quotes.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum(spread).alias("__sum"),
        F.count(spread).alias("__n"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        F.count(F.when(F.col("ask_pr") == F.col("bid_pr"), 1)).alias("locked"),
        F.count(F.when(F.col("ask_pr") < F.col("bid_pr"), 1)).alias("crossed"),
        F.avg(F.col("bid_size").cast("double")).alias("avg_bid_size"),
        F.avg(F.col("ask_size").cast("double")).alias("avg_ask_size"),
    )
    mean_type = avg_type(spread_type(price_type))
    return agg.select(
        *SERIES, "quotes",
        exact_mean(F.col("__sum"), F.col("__n"), mean_type).alias("avg_spread"),
        "min_spread", "max_spread", "locked", "crossed", "avg_bid_size", "avg_ask_size",
    )


def crossed_locked_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes whose ask is at or below their bid, tagged 'locked' or 'crossed'."""
    bad = quotes.where(F.col("ask_pr") <= F.col("bid_pr"))
    state = F.when(F.col("ask_pr") == F.col("bid_pr"), "locked").otherwise("crossed")
    return bad.select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "bid_pr", "ask_pr", state.alias("state")
    )


def exchange_trade_share(trades: DataFrame) -> DataFrame:
    """Each exchange's share of a symbol-day's trades (shares of a symbol-day sum to 1)."""
    per = trades.groupBy(*SERIES, "exchange").agg(F.count(F.lit(1)).alias("trades"))
    total = F.sum("trades").over(Window.partitionBy(*SERIES))
    return per.select(*SERIES, "exchange", "trades", (F.col("trades") / total).cast("double").alias("share"))


def bbo_at_instants(quotes: DataFrame, query_instants: DataFrame | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Best bid and offer across exchanges in force at each queried instant.

    Each exchange's standing quote at time t is its latest quote of the
    symbol-day at or before t (ties to the greatest sequence number); quotes
    never expire within the day.  Every queried instant is paired with the
    exchanges that quote its symbol on its day, and the standing quotes are
    carried forward by one running maximum per exchange.  ``query_instants``
    holds ``(trade_dt, symbol, event_tm)``; without it the quotes' own instants
    are queried.  One row per distinct queried instant with a time is returned,
    if the symbol has any quote that day.
    """
    venue_series = [*SERIES, "exchange"]
    q = quotes.where(F.col("event_tm").isNotNull())
    standing = F.struct("event_tm", "event_seq_nb", "bid_pr", "ask_pr")
    quoted = q.groupBy(*venue_series, "event_tm").agg(F.max(standing).alias("__quote"), F.lit(False).alias("__q"))
    asked = q if query_instants is None else query_instants.where(F.col("event_tm").isNotNull())
    asked = asked.select(*SERIES, "event_tm").distinct()
    pairs = join_null_safe(asked, q.select(*venue_series).distinct(), SERIES, "inner").select(
        *venue_series, "event_tm", F.lit(None).cast(quoted.schema["__quote"].dataType).alias("__quote"), F.lit(True).alias("__q")
    )
    run = prefix_by_time(quoted.unionByName(pairs), venue_series, "event_tm", {"__standing": ("__quote", "max")}, task_rows)
    at = run.where(F.col("__q")).groupBy(*SERIES, "event_tm").agg(
        F.max("__standing.bid_pr").alias("best_bid"),
        F.min("__standing.ask_pr").alias("best_ask"),
        F.collect_list("__standing.bid_pr").alias("__bids"),
        F.collect_list("__standing.ask_pr").alias("__asks"),
    )

    def at_best(prices: str, best: str) -> Column:
        return F.size(F.filter(prices, lambda p: p == F.col(best))).cast("long")

    return at.select(
        *SERIES, "event_tm", "best_bid", "best_ask",
        at_best("__bids", "best_bid").alias("bid_exchanges"),
        at_best("__asks", "best_ask").alias("ask_exchanges"),
    )


def best_bid_offer(quotes: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Best bid and offer across exchanges in force at each quote.

    A quote without a time stands on its own row only.
    """
    best = bbo_at_instants(quotes, None, task_rows)
    out = join_null_safe(quotes, best, [*SERIES, "event_tm"], "left")
    timed = F.col("event_tm").isNotNull()

    def alone(price: str) -> Column:
        return F.col(price).isNotNull().cast("long")

    return out.select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
        F.when(timed, F.col("best_bid")).otherwise(F.col("bid_pr")).alias("best_bid"),
        F.when(timed, F.col("best_ask")).otherwise(F.col("ask_pr")).alias("best_ask"),
        F.when(timed, F.coalesce("bid_exchanges", F.lit(0))).otherwise(alone("bid_pr")).alias("bid_exchanges"),
        F.when(timed, F.coalesce("ask_exchanges", F.lit(0))).otherwise(alone("ask_pr")).alias("ask_exchanges"),
    )


def trades_outside_bbo(
    trades: DataFrame, quotes: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Trades priced above the best offer or below the best bid in force at their time.

    The best bid and offer are those of ``bbo_at_instants`` at the trade's
    instant, over all exchanges.  ``side`` is 'above_ask' or 'below_bid';
    ``distance`` is how far outside the quote the price lies.
    """
    best = bbo_at_instants(quotes, trades, task_rows).select(*SERIES, "event_tm", "best_bid", "best_ask")
    joined = join_null_safe(trades, best, [*SERIES, "event_tm"], "inner")
    above = F.col("trade_pr") > F.col("best_ask")
    below = F.col("trade_pr") < F.col("best_bid")
    out = joined.where(above | below)
    return out.select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "best_bid", "best_ask",
        F.when(above, "above_ask").otherwise("below_bid").alias("side"),
        F.when(above, F.col("trade_pr") - F.col("best_ask")).otherwise(F.col("best_bid") - F.col("trade_pr"))
        .alias("distance"),
    )


def trade_with_prevailing_quote(trades: DataFrame, quotes: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Each trade with the latest quote of its symbol and exchange at or before it."""
    venue_series = [*SERIES, "exchange"]
    q = quotes.where(F.col("event_tm").isNotNull())
    standing = F.struct(F.col("event_tm").alias("quote_tm"), "event_seq_nb", "bid_pr", "ask_pr")
    quote_side = q.groupBy(*venue_series, "event_tm").agg(F.max(standing).alias("w"), F.lit(False).alias("t"))
    trade_side = trades.select(
        *venue_series, "event_tm", F.lit(None).cast(quote_side.schema["w"].dataType).alias("w"), F.lit(True).alias("t")
    )
    inst = (quote_side.unionByName(trade_side)
            .groupBy(*venue_series, "event_tm").agg(F.max("w").alias("w"), F.max("t").alias("t")))
    run = prefix_by_time(inst, venue_series, "event_tm", {"prevailing": ("w", "max")}, task_rows)
    found = run.where(F.col("t")).select(
        *venue_series, "event_tm",
        F.col("prevailing.quote_tm").alias("quote_tm"),
        F.col("prevailing.bid_pr").alias("bid_pr"),
        F.col("prevailing.ask_pr").alias("ask_pr"),
    )
    out = join_null_safe(trades, found, [*venue_series, "event_tm"], "left")
    return out.select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "quote_tm", "bid_pr", "ask_pr"
    )


def trade_price_outliers(
    trades: DataFrame, threshold: float = 0.2, price_type: DecimalType = PRICE_TYPE
) -> DataFrame:
    """Trades far from the 30-minute mean of the *other* trades of their symbol-day.

    ``ref_avg`` excludes the trade itself but keeps trades tied with it; a
    trade is an outlier when ``|trade_pr - ref_avg| > threshold * ref_avg``.
    """
    frames = instant_frames(trade_instants(trades)).select(*SERIES, "event_tm", "frame_sum", "frame_n")
    joined = join_null_safe(trades.where(F.col("trade_pr").isNotNull()), frames, [*SERIES, "event_tm"], "inner")
    ref = exact_mean(F.col("frame_sum") - F.col("trade_pr"), F.col("frame_n") - 1, avg_type(price_type))
    with_ref = joined.withColumn("ref_avg", ref)
    diff = F.col("trade_pr") - F.col("ref_avg")
    limit = F.col("ref_avg") * F.lit(str(threshold)).cast("decimal(10,4)")
    out = with_ref.where(F.col("ref_avg").isNotNull() & (F.abs(diff) > limit))
    return out.select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "ref_avg",
        (diff.cast("double") / F.col("ref_avg").cast("double")).alias("deviation"),
    )


def opening_gap(trades: DataFrame, closes_with_prior: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """First trade of each symbol-day against the prior-day close.

    ``closes_with_prior`` has one row per symbol-day with ``close_pr`` of
    the prior trading day already attached.
    """
    opens = daily_trade_bars(trades).select(*SERIES, "open_pr")
    out = join_null_safe(opens, closes_with_prior.select(*SERIES, "close_pr"), SERIES, "left")
    gap = (F.col("open_pr") - F.col("close_pr")).cast(movement_type(price_type))
    return out.select(*SERIES, "open_pr", "close_pr", gap.alias("gap"))


def most_active_symbols(trades: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` symbols of each trade date by number of trades.

    Ties go to the smaller symbol in code-point order.  Spark applies the
    rank limit per task before the shuffle, so each date sends at most
    ``top`` rows per task.
    """
    counts = trades.groupBy("trade_dt", "symbol").agg(F.count(F.lit(1)).alias("trades"))
    w = Window.partitionBy("trade_dt").orderBy(F.desc("trades"), F.asc("symbol"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("trade_dt", F.col("rank").cast("int"), "symbol", "trades")


def approx_distinct_symbols(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per trade date and exchange."""
    return trades.groupBy("trade_dt", "exchange").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_est")
    )


def trade_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile prices per symbol-day (mergeable sketches)."""
    q = F.percentile_approx(F.col("trade_pr").cast("double"), [0.05, 0.5, 0.95], accuracy)
    agg = trades.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("trades"), q.alias("__q"))
    return agg.select(
        *SERIES, "trades",
        F.col("__q")[0].alias("p05"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p95"),
    )


def arrival_lag_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile arrival lag in seconds per trade date."""
    lag = ((micros(F.col("arrival_tm")) - micros(F.col("event_tm"))) / F.lit(1_000_000.0)).alias("lag_s")
    lags = rows.select("trade_dt", lag)
    agg = lags.groupBy("trade_dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag_s", [0.5, 0.99], accuracy).alias("__q"),
        F.max("lag_s").alias("max_lag_s"),
    )
    return agg.select(
        "trade_dt", "events", F.col("__q")[0].alias("p50_lag_s"), F.col("__q")[1].alias("p99_lag_s"), "max_lag_s"
    )
