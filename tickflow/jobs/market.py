"""Market-quality report jobs on the latest trades and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.common import eod, eod_classes, sized_trades, tick_events
from tickflow.operators.corrections import latest_quotes, latest_trades
from tickflow.operators import market as m
from tickflow.operators import timeline as tl
from tickflow.operators import volume as v
from tickflow.session import stage_table


def daily_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, last and count per symbol over all exchanges."""
    trades = latest_trades(tick_events(spark, root))
    return m.daily_trade_bars(trades)


def minute_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute open, high, low, last and count per symbol."""
    trades = latest_trades(tick_events(spark, root))
    return m.minute_trade_bars(trades)


def quote_spread_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily quote quality per symbol: spreads, locked and crossed counts, sizes."""
    quotes = latest_quotes(tick_events(spark, root))
    return m.quote_spread_daily(quotes)


def crossed_locked_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Latest quotes whose ask is at or below their bid."""
    quotes = latest_quotes(tick_events(spark, root))
    return m.crossed_locked_quotes(quotes)


def exchange_trade_share(spark: SparkSession, root: str) -> DataFrame:
    """Each exchange's share of a symbol-day's latest trades."""
    trades = latest_trades(tick_events(spark, root))
    return m.exchange_trade_share(trades)


def best_bid_offer(spark: SparkSession, root: str) -> DataFrame:
    """Best bid and offer across exchanges in force at each latest quote."""
    quotes = latest_quotes(tick_events(spark, root))
    return m.best_bid_offer(quotes)


def trades_outside_bbo(spark: SparkSession, root: str) -> DataFrame:
    """Latest trades priced outside the best bid and offer across venues at their time."""
    trades, quotes = eod_classes(spark, root)
    return m.trades_outside_bbo(trades, quotes)


def trade_with_prevailing_quote(spark: SparkSession, root: str) -> DataFrame:
    """Each latest trade with the prevailing quote of its symbol and exchange."""
    trades, quotes = eod_classes(spark, root)
    return m.trade_with_prevailing_quote(trades, quotes)


def trade_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trades more than 20% away from the 30-minute mean of the other trades."""
    trades = latest_trades(tick_events(spark, root))
    return m.trade_price_outliers(trades)


def opening_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol-day's first trade against its prior-day close."""
    trades = latest_trades(tick_events(spark, root))
    frames = tl.instant_frames(tl.trade_instants(trades))
    closes = tl.closing_prices(frames)
    series = trades.select("trade_dt", "symbol").distinct()
    with_close = tl.attach_prior_close(series, trades.select("trade_dt").distinct(), closes)
    return m.opening_gap(trades, with_close)


def most_active_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The ten most traded symbols of each trade date."""
    trades = latest_trades(tick_events(spark, root))
    return m.most_active_symbols(trades)


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols traded per trade date and exchange."""
    trades = latest_trades(tick_events(spark, root))
    return m.approx_distinct_symbols(trades)


def trade_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile trade prices per symbol-day."""
    trades = latest_trades(tick_events(spark, root))
    return m.trade_price_quantiles(trades)


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile arrival lag per trade date."""
    return m.arrival_lag_quantiles(eod(spark, root))


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Volatility and greatest move of each symbol-day from its five-minute returns."""
    return m.realized_volatility(latest_trades(tick_events(spark, root)))


def trade_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trades, volume, average price and price range per symbol-day and hour."""
    return v.trade_volume_profile(sized_trades(spark, root))


def volume_bars(spark: SparkSession, root: str) -> DataFrame:
    """Price bars of about 10,000 traded shares each."""
    return v.volume_bars(stage_table(sized_trades(spark, root), "eod"))


def execution_costs(spark: SparkSession, root: str) -> DataFrame:
    """Cost and five-minute price impact of trading on each exchange."""
    trades = stage_table(sized_trades(spark, root), "eod")
    return v.execution_costs(trades, latest_quotes(tick_events(spark, root)))
