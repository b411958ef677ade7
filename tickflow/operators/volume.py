"""Reports on trades that carry a size: volume profiles, volume bars, execution costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickflow.functions.numeric import exact_mean
from tickflow.functions.time import MICROS_PER_MINUTE, truncate_micros
from tickflow.operators.joins import join_null_safe
from tickflow.operators.market import bbo_at_instants
from tickflow.operators.timeline import TASK_ROWS, prefix_by_time
from tickflow.schema import PRICE_TYPE, SERIES, avg_type

# Shares that one volume bar spans.
BAR_SHARES = 10_000
# How long after a trade its effect on the mid price is measured.
IMPACT_US = 5 * MICROS_PER_MINUTE
COST_TYPE = DecimalType(38, 5)


def _notional() -> Column:
    return F.sum(F.col("trade_pr") * F.col("trade_size"))


def trade_volume_profile(trades: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """Trades, volume, price range and average price per symbol-day and hour.

    ``vwap`` weighs each price by its size; it is null where nothing was
    traded.  ``volume_share`` is the hour's part of the day's volume.
    """
    hour = truncate_micros(F.col("event_tm"), 60 * MICROS_PER_MINUTE).alias("hour")
    hours = trades.groupBy(*SERIES, hour).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("trade_size").alias("volume"),
        F.min("trade_pr").alias("low_pr"), F.max("trade_pr").alias("high_pr"), _notional().alias("__notional"),
    )
    # A symbol-day has 24 hours at most.
    day = F.sum("volume").over(Window.partitionBy(*SERIES))
    return hours.select(
        *SERIES, "hour", "trades", "volume", "low_pr", "high_pr",
        exact_mean(F.col("__notional"), F.col("volume"), avg_type(price_type)).alias("vwap"),
        F.when(day != 0, F.col("volume").cast("double") / day.cast("double")).alias("volume_share"),
    )


def volume_bars(
    trades: DataFrame, shares: int = BAR_SHARES, task_rows: int = TASK_ROWS, price_type: DecimalType = PRICE_TYPE
) -> DataFrame:
    """Price bars that each span about ``shares`` traded shares.

    A trade's bar is the volume of the symbol-day's earlier trades divided by
    ``shares``, rounded down.  Trades are in order of time, sequence number
    and exchange, nulls first; no trade is split, so a large one can leave
    bar numbers unused.  The running volume is carried from instant to
    instant, and only the trades of one instant are numbered together.
    """
    instant = [*SERIES, "event_tm"]
    volumes = trades.groupBy(*instant).agg(F.sum("trade_size").alias("__volume"))
    totals = prefix_by_time(volumes, SERIES, "event_tm", {"__upto": ("__volume", "sum")}, task_rows)
    earlier = totals.select(*instant, (F.col("__upto") - F.col("__volume")).alias("__earlier"))
    order = ["event_seq_nb", "exchange"]
    tied = F.sum("trade_size").over(Window.partitionBy(*instant).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("__earlier") + F.coalesce(tied, F.lit(0))
    numbered = trades.join(earlier, instant).withColumn("bar", F.floor(before / F.lit(shares)).cast("long"))
    place = F.struct("event_tm", *order, "trade_pr")
    bars = numbered.groupBy(*SERIES, "bar").agg(
        F.min(place).alias("__first"), F.max(place).alias("__last"),
        F.max("trade_pr").alias("high_pr"), F.min("trade_pr").alias("low_pr"),
        F.count(F.lit(1)).alias("trades"), F.sum("trade_size").alias("volume"), _notional().alias("__notional"),
    )
    return bars.select(
        *SERIES, "bar",
        F.col("__first.event_tm").alias("start_tm"), F.col("__last.event_tm").alias("end_tm"),
        F.col("__first.trade_pr").alias("open_pr"), "high_pr", "low_pr", F.col("__last.trade_pr").alias("last_pr"),
        "trades", "volume", exact_mean(F.col("__notional"), F.col("volume"), avg_type(price_type)).alias("vwap"),
    )


def mid_prices(quotes: DataFrame, instants: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Half the sum of best bid and best ask at each queried instant; null when either is missing."""
    best = bbo_at_instants(quotes, instants, task_rows)
    half = F.lit("0.5").cast("decimal(2,1)")
    return best.select(*SERIES, "event_tm", ((F.col("best_bid") + F.col("best_ask")) * half).alias("mid"))


def execution_costs(
    trades: DataFrame, quotes: DataFrame, impact_us: int = IMPACT_US, task_rows: int = TASK_ROWS
) -> DataFrame:
    """What trading cost on each exchange, per symbol-day.

    ``cost`` is the distance of the trades from the market's mid price times
    their sizes, ``impact`` how far the mid moved in the trades' direction in
    the ``impact_us`` after them.  A trade counts for each as far as the mids
    it needs are known.  Both mids of all trades come from one scan of the quotes.
    """
    def later(tm: Column) -> Column:
        return F.timestamp_add("MICROSECOND", F.lit(impact_us), tm)

    # Trades of one exchange, instant and price act as one.
    sums = trades.groupBy(*SERIES, "exchange", "event_tm", "trade_pr").agg(
        F.count(F.lit(1)).alias("n"), F.sum("trade_size").alias("size")
    )
    times = trades.select(*SERIES, F.explode(F.array("event_tm", later(F.col("event_tm")))).alias("event_tm"))
    mids = mid_prices(quotes, times, task_rows)
    after = mids.select(*SERIES, F.col("event_tm").alias("__later"), F.col("mid").alias("mid_after"))
    priced = join_null_safe(sums.withColumn("__later", later(F.col("event_tm"))), mids, [*SERIES, "event_tm"], "left")
    priced = join_null_safe(priced, after, [*SERIES, "__later"], "left")
    size, away = F.col("size").cast("decimal(15,0)"), F.col("trade_pr") - F.col("mid")
    moved = F.col("mid_after") - F.col("mid")
    direction = F.when(away < 0, -moved).when(away == 0, moved * 0).otherwise(moved)
    out = priced.groupBy(*SERIES, "exchange").agg(
        F.sum("n").alias("trades"), F.sum("size").alias("volume"),
        F.coalesce(F.sum(F.when(F.col("mid").isNotNull(), F.col("size"))), F.lit(0)).alias("quoted_volume"),
        F.sum((size * F.abs(away)).cast(COST_TYPE)).cast(COST_TYPE).alias("cost"),
        F.sum(F.when(away.isNotNull(), size * direction).cast(COST_TYPE)).cast(COST_TYPE).alias("impact"),
        F.sum((size * F.col("mid")).cast(COST_TYPE)).cast("double").alias("__worth"),
    )
    bps = F.when(F.col("__worth") != 0, F.lit(10_000.0) * F.col("cost").cast("double") / F.col("__worth"))
    return out.withColumn("cost_bps", bps).drop("__worth")
