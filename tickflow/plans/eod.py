"""End-of-day load and late-batch merge.

The load keeps the latest version of each trade and quote event and
stores trades and quotes by trade date.  Only the dates present in the
input are replaced, so a batch of dates can be re-run after a stop and the
stored tables equal those of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.corrections import latest_events, merge_latest, split_classes
from tickflow.operators.joins import join_null_safe
from tickflow.schema import EOD_ORDER, EVENT_KEY, QUOTE, TRADE
from tickflow.session import stage_table
from tickflow.sources.tables import (
    path_exists, read_eod_quotes, read_eod_trades, scan_record_class, write_by_trade_date,
)


def eod_rows(staged: DataFrame) -> DataFrame:
    """Latest trades and quotes of the staged events, in one frame."""
    return latest_events(staged)


def write_eod(eod: DataFrame, trade_root: str, quote_root: str) -> None:
    """Store latest trades and quotes, replacing only the dates present."""
    trades, quotes = split_classes(eod)
    write_by_trade_date(trades, trade_root)
    write_by_trade_date(quotes, quote_root)


def run_eod_load(spark: SparkSession, staged_root: str, trade_root: str, quote_root: str) -> None:
    """Read the T and Q classes of the staged table and store their latest versions."""
    staged = scan_record_class(spark, staged_root, TRADE).unionByName(
        scan_record_class(spark, staged_root, QUOTE)
    )
    write_eod(eod_rows(staged), trade_root, quote_root)


def read_eod(spark: SparkSession, trade_root: str, quote_root: str) -> DataFrame:
    """Both stored end-of-day tables as one frame of 12 columns."""
    t = read_eod_trades(spark, trade_root)
    q = read_eod_quotes(spark, quote_root)
    return t.unionByName(q, allowMissingColumns=True).select(*EOD_ORDER)


def read_eod_dates(spark: SparkSession, trade_root: str, quote_root: str, dates: list) -> DataFrame:
    """Stored end-of-day rows of the given dates only (None selects undated rows)."""
    from tickflow.schema import QUOTE_COLUMNS, TRADE_COLUMNS
    from tickflow.sources.tables import scan_trade_date

    t = scan_trade_date(spark, trade_root, TRADE_COLUMNS, dates)
    q = scan_trade_date(spark, quote_root, QUOTE_COLUMNS, dates)
    return t.unionByName(q, allowMissingColumns=True).select(*EOD_ORDER)


def dates_of(rows: DataFrame) -> DataFrame:
    """Distinct non-null trade dates of some rows."""
    return rows.select("trade_dt").where(F.col("trade_dt").isNotNull()).distinct()


def merge_late_batch(stored_eod: DataFrame, late: DataFrame) -> DataFrame:
    """End-of-day rows after upserting a late staged batch.

    Only dates touched by the batch can change, so the merge reads the
    stored rows of those dates alone; other dates are passed through.
    """
    late_eod = latest_events(late)
    touched = late_eod.select("trade_dt").distinct()
    affected = join_null_safe(stored_eod, touched, ["trade_dt"], "left_semi")
    untouched = join_null_safe(stored_eod, touched, ["trade_dt"], "left_anti")
    return untouched.unionByName(merge_latest(affected, late_eod))


def eod_diff_dates(before: DataFrame, after: DataFrame, keep_null: bool = False) -> DataFrame:
    """Trade dates whose end-of-day rows differ (rows added, removed or changed).

    With ``keep_null`` a null date is reported too when rows without a
    date differ.
    """
    a = join_null_safe(after.select(*EOD_ORDER), before.select(*EOD_ORDER), EOD_ORDER, "left_anti")
    b = join_null_safe(before.select(*EOD_ORDER), after.select(*EOD_ORDER), EOD_ORDER, "left_anti")
    both = a.unionByName(b)
    return both.select("trade_dt").distinct() if keep_null else dates_of(both)


def affected_dates(before: DataFrame, after: DataFrame, late: DataFrame, keep_null: bool = False) -> DataFrame:
    """Trade dates whose enriched quotes change when merging ``late`` turns ``before`` into ``after``.

    A date is affected when its own rows differ, when its prior trading day
    differs, or when the trades of its prior trading day differ.  With
    ``keep_null`` the null date is reported when rows without a date differ
    (those rows form their own series with no prior day).  ``before`` and
    ``after`` may hold all versions of an event.  Only events of the late batch
    can differ, so only these are reduced to their latest versions and compared;
    of all others, just the dates are read.
    """
    from tickflow.operators.timeline import prior_trading_dates

    key = ["rec_type", *EVENT_KEY]
    events = late.select(*key).distinct()
    before, after = (rows.where(F.col("rec_type").isin(TRADE, QUOTE)) for rows in (before, after))
    old, new = (stage_table(latest_events(join_null_safe(rows, events, key, "left_semi")), "late-events") for rows in (before, after))
    trade = F.col("rec_type") == TRADE
    changed = eod_diff_dates(old, new, keep_null)
    changed_trades = eod_diff_dates(old.where(trade), new.where(trade)).withColumnRenamed("trade_dt", "prior_dt")
    all_dates = dates_of(before).unionByName(dates_of(after)).distinct()
    p_before = prior_trading_dates(dates_of(before.where(trade)), all_dates).withColumnRenamed("prior_dt", "before_dt")
    p_after = prior_trading_dates(dates_of(after.where(trade)), all_dates)
    priors = all_dates.join(p_before, "trade_dt", "left").join(p_after, "trade_dt", "left")
    moved = priors.where(~F.col("before_dt").eqNullSafe(F.col("prior_dt"))).select("trade_dt")
    prior_changed = priors.join(changed_trades, "prior_dt", "left_semi").select("trade_dt")
    return changed.unionByName(moved).unionByName(prior_changed).distinct()


def run_merge_late(spark: SparkSession, late: DataFrame, trade_root: str, quote_root: str, staging_root: str) -> None:
    """Upsert a late staged batch into the stored end-of-day tables.

    The merged rows of the touched dates are first written to
    ``staging_root`` (Spark cannot overwrite a folder it is reading), then
    those dates alone are replaced in the stored tables.  ``staging_root``
    belongs to this batch: if a run stops while a date is being replaced, its
    stored rows may be gone, and a repeat takes the staged ones.
    """
    if not path_exists(spark, f"{staging_root}/_SUCCESS"):
        late_eod = latest_events(late)
        # One value per trade date in the batch, so the stored tables can be
        # read with literal partition filters: only the touched date folders.
        touched = [r.trade_dt for r in late_eod.select("trade_dt").distinct().collect()]
        stored = read_eod_dates(spark, trade_root, quote_root, touched)
        merge_latest(stored, late_eod).write.mode("overwrite").parquet(staging_root)
    staged = spark.read.parquet(staging_root).select(*EOD_ORDER)
    write_eod(staged, trade_root, quote_root)
