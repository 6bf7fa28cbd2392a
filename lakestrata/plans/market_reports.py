"""Price jobs and reports, each a function of (spark, tables_dir).

Trades come from ``price_ticks.parquet`` and the tradable symbols from
``instruments.parquet``.  The stock schedule lands the previous day's bars
on Tuesday-to-Saturday run dates (so Monday-to-Friday data); the crypto
schedule runs every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata import sinks
from lakestrata.functions.dates import created_date, lit_date, utc_midnight
from lakestrata.operators import bars, schedule
from lakestrata.plans import feed_reports
from lakestrata.schemas import LANDED_BAR
from lakestrata.session import checkpoint, read_table, scratch_path

STOCKS = ("stock", schedule.STOCK_RUN_DAYS, "2024-01-02", "2024-03-30")
CRYPTO = ("crypto", schedule.EVERY_DAY, "2024-01-02", "2024-04-01")
BAR_COLUMNS = ["symbol", "ds", "bar_start", "open", "high", "low", "close", "volume", "n_trades"]


def _ticks(spark, tables_dir):
    return read_table(spark, tables_dir, "price_ticks")


def _instruments(spark, tables_dir):
    return read_table(spark, tables_dir, "instruments")


def valid_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades, one per trade id, with the instruments symbol spelling."""
    return bars.valid_trades(_ticks(spark, tables_dir), _instruments(spark, tables_dir))


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV bars per symbol from raw trades."""
    return bars.hourly_bars(valid_trades(spark, tables_dir))


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol and UTC date."""
    return bars.daily_bars(valid_trades(spark, tables_dir))


def hourly_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and hour."""
    return bars.hourly_vwap(valid_trades(spark, tables_dir))


def hourly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return of each hourly close over the previous existing bar."""
    return bars.hourly_returns(hourly_bars(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-day rolling volatility of daily log returns."""
    return bars.rolling_volatility(daily_bars(spark, tables_dir), 20)


def late_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays per raw symbol text."""
    return bars.late_trade_report(_ticks(spark, tables_dir))


def approx_trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile trade size per symbol."""
    return bars.trade_size_quantiles(valid_trades(spark, tables_dir))


def validate_ticks(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write clean trades and quarantined rows in one pass; return the quarantined rows."""
    dest = dest or scratch_path(spark, "ticks")
    checked = bars.ticks_with_reasons(_ticks(spark, tables_dir), _instruments(spark, tables_dir))
    return sinks.split_by_reason(checked, dest).select("trade_id", "symbol", "reason")


def scheduled_bars(spark: SparkSession, tables_dir: str, plan=STOCKS, received_within: str | None = None) -> DataFrame:
    """Hourly bars of a schedule's symbols, tagged with the run date that lands them.

    ``received_within`` (such as ``1 hour``) leaves out trades that arrived later.
    """
    asset_class, weekdays, start, end = plan
    ticks = schedule.ticks_for_runs(_ticks(spark, tables_dir), start, end)
    if received_within:
        ticks = ticks.where(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {received_within}"))
    instruments = _instruments(spark, tables_dir).where(F.col("asset_class") == F.lit(asset_class))
    hourly = bars.hourly_bars(bars.valid_trades(ticks, instruments))
    tagged = schedule.with_run_date(hourly, "bar_start")
    return schedule.on_schedule(tagged, weekdays, start, end).select(*BAR_COLUMNS)


def backfill(spark: SparkSession, tables_dir: str, root: str, plan=STOCKS) -> DataFrame:
    """Land a schedule's bars as one CSV per (symbol, ds), catching up missing pairs."""
    schedule.land_by_symbol_day(spark, scheduled_bars(spark, tables_dir, plan), root)
    return read_landed_bars(spark, root)


def read_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Read landed bar CSV folders back; symbol and ds come from the folder names.

    Column types are inferred from the header and values, then fixed to the
    bar schema.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "true").csv(root)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDED_BAR.fields])


def stocks_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land stock bars for every Tuesday-to-Saturday run date; return the landed rows."""
    return backfill(spark, tables_dir, scratch_path(spark, "stocks"), STOCKS)


def crypto_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land coin bars for every run date; return the landed rows."""
    return backfill(spark, tables_dir, scratch_path(spark, "crypto"), CRYPTO)


def read_landed_bars_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the stock backfill, then read its CSV folders back as one table."""
    root = scratch_path(spark, "stocks")
    schedule.land_by_symbol_day(spark, scheduled_bars(spark, tables_dir, STOCKS), root)
    return read_landed_bars(spark, root)


def prior_day_bars(
    spark: SparkSession, tables_dir: str, symbols=None, ds: str = "2024-02-03"
) -> DataFrame:
    """Previous day's hourly bars for a list of symbols and one run date.

    The day window is pushed to the trade scan.  Default symbols: every stock.
    """
    instruments = _instruments(spark, tables_dir)
    if symbols is None:
        chosen = instruments.where(F.col("asset_class") == "stock")
    else:
        chosen = instruments.where(F.col("symbol").isin(list(symbols)))
    lo = utc_midnight(F.date_sub(lit_date(ds), 1))
    hi = utc_midnight(lit_date(ds))
    ticks = _ticks(spark, tables_dir).where((F.col("ts") >= lo) & (F.col("ts") < hi))
    hourly = bars.hourly_bars(bars.valid_trades(ticks, chosen))
    return hourly.select("symbol", lit_date(ds).alias("ds"), *BAR_COLUMNS[2:])


def symbol_interval_grid(spark: SparkSession, tables_dir: str, plan=STOCKS) -> DataFrame:
    """One row per symbol of the schedule's class and run interval."""
    asset_class, weekdays, start, end = plan
    return schedule.symbol_interval_grid(_instruments(spark, tables_dir), asset_class, weekdays, start, end)


def missing_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(symbol, run date) pairs of both schedules with no valid trade to land.

    The grid of both schedules comes from one generator over the instrument
    rows (each class with its own range and weekdays), so valid trades are
    read and reduced to (symbol, run date) pairs once and removed by one
    anti-join.
    """
    grid = schedule.multi_schedule_grid(_instruments(spark, tables_dir), [STOCKS, CRYPTO])
    first, last = min(STOCKS[2], CRYPTO[2]), max(STOCKS[3], CRYPTO[3])
    ticks = schedule.ticks_for_runs(_ticks(spark, tables_dir), first, last)
    trades = bars.valid_trades(ticks, _instruments(spark, tables_dir))
    have = schedule.with_run_date(trades, "ts").select("symbol", "ds").distinct()
    return grid.join(have, ["symbol", "ds"], "left_anti")


def backfill_rerun_one_date(spark: SparkSession, tables_dir: str, ds: str = "2024-02-02") -> DataFrame:
    """Land the stock backfill from trades that came in time, then one run date again from all trades."""
    root = scratch_path(spark, "stocks-rerun")
    schedule.land_by_symbol_day(spark, scheduled_bars(spark, tables_dir, STOCKS, "1 hour"), root)
    asset_class, weekdays, _, _ = STOCKS
    schedule.replace_run_dates(spark, scheduled_bars(spark, tables_dir, (asset_class, weekdays, ds, ds)), root, ds, ds)
    return read_landed_bars(spark, root)


def market_bronze_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gather the landed bars of both schedules in a silver table; return the stored daily summary."""
    root = scratch_path(spark, "market")
    landed = backfill(spark, tables_dir, f"{root}/bronze/stocks", STOCKS).unionByName(
        backfill(spark, tables_dir, f"{root}/bronze/crypto", CRYPTO)
    )
    classes = _instruments(spark, tables_dir).select("symbol", "asset_class")
    sinks.overwrite(landed.join(classes, "symbol"), f"{root}/silver/bars")
    summary = bars.daily_market_summary(spark.read.parquet(f"{root}/silver/bars"))
    sinks.overwrite_single_file(summary, f"{root}/gold/market_days")
    return spark.read.parquet(f"{root}/gold/market_days")


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced over ten times, or under a tenth of, the symbol's median of the month."""
    return bars.price_outliers(valid_trades(spark, tables_dir))


def worst_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worst fall of each instrument from an earlier peak, mistyped prices left out."""
    trades = bars.without_outliers(valid_trades(spark, tables_dir))
    return bars.worst_drawdowns(bars.hourly_bars(trades))


def talk_leads_market(spark: SparkSession, tables_dir: str, max_lag: int = 7) -> DataFrame:
    """Whether talk about a search term runs ahead of an instrument's price or follows it.

    A term's days run from its first to its last search; days without posts
    count as 0.  Mistyped prices are left out of the returns.
    """
    pages = feed_reports.feed_pages(spark, tables_dir)
    latest = feed_reports.latest_fields(spark, tables_dir, "created_at")
    counts = latest.groupBy("search_term", created_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    searched = pages.groupBy("search_term").agg(F.sequence(F.min("extract_date"), F.max("extract_date")).alias("days"))
    calendar = searched.select("search_term", F.explode("days").alias("day"))
    volumes = calendar.join(counts, ["search_term", "day"], "left").fillna(0, "n")
    daily = bars.daily_bars(bars.without_outliers(valid_trades(spark, tables_dir)))
    return bars.lagged_correlations(checkpoint(volumes), checkpoint(daily), max_lag)


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of daily log returns for each pair of instruments."""
    return bars.return_correlations(checkpoint(daily_bars(spark, tables_dir)))
