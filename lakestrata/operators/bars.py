"""Price bars from raw trade messages.

Raw trades are validated against the instrument list, copies of a trade
are counted once, and bars are aggregates with ``min_by``/``max_by``
for open and close.  Aggregates are combined map-side, so a hot coin with
a large share of all trades does not gather in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import MICROS_PER_HOUR, utc_day, utc_hour_start

TICK_RULES = ["unknown_symbol", "missing_price", "bad_price", "missing_size", "bad_size"]


def normalized_symbol(col="symbol"):
    """Symbol text trimmed of spaces and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def checked_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trades with the instruments spelling of their symbol and the first failed rule.

    ``reason`` is null for a trade that passes every rule.  The instrument
    list is joined on the normalized symbol.
    """
    dim = instruments.select(F.col("symbol").alias("known_symbol"), "asset_class")
    joined = ticks.withColumn("_sym", normalized_symbol()).join(
        dim, F.col("_sym") == F.col("known_symbol"), "left"
    )
    reason = (
        F.when(F.col("known_symbol").isNull(), "unknown_symbol")
        .when(F.col("price").isNull(), "missing_price")
        .when(F.col("price") <= 0, "bad_price")
        .when(F.col("size").isNull(), "missing_size")
        .when(F.col("size") <= 0, "bad_size")
    )
    return joined.withColumn("reason", reason).drop("_sym")


def valid_trades(ticks: DataFrame, instruments: DataFrame, *more: str) -> DataFrame:
    """Valid trades, one row per trade id, with the instruments symbol spelling.

    ``more`` names further columns to keep; copies must be equal in them too.

    Rows equal in trade id are identical copies, so grouping on all trade
    columns keeps one per id; it is a hash aggregate on the grouping keys,
    combined map-side, and the shuffle spreads by trade id, not by symbol.
    """
    ok = checked_ticks(ticks, instruments).where(F.col("reason").isNull())
    return ok.select(
        "trade_id", F.col("known_symbol").alias("symbol"), "asset_class", "ts", "price", "size", *more
    ).distinct()


def _ohlc() -> list:
    # Time, then trade id, in one number: unlike a struct it has a fixed width,
    # which lets Spark aggregate by hashing without a sort.
    number = lambda column: column.cast("decimal(38,0)")
    place = number(F.coalesce(F.unix_micros("ts"), F.lit(0))) * F.lit(Decimal(2 * 10**19))
    order = (place + number(F.coalesce("trade_id", F.lit(-(2**63))))).cast("decimal(38,0)")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    ]


def hourly_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and count per symbol and UTC hour.

    Open is the earliest trade (ties: smaller trade id), close the latest
    (ties: larger trade id).  A trade exactly at an hour's start belongs to
    that hour.
    """
    return (
        trades.withColumn("bar_start", utc_hour_start("ts"))
        .groupBy("symbol", "bar_start")
        .agg(*_ohlc())
    )


def daily_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and count per symbol and UTC date."""
    return trades.withColumn("day", utc_day("ts")).groupBy("symbol", "day").agg(*_ohlc())


def hourly_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price and volume per symbol and UTC hour."""
    return (
        trades.withColumn("bar_start", utc_hour_start("ts"))
        .groupBy("symbol", "bar_start")
        .agg(
            (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
            F.sum("size").alias("volume"),
        )
    )


def hourly_returns(bars: DataFrame) -> DataFrame:
    """Each bar's close over the previous existing bar's close, minus one.

    The window runs per symbol over bars (at most one per hour), not over
    trades, so its partitions are bounded by the covered time span.
    """
    w = Window.partitionBy("symbol").orderBy("bar_start")
    prev_close = F.lag("close").over(w)
    prev_start = F.lag("bar_start").over(w)
    gap = F.floor(
        (F.unix_micros("bar_start") - F.unix_micros(prev_start)) / F.lit(MICROS_PER_HOUR)
    ).cast("long")
    return bars.select(
        "symbol",
        "bar_start",
        "close",
        (F.col("close") / prev_close - F.lit(1.0)).alias("ret"),
        gap.alias("gap_hours"),
    )


def rolling_volatility(daily: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``n`` daily log returns per symbol.

    Null until ``n`` returns exist.  Windows run over daily bars, one row
    per symbol and day.
    """
    w = Window.partitionBy("symbol").orderBy("day")
    with_r = daily.withColumn("r", F.ln(F.col("close") / F.lag("close").over(w)))
    frame = w.rowsBetween(-(n - 1), 0)
    return with_r.select(
        "symbol",
        "day",
        F.when(F.count("r").over(frame) >= n, F.stddev_samp("r").over(frame)).alias(f"vol_{n}"),
    )


def late_trade_report(ticks: DataFrame) -> DataFrame:
    """Per raw symbol text: trades, late arrivals (> 1 hour) and the longest delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    per_trade = ticks.groupBy("symbol", "trade_id").agg(F.max(delay_us).alias("delay_us"))
    return per_trade.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count(F.when(F.col("delay_us") > F.lit(MICROS_PER_HOUR), 1)).alias("n_late"),
        F.max(F.floor(F.col("delay_us") / F.lit(1_000_000))).cast("long").alias("max_delay_s"),
    )


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trade count with approximate median and 99th percentile size per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group; with the
    default accuracy the rank error is at most 1/10,000 of the group.
    """
    q = F.percentile_approx("size", [0.5, 0.99], accuracy)
    return trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q")).select(
        "symbol", "n_trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")
    )


def ticks_with_reasons(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every raw trade with its ``clean_symbol`` and, if it is rejected, the ``reason``.

    Every copy of a failing trade fails alike; among passing copies of one
    id the first received is kept and each other copy is rejected as a
    duplicate.
    """
    checked = checked_ticks(ticks, instruments)
    copies = Window.partitionBy("trade_id", "reason").orderBy("received_at", "venue")
    extra = F.when(F.row_number().over(copies) > 1, "duplicate")
    return checked.select(*ticks.columns, F.col("known_symbol").alias("clean_symbol"), F.coalesce("reason", extra).alias("reason"))


def with_outlier_mark(trades: DataFrame, factor: float = 10.0) -> DataFrame:
    """Valid trades with their ``usual_price``, and ``outlier``: over ``factor`` times or under a ``factor``-th of it.

    The usual price is the exact median of the symbol's trades in the UTC
    month.  Trades are first counted by price, so the median's state holds
    each different price of a symbol and month once.
    """
    dated = trades.withColumn("month", F.trunc(utc_day("ts"), "month"))
    counts = dated.groupBy("symbol", "month", "price").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("symbol", "month").agg(F.percentile("price", 0.5, F.col("n")).alias("usual_price"))
    far = (F.col("price") > F.col("usual_price") * factor) | (F.col("price") < F.col("usual_price") / factor)
    return dated.join(usual, ["symbol", "month"]).withColumn("outlier", far).drop("month")


def price_outliers(trades: DataFrame, factor: float = 10.0) -> DataFrame:
    """Valid trades whose price is far from the usual price of their symbol and month."""
    return with_outlier_mark(trades, factor).where("outlier").select("trade_id", "symbol", "ts", "price", "usual_price")


def without_outliers(trades: DataFrame, factor: float = 10.0) -> DataFrame:
    """Valid trades but those that :func:`price_outliers` lists."""
    return with_outlier_mark(trades, factor).where("NOT outlier").select(*trades.columns)


def worst_drawdowns(hourly: DataFrame) -> DataFrame:
    """Per symbol, the greatest fall of the close below its highest close so far, and the times around it.

    ``trough_at`` is the first bar with that fall, ``peak_at`` the last bar
    with the highest close before it, and ``recovered_at`` the first later bar
    that closes at the peak or above, null if none did.  A symbol that never
    fell has a fall of 0 and no times.  Windows run over bars, at most one an
    hour and symbol.
    """
    so_far = Window.partitionBy("symbol").orderBy("bar_start").rowsBetween(Window.unboundedPreceding, 0)
    # Running backwards from the end, the last high seen is the next one in time.
    later = Window.partitionBy("symbol").orderBy(F.col("bar_start").desc()).rowsBetween(Window.unboundedPreceding, -1)
    falls = (
        hourly.withColumn("peak", F.max(F.struct("close", "bar_start")).over(so_far))
        .withColumn("fall", 1 - F.col("close") / F.col("peak.close"))
        .withColumn("next_high", F.min(F.when(F.col("fall") == 0, F.col("bar_start"))).over(later))
    )
    times = F.struct(F.col("peak.bar_start").alias("peak_at"), F.col("bar_start").alias("trough_at"), F.col("next_high").alias("recovered_at"))
    first_worst = F.struct(-F.col("fall"), F.col("bar_start"))
    worst = falls.groupBy("symbol").agg(F.max("fall").alias("max_fall"), F.min_by(times, first_worst).alias("at"))
    at = lambda name: F.when(F.col("max_fall") > 0, F.col("at")[name]).alias(name)
    return worst.select("symbol", "max_fall", at("peak_at"), at("trough_at"), at("recovered_at"))


def return_correlations(daily: DataFrame) -> DataFrame:
    """Correlation of log returns of each pair of symbols over the days on which both have a bar.

    ``daily`` has one row per symbol and day, so a day meets each pair of
    symbols once, as the result does.
    """
    closes = daily.select("day", "symbol", "close")
    a = closes.select("day", F.col("symbol").alias("symbol_a"), F.col("close").alias("close_a"))
    b = closes.select("day", F.col("symbol").alias("symbol_b"), F.col("close").alias("close_b"))
    by_day = Window.partitionBy("symbol_a", "symbol_b").orderBy("day")
    returns = (
        a.join(b, "day")
        .where("symbol_a < symbol_b")
        .select("symbol_a", "symbol_b", *[
            F.ln(F.col(c) / F.lag(c).over(by_day)).alias(r) for c, r in (("close_a", "ret_a"), ("close_b", "ret_b"))
        ])
        .where("ret_a IS NOT NULL")
    )
    varied = (F.min("ret_a") < F.max("ret_a")) & (F.min("ret_b") < F.max("ret_b"))
    return returns.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n_returns"), F.when(varied, F.corr("ret_a", "ret_b")).alias("correlation")
    )


def lagged_correlations(volumes: DataFrame, daily: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlation of each term's daily posts with each symbol's daily log returns, shifted by up to ``max_lag`` days.

    ``volumes`` has one row per ``search_term`` and ``day`` with the posts
    ``n``, ``daily`` one per ``symbol`` and ``day`` with a ``close``.  With a
    positive lag the posts came first.  Each posting day is moved by every
    lag and then meets the returns of its own day only.
    """
    by_day = Window.partitionBy("symbol").orderBy("day")
    returns = daily.select("symbol", "day", F.ln(F.col("close") / F.lag("close").over(by_day)).alias("ret")).where("ret IS NOT NULL")
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    moved = volumes.select("search_term", "day", F.col("n").cast("double").alias("n"), lags)
    pairs = moved.withColumn("day", F.date_add("day", F.col("lag"))).join(returns, "day")
    varied = (F.min("n") < F.max("n")) & (F.min("ret") < F.max("ret"))
    return pairs.groupBy("search_term", "symbol", "lag").agg(
        F.count(F.lit(1)).alias("n_days"), F.when(varied, F.corr("n", "ret")).alias("correlation")
    )


def daily_market_summary(hourly: DataFrame) -> DataFrame:
    """Per asset class and UTC day: symbols, how many rose or fell, their mean return and trades.

    A symbol's return compares its last close of the day with that of its
    previous day with bars.
    """
    days = hourly.groupBy("asset_class", "symbol", utc_day("bar_start").alias("day")).agg(
        F.max_by("close", "bar_start").alias("close"), F.sum("n_trades").alias("n_trades")
    )
    by_day = Window.partitionBy("symbol").orderBy("day")
    returned = days.withColumn("ret", F.col("close") / F.lag("close").over(by_day) - 1)
    return returned.groupBy("asset_class", "day").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count(F.when(F.col("ret") > 0, 1)).alias("n_up"),
        F.count(F.when(F.col("ret") < 0, 1)).alias("n_down"),
        F.avg("ret").alias("avg_return"),
        F.sum("n_trades").alias("n_trades"),
    )
