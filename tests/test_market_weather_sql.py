"""Price and weather reports equal their reference SQL over the small and the odd tables."""

from __future__ import annotations

import pytest

from lakestrata.plans import market_reports, weather_reports
from lakestrata.plans import market_sql as msql
from lakestrata.plans import weather_sql as wsql
from tests.oracle import assert_matches_sql

CASES = {
    "hourly_bars": (market_reports.hourly_bars, msql.HOURLY_BARS_SQL),
    "daily_bars": (market_reports.daily_bars, msql.DAILY_BARS_SQL),
    "hourly_vwap": (market_reports.hourly_vwap, msql.HOURLY_VWAP_SQL),
    "hourly_returns": (market_reports.hourly_returns, msql.HOURLY_RETURNS_SQL),
    "rolling_volatility": (market_reports.rolling_volatility, msql.ROLLING_VOLATILITY_20D_SQL),
    "price_outliers": (market_reports.price_outliers, msql.PRICE_OUTLIERS_SQL),
    "worst_drawdowns": (market_reports.worst_drawdowns, msql.WORST_DRAWDOWNS_SQL),
    "talk_leads_market": (market_reports.talk_leads_market, msql.POSTS_AND_RETURNS_7_DAYS_SQL),
    "late_trade_report": (market_reports.late_trade_report, msql.LATE_TRADES_BY_SYMBOL_SQL),
    "validate_ticks": (market_reports.validate_ticks, msql.QUARANTINED_TICKS_SQL),
    "stocks_backfill": (market_reports.stocks_backfill, msql.STOCK_BARS_BY_RUN_DATE_SQL),
    "crypto_backfill": (market_reports.crypto_backfill, msql.CRYPTO_BARS_BY_RUN_DATE_SQL),
    "read_landed_bars_csv": (market_reports.read_landed_bars_csv, msql.STOCK_BARS_BY_RUN_DATE_SQL),
    "prior_day_bars": (market_reports.prior_day_bars, msql.STOCK_BARS_FOR_RUN_0203_SQL),
    "symbol_interval_grid": (market_reports.symbol_interval_grid, msql.STOCK_RUN_GRID_SQL),
    "missing_partitions": (market_reports.missing_partitions, msql.MISSING_RUN_PARTITIONS_SQL),
    "weather_snapshots": (weather_reports.weather_snapshots, wsql.WEEKLY_SNAPSHOTS_SQL),
    "read_weather_views": (weather_reports.read_weather_views, wsql.TEMPERATURE_VIEW_ROWS_SQL),
    "forecast_range": (weather_reports.forecast_range, wsql.FIRST_LOCATION_WEEK_FROM_0205_SQL),
    "assign_intervals": (weather_reports.assign_intervals, wsql.ROWS_BY_SNAPSHOT_WINDOW_SQL),
    "interval_calendar": (weather_reports.interval_calendar, wsql.MONDAY_CALENDAR_SQL),
    "validate_weather": (weather_reports.validate_weather, wsql.QUARANTINED_WEATHER_SQL),
    "weekly_weather_summary": (weather_reports.weekly_weather_summary, wsql.WEEKLY_WEATHER_SUMMARY_SQL),
    "condition_frequency": (weather_reports.condition_frequency, wsql.ICON_FREQUENCY_SQL),
    "weather_forecast_revisions": (weather_reports.weather_forecast_revisions, wsql.FORECAST_REVISIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    fn, query = CASES[name]
    assert_matches_sql(fn(spark, small_dir), small_dir, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    fn, query = CASES[name]
    assert_matches_sql(fn(spark, odd_dir), odd_dir, query)
