"""Reference SQL (DuckDB dialect) for the price reports, used to test them.

Valid trades: the trimmed, upper-cased symbol is an instruments symbol,
price and size are above zero, and each trade id counts once.  Hours and
days are UTC (``AT TIME ZONE 'UTC'``); bar starts are returned as
``TIMESTAMPTZ`` instants like the input times.
"""

from lakestrata.plans.feed_sql import LATEST, created_date_sql

_VALID = """
valid AS (
    SELECT t.trade_id, i.symbol, i.asset_class,
           any_value(t.ts) AS ts, any_value(t.price) AS price, any_value(t.size) AS size
    FROM price_ticks t JOIN instruments i ON upper(trim(t.symbol)) = i.symbol
    WHERE t.price > 0 AND t.size > 0
    GROUP BY t.trade_id, i.symbol, i.asset_class
)"""

_OHLC = """
    first(price ORDER BY ts ASC, trade_id ASC) AS open,
    max(price) AS high,
    min(price) AS low,
    first(price ORDER BY ts DESC, trade_id DESC) AS close,
    CAST(sum(size) AS BIGINT) AS volume,
    count(*) AS n_trades"""

_HOURLY = (
    _VALID
    + f""", hourly AS (
    SELECT symbol, any_value(asset_class) AS asset_class,
           date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bar_start, {_OHLC}
    FROM valid GROUP BY symbol, date_trunc('hour', ts AT TIME ZONE 'UTC')
)"""
)

_DAILY = (
    _VALID
    + f""", daily AS (
    SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, {_OHLC}
    FROM valid GROUP BY ALL
)"""
)

HOURLY_BARS_SQL = (
    "WITH " + _HOURLY + "\nSELECT symbol, bar_start, open, high, low, close, volume, n_trades FROM hourly\n"
)

DAILY_BARS_SQL = "WITH " + _DAILY + "\nSELECT * FROM daily\n"

HOURLY_VWAP_SQL = (
    "WITH "
    + _VALID
    + """
SELECT symbol, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bar_start,
       sum(price * size) / sum(size) AS vwap, CAST(sum(size) AS BIGINT) AS volume
FROM valid GROUP BY symbol, date_trunc('hour', ts AT TIME ZONE 'UTC')
"""
)

HOURLY_RETURNS_SQL = (
    "WITH "
    + _HOURLY
    + """
SELECT symbol, bar_start, close,
       close / lag(close) OVER w - 1 AS ret,
       CAST((epoch(bar_start) - epoch(lag(bar_start) OVER w)) // 3600 AS BIGINT) AS gap_hours
FROM hourly
WINDOW w AS (PARTITION BY symbol ORDER BY bar_start)
"""
)

ROLLING_VOLATILITY_20D_SQL = (
    "WITH "
    + _DAILY
    + """, returns AS (
    SELECT symbol, day, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY day)) AS r FROM daily
)
SELECT symbol, day,
       CASE WHEN count(r) OVER w >= 20 THEN stddev_samp(r) OVER w END AS vol_20
FROM returns
WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""
)

LATE_TRADES_BY_SYMBOL_SQL = """
WITH trades AS (
    SELECT symbol, trade_id, max(epoch_us(received_at) - epoch_us(ts)) AS delay_us
    FROM price_ticks GROUP BY symbol, trade_id
)
SELECT symbol, count(*) AS n_trades,
       count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
       CAST(max(floor(delay_us / 1000000.0)) AS BIGINT) AS max_delay_s
FROM trades GROUP BY symbol
"""

QUARANTINED_TICKS_SQL = """
WITH checked AS (
    SELECT t.trade_id, t.symbol, t.received_at,
        CASE
            WHEN i.symbol IS NULL THEN 'unknown_symbol'
            WHEN t.price IS NULL THEN 'missing_price'
            WHEN t.price <= 0 THEN 'bad_price'
            WHEN t.size IS NULL THEN 'missing_size'
            WHEN t.size <= 0 THEN 'bad_size'
        END AS reason
    FROM price_ticks t LEFT JOIN instruments i ON upper(trim(t.symbol)) = i.symbol
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS copy_no FROM checked
)
SELECT trade_id, symbol, coalesce(reason, 'duplicate') AS reason
FROM ranked WHERE reason IS NOT NULL OR copy_no > 1
"""


def _landed(asset_class: str, start: str, end: str, weekdays: tuple[str, ...]) -> str:
    days = ", ".join(f"'{d}'" for d in weekdays)
    return (
        "WITH "
        + _HOURLY
        + f""", tagged AS (
    SELECT *, CAST(bar_start AT TIME ZONE 'UTC' AS DATE) + 1 AS ds FROM hourly
)
SELECT symbol, ds, bar_start, open, high, low, close, volume, n_trades FROM tagged
WHERE asset_class = '{asset_class}' AND ds BETWEEN DATE '{start}' AND DATE '{end}'
  AND strftime(ds, '%a') IN ({days})
"""
    )


_STOCK_DAYS = ("Tue", "Wed", "Thu", "Fri", "Sat")
_ALL_DAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

STOCK_BARS_BY_RUN_DATE_SQL = _landed("stock", "2024-01-02", "2024-03-30", _STOCK_DAYS)
CRYPTO_BARS_BY_RUN_DATE_SQL = _landed("crypto", "2024-01-02", "2024-04-01", _ALL_DAYS)

STOCK_BARS_FOR_RUN_0203_SQL = (
    "WITH "
    + _HOURLY
    + """
SELECT symbol, DATE '2024-02-03' AS ds, bar_start, open, high, low, close, volume, n_trades
FROM hourly
WHERE asset_class = 'stock'
  AND bar_start >= TIMESTAMPTZ '2024-02-02 00:00:00+00' AND bar_start < TIMESTAMPTZ '2024-02-03 00:00:00+00'
"""
)


def _grid(asset_class: str, start: str, end: str, weekdays: tuple[str, ...]) -> str:
    days = ", ".join(f"'{d}'" for d in weekdays)
    return f"""
    SELECT i.symbol, CAST(g.d AS DATE) AS ds, '{asset_class}' AS asset_class
    FROM instruments i, generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS g(d)
    WHERE i.asset_class = '{asset_class}' AND strftime(g.d, '%a') IN ({days})"""


STOCK_RUN_GRID_SQL = f"""
WITH grid AS ({_grid("stock", "2024-01-02", "2024-03-30", _STOCK_DAYS)})
SELECT symbol, ds,
       CAST(ds - 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS interval_start,
       CAST(ds AS TIMESTAMP) AT TIME ZONE 'UTC' AS interval_end
FROM grid
"""

MISSING_RUN_PARTITIONS_SQL = (
    "WITH "
    + _VALID
    + f""", have AS (
    SELECT DISTINCT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) + 1 AS ds FROM valid
), grid AS (
    {_grid("stock", "2024-01-02", "2024-03-30", _STOCK_DAYS)}
    UNION ALL
    {_grid("crypto", "2024-01-02", "2024-04-01", _ALL_DAYS)}
)
SELECT g.symbol, g.ds, g.asset_class FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.symbol = g.symbol AND h.ds = g.ds)
"""
)

PRICE_OUTLIERS_SQL = (
    "WITH "
    + _VALID
    + """
SELECT trade_id, symbol, ts, price, usual_price FROM (
    SELECT *, median(price) OVER (PARTITION BY symbol, date_trunc('month', ts AT TIME ZONE 'UTC')) AS usual_price
    FROM valid
) WHERE price > 10 * usual_price OR price < usual_price / 10
"""
)

_PRICED = (
    _VALID
    + """, priced AS (
    SELECT *, median(price) OVER (PARTITION BY symbol, date_trunc('month', ts AT TIME ZONE 'UTC')) AS usual_price
    FROM valid
)"""
)

POSTS_AND_RETURNS_7_DAYS_SQL = (
    "WITH "
    + LATEST
    + ", "
    + _PRICED
    + f""", daily AS (
    SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, {_OHLC}
    FROM priced WHERE price BETWEEN usual_price / 10 AND 10 * usual_price GROUP BY ALL
), returns AS (
    SELECT symbol, day, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY day)) AS ret FROM daily
), calendar AS (
    SELECT search_term, CAST(unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM feed_pages GROUP BY search_term
), counts AS (
    SELECT search_term, {created_date_sql()} AS day, count(*) AS n FROM latest GROUP BY ALL
), volumes AS (
    SELECT search_term, day, coalesce(n, 0) AS n FROM calendar LEFT JOIN counts USING (search_term, day)
)
SELECT search_term, symbol, CAST(lag AS INTEGER) AS lag, count(*) AS n_days,
       CASE WHEN min(n) < max(n) AND min(ret) < max(ret) THEN corr(n, ret) END AS correlation
FROM range(-7, 8) lags(lag), volumes v, returns r
WHERE ret IS NOT NULL AND v.day = r.day - CAST(lag AS INTEGER)
GROUP BY ALL
"""
)

WORST_DRAWDOWNS_SQL = (
    "WITH "
    + _PRICED
    + f""", hourly AS (
    SELECT symbol, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bar_start, {_OHLC}
    FROM priced WHERE price BETWEEN usual_price / 10 AND 10 * usual_price
    GROUP BY symbol, date_trunc('hour', ts AT TIME ZONE 'UTC')
), falls AS (
    SELECT symbol, bar_start, 1 - close / max(close) OVER (PARTITION BY symbol ORDER BY bar_start) AS fall FROM hourly
), troughs AS (
    SELECT DISTINCT ON (symbol) * FROM falls ORDER BY symbol, fall DESC, bar_start
), peaks AS (
    SELECT DISTINCT ON (t.symbol) t.*, b.close AS peak, b.bar_start AS peak_at
    FROM troughs t LEFT JOIN hourly b ON b.symbol = t.symbol AND b.bar_start < t.bar_start AND t.fall > 0
    ORDER BY t.symbol, b.close DESC, b.bar_start DESC
)
SELECT p.symbol, any_value(fall) AS max_fall, any_value(peak_at) AS peak_at,
       any_value(CASE WHEN fall > 0 THEN p.bar_start END) AS trough_at, min(b.bar_start) AS recovered_at
FROM peaks p LEFT JOIN hourly b ON b.symbol = p.symbol AND b.bar_start > p.bar_start AND b.close >= p.peak
GROUP BY p.symbol
"""
)

RETURN_CORRELATIONS_SQL = (
    "WITH "
    + _DAILY
    + """, returns AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
           ln(a.close / lag(a.close) OVER w) AS ret_a, ln(b.close / lag(b.close) OVER w) AS ret_b
    FROM daily a JOIN daily b ON a.day = b.day AND a.symbol < b.symbol
    WINDOW w AS (PARTITION BY a.symbol, b.symbol ORDER BY a.day)
)
SELECT symbol_a, symbol_b, count(*) AS n_returns,
       CASE WHEN min(ret_a) < max(ret_a) AND min(ret_b) < max(ret_b) THEN corr(ret_a, ret_b) END AS correlation
FROM returns WHERE ret_a IS NOT NULL GROUP BY ALL
"""
)

# Bars by asset class and run date of both schedules, reduced to one row per class and day.
DAILY_MARKET_SUMMARY_SQL = (
    "WITH "
    + _HOURLY
    + """, landed AS (
    SELECT *, CAST(bar_start AT TIME ZONE 'UTC' AS DATE) AS day FROM hourly
), scheduled AS (
    SELECT * FROM landed
    WHERE asset_class = 'stock' AND isodow(day + 1) BETWEEN 2 AND 6 AND day + 1 BETWEEN DATE '2024-01-02' AND DATE '2024-03-30'
       OR asset_class = 'crypto' AND day + 1 BETWEEN DATE '2024-01-02' AND DATE '2024-04-01'
), days AS (
    SELECT asset_class, symbol, day, arg_max(close, bar_start) AS close, sum(n_trades) AS n_trades
    FROM scheduled GROUP BY ALL
), returns AS (
    SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret FROM days
)
SELECT asset_class, day, count(*) AS n_symbols, count(*) FILTER (ret > 0) AS n_up, count(*) FILTER (ret < 0) AS n_down,
       avg(ret) AS avg_return, CAST(sum(n_trades) AS BIGINT) AS n_trades
FROM returns GROUP BY ALL
"""
)
