"""Reference SQL (DuckDB dialect) for the weather reports, used to test them."""

# Current version of each (location, day): latest fetch, then the temperature tie rule.
_CURRENT = """
current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY location_id, datetime
            ORDER BY fetched_at DESC, tempmax DESC NULLS LAST, tempmin DESC NULLS LAST,
                     temp DESC NULLS LAST, description DESC NULLS LAST, location DESC NULLS LAST,
                     icon DESC NULLS LAST, conditions DESC NULLS LAST, humidity DESC NULLS LAST,
                     precip DESC NULLS LAST, snow DESC NULLS LAST, windspeed DESC NULLS LAST,
                     cloudcover DESC NULLS LAST, sunrise DESC NULLS LAST, sunset DESC NULLS LAST,
                     stations DESC NULLS LAST
        ) AS rn
        FROM weather_daily
    ) WHERE rn = 1
)"""

_MONDAYS = """
mondays AS (
    SELECT CAST(m AS DATE) AS snapshot_date
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-25', INTERVAL 7 DAY) AS g(m)
)"""

WEEKLY_SNAPSHOTS_SQL = (
    "WITH "
    + _CURRENT
    + ","
    + _MONDAYS
    + """
SELECT c.location_id, m.snapshot_date, c.datetime,
       CAST(row_number() OVER (PARTITION BY c.location_id, m.snapshot_date ORDER BY c.datetime) - 1 AS INTEGER) AS row_index,
       c.location, c.tempmin, c.temp, c.tempmax, c.description, c.icon
FROM current_rows c JOIN mondays m ON c.datetime BETWEEN m.snapshot_date AND m.snapshot_date + 7
"""
)

FIRST_LOCATION_WEEK_FROM_0205_SQL = (
    "WITH "
    + _CURRENT
    + """
SELECT location_id, location, datetime, tempmax, tempmin, temp, humidity, precip, preciptype, snow,
       windspeed, cloudcover, sunrise, sunset, conditions, description, icon, stations, fetched_at
FROM current_rows
WHERE location_id = (SELECT min(location_id) FROM weather_daily)
  AND datetime BETWEEN DATE '2024-02-05' AND DATE '2024-02-12'
"""
)

ROWS_BY_SNAPSHOT_WINDOW_SQL = (
    "WITH "
    + _MONDAYS
    + """
SELECT w.location_id, w.datetime, w.fetched_at, m.snapshot_date
FROM weather_daily w JOIN mondays m ON w.datetime BETWEEN m.snapshot_date AND m.snapshot_date + 7
"""
)

MONDAY_CALENDAR_SQL = """
SELECT CAST(m AS DATE) AS interval_start, CAST(m AS DATE) + 7 AS interval_end
FROM generate_series(DATE '2023-12-25', DATE '2024-03-25', INTERVAL 7 DAY) AS g(m)
"""

QUARANTINED_WEATHER_SQL = """
WITH checked AS (
    SELECT location_id, datetime, fetched_at,
        CASE
            WHEN tempmin IS NULL OR temp IS NULL OR tempmax IS NULL THEN 'missing_temp'
            WHEN tempmin > tempmax THEN 'min_above_max'
            WHEN temp < tempmin OR temp > tempmax THEN 'mean_outside'
        END AS reason
    FROM weather_daily
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

WEEKLY_WEATHER_SUMMARY_SQL = (
    "WITH "
    + _CURRENT
    + """
SELECT location_id, CAST(date_trunc('week', datetime) AS DATE) AS week_start,
       count(*) AS n_days, avg(temp) AS avg_temp, min(tempmin) AS min_temp, max(tempmax) AS max_temp,
       sum(precip) AS total_precip,
       count(*) FILTER (WHERE list_contains(preciptype, 'rain')) AS rain_days
FROM current_rows GROUP BY ALL
"""
)

ICON_FREQUENCY_SQL = (
    "WITH "
    + _CURRENT
    + """, counts AS (SELECT location_id, icon, count(*) AS n_days FROM current_rows GROUP BY ALL)
SELECT location_id, icon, n_days, n_days / sum(n_days) OVER (PARTITION BY location_id) AS share
FROM counts
"""
)

FORECAST_REVISIONS_SQL = (
    "WITH "
    + _CURRENT
    + """, versions AS (SELECT DISTINCT * FROM weather_daily),
stats AS (
    SELECT location_id, datetime, count(*) AS n_versions, min(fetched_at) AS first_fetch,
           max(fetched_at) AS last_fetch,
           first(temp ORDER BY fetched_at ASC, temp ASC NULLS LAST) AS first_temp
    FROM versions GROUP BY ALL HAVING count(*) >= 2
)
SELECT s.location_id, s.datetime, s.n_versions, s.first_fetch, s.last_fetch,
       c.temp - s.first_temp AS temp_change
FROM stats s JOIN current_rows c USING (location_id, datetime)
"""
)

TEMPERATURE_VIEW_ROWS_SQL = f"""
SELECT location_id, snapshot_date, datetime, row_index, tempmin, temp, tempmax
FROM ({WEEKLY_SNAPSHOTS_SQL})
"""

FORECAST_ERROR_BY_LEAD_SQL = (
    "WITH "
    + _CURRENT
    + ","
    + _MONDAYS
    + """, known AS (
    SELECT w.location_id, w.datetime, m.snapshot_date, w.temp,
           row_number() OVER (
               PARTITION BY w.location_id, w.datetime, m.snapshot_date
               ORDER BY w.fetched_at DESC, w.tempmax DESC NULLS LAST, w.tempmin DESC NULLS LAST,
                        w.temp DESC NULLS LAST, w.description DESC NULLS LAST
           ) AS rn
    FROM weather_daily w JOIN mondays m ON w.datetime BETWEEN m.snapshot_date AND m.snapshot_date + 7
    WHERE w.fetched_at AT TIME ZONE 'UTC' < m.snapshot_date + 1
), cases AS (
    SELECT location_id, CAST(datetime - snapshot_date AS INTEGER) AS lead_days, abs(k.temp - c.temp) AS error
    FROM known k JOIN current_rows c USING (location_id, datetime)
    WHERE k.rn = 1 AND k.temp IS NOT NULL AND c.temp IS NOT NULL
)
SELECT location_id, lead_days, count(*) AS n_cases, count(*) FILTER (error > 0) AS n_changed,
       avg(error) AS mean_abs_error, max(error) AS max_abs_error
FROM cases GROUP BY ALL
"""
)
