"""Reference SQL (DuckDB dialect) for table-management reports, used to test them."""

from lakestrata.plans.feed_sql import SILVER_POSTS_SQL

LABELS_WITH_INSTRUMENTS_SQL = """
SELECT * FROM (VALUES (1, 'a'), (2, 'b'), (3, 'c'), (4, 'd'), (5, 'e')) AS t(id, "desc")
UNION ALL
SELECT CAST(lot_size AS INTEGER) AS id, symbol AS "desc" FROM instruments
"""

DROPPED_EXTERNAL_TABLE_SQL = f"""
SELECT false AS still_listed, (SELECT count(*) FROM ({SILVER_POSTS_SQL})) AS files_rows,
       true AS second_drop_failed
"""

FORMAT_ROUND_TRIPS_SQL = f"""
WITH n AS (SELECT count(*) AS rows_read FROM ({SILVER_POSTS_SQL}))
SELECT f.format, n.rows_read, true AS matches
FROM (VALUES ('csv'), ('json'), ('parquet'), ('orc'), ('text')) AS f(format), n
"""

LAYER_SCHEMA_COMMENTS_SQL = """
SELECT * FROM (VALUES ('bronze', 'raw landed data'), ('silver', 'flattened tables'), ('gold', 'aggregates'))
    AS t(namespace, comment)
"""

# The steward's text is the one that the job stores.
LAYER_PROPERTIES_SQL = r"""
SELECT namespace, 'steward' AS property, 'the feed''s "raw" team, città \ day' AS value
FROM (VALUES ('bronze'), ('silver'), ('gold')) AS layers(namespace)
UNION ALL SELECT 'bronze', 'first_date', strftime(min(extract_date), '%Y-%m-%d') FROM feed_pages
UNION ALL SELECT 'bronze', 'last_date', strftime(max(extract_date), '%Y-%m-%d') FROM feed_pages
UNION ALL SELECT 'bronze', 'n_pages', CAST(count(*) AS VARCHAR) FROM feed_pages
"""
