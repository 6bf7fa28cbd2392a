"""Feed reports equal their reference SQL over the small and the odd tables."""

from __future__ import annotations

import pytest

from lakestrata.plans import catalog, feed_reports
from lakestrata.plans import catalog_sql as csql
from lakestrata.plans import feed_sql as sql
from tests.oracle import assert_matches_sql

CASES = {
    "daily_engagement": (feed_reports.daily_engagement, sql.DAILY_ENGAGEMENT_SQL),
    "bronze_to_silver": (feed_reports.bronze_to_silver, sql.SILVER_POSTS_SQL),
    "flatten_users": (feed_reports.flatten_users, sql.SILVER_USERS_SQL),
    "silver_to_gold": (feed_reports.silver_to_gold, sql.DAILY_ENGAGEMENT_SQL),
    "posts_daily_run": (feed_reports.posts_daily_run, sql.DAILY_ENGAGEMENT_RUN_0331_SQL),
    "run_request_params": (feed_reports.run_request_params, sql.RUN_REQUEST_PARAMS_SQL),
    "read_landed_pages": (feed_reports.read_landed_pages, sql.SILVER_POSTS_SQL),
    "land_search_pages": (feed_reports.land_search_pages, sql.LANDED_PAGES_SQL),
    "late_posts_by_run": (feed_reports.late_posts_by_run, sql.LATE_POSTS_BY_RUN_SQL),
    "page_count_mismatches": (feed_reports.page_count_mismatches, sql.PAGE_COUNT_MISMATCHES_SQL),
    "filter_keyword": (feed_reports.filter_keyword, sql.POSTS_MENTIONING_BUSIEST_TERM_SQL),
    "filter_time_window": (feed_reports.filter_time_window, sql.POSTS_IN_FIRST_FEBRUARY_WEEK_SQL),
    "validate_posts": (feed_reports.validate_posts, sql.QUARANTINED_POSTS_SQL),
    "distinct_posts_latest": (feed_reports.distinct_posts_latest, sql.LATEST_POSTS_SQL),
    "post_change_feed": (feed_reports.post_change_feed, sql.POST_CHANGES_SQL),
    "engagement_versions": (feed_reports.engagement_versions, sql.ENGAGEMENT_VERSIONS_SQL),
    "silver_posts_upsert": (feed_reports.silver_posts_upsert, sql.LATEST_POSTS_SQL),
    "engagement_by_term_day": (feed_reports.engagement_by_term_day, sql.ENGAGEMENT_BY_TERM_DAY_SQL),
    "top_posts_per_day": (feed_reports.top_posts_per_day, sql.TOP_3_POSTS_PER_DAY_SQL),
    "top_authors_per_term": (feed_reports.top_authors_per_term, sql.TOP_5_AUTHORS_PER_TERM_SQL),
    "conversation_summary": (feed_reports.conversation_summary, sql.CONVERSATION_SUMMARY_SQL),
    "hourly_post_activity": (feed_reports.hourly_post_activity, sql.POSTS_BY_UTC_HOUR_SQL),
    "weekday_engagement_profile": (feed_reports.weekday_engagement_profile, sql.WEEKDAY_PROFILE_SQL),
    "engagement_by_language": (feed_reports.engagement_by_language, sql.ENGAGEMENT_BY_LANGUAGE_SQL),
    "engagement_rolling_7d": (feed_reports.engagement_rolling_7d, sql.ROLLING_7D_BY_TERM_SQL),
    "new_authors_per_day": (feed_reports.new_authors_per_day, sql.NEW_AUTHORS_PER_DAY_SQL),
    "author_weekly_retention": (feed_reports.author_weekly_retention, sql.AUTHOR_WEEKLY_RETENTION_SQL),
    "latest_account_profiles": (feed_reports.latest_account_profiles, sql.LATEST_ACCOUNT_PROFILES_SQL),
    "account_name_history": (feed_reports.account_name_history, sql.ACCOUNT_NAME_HISTORY_SQL),
    "expand_authors": (feed_reports.expand_authors, sql.PAGE_AUTHORS_WITH_DIRECTORY_SQL),
    "posts_with_author_profile": (feed_reports.posts_with_author_profile, sql.POSTS_WITH_AUTHOR_PROFILE_SQL),
    "preview_rows": (catalog.preview_rows, sql.PREVIEW_FIRST_10_DAYS_SQL),
    "create_external_table": (catalog.create_external_table, sql.SILVER_POSTS_SQL),
    "convert_format": (catalog.convert_format, sql.SILVER_POSTS_SQL),
    "table_append": (catalog.table_append, sql.SILVER_POSTS_TWO_RUNS_SQL),
    "scan_one_partition": (catalog.scan_one_partition, sql.SILVER_POSTS_RUN_0402_SQL),
    "replay_paged_search": (feed_reports.replay_paged_search, sql.REPLAY_FIRST_100_PAGES_SQL),
    "cap_pages": (feed_reports.cap_pages, sql.POSTS_ON_FIRST_3_PAGES_SQL),
    "run_chain_health": (feed_reports.run_chain_health, sql.RUN_CHAIN_HEALTH_SQL),
    "thread_starts": (catalog.thread_starts, sql.THREAD_STARTS_SQL),
    "engagement_by_window": (feed_reports.engagement_by_window, sql.ENGAGEMENT_BY_WINDOW_SQL),
    "search_posts": (feed_reports.search_posts, sql.BEST_POSTS_PER_QUERY_SQL),
    "schema_properties": (catalog.schema_properties, csql.LAYER_PROPERTIES_SQL),
    "resume_cut_searches": (feed_reports.resume_cut_searches, sql.CUT_SEARCHES_AFTER_3_PAGES_SQL),
    "active_authors": (feed_reports.active_authors, sql.ACTIVE_AUTHORS_SQL),
    "reply_graph_components": (feed_reports.reply_graph_components, sql.REPLY_COMPONENTS_SQL),
    "insert_values": (catalog.insert_values, csql.LABELS_WITH_INSTRUMENTS_SQL),
    "drop_table": (catalog.drop_table, csql.DROPPED_EXTERNAL_TABLE_SQL),
    "external_table_formats": (catalog.external_table_formats, csql.FORMAT_ROUND_TRIPS_SQL),
    "layer_schemas": (catalog.layer_schemas, csql.LAYER_SCHEMA_COMMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    fn, query = CASES[name]
    assert_matches_sql(fn(spark, small_dir), small_dir, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    fn, query = CASES[name]
    assert_matches_sql(fn(spark, odd_dir), odd_dir, query)
