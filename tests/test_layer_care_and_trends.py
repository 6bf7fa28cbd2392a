"""Layer maintenance, market summaries and trend reports against reference SQL and plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from lakestrata.operators import posts, trends
from lakestrata.plans import catalog, feed_reports, feed_sql, market_reports, market_sql, weather_reports, weather_sql
from lakestrata.plans import posts as pipeline
from lakestrata.schemas import LANDED_PAGE
from tests.oracle import assert_matches_sql

CASES = {
    "price_outliers": (market_reports.price_outliers, market_sql.PRICE_OUTLIERS_SQL),
    "return_correlations": (market_reports.return_correlations, market_sql.RETURN_CORRELATIONS_SQL),
    "forecast_error_by_lead": (weather_reports.forecast_error_by_lead, weather_sql.FORECAST_ERROR_BY_LEAD_SQL),
    "posts_backfill": (feed_reports.posts_backfill, feed_sql.BACKFILL_STATUS_SQL),
    "market_bronze_to_gold": (market_reports.market_bronze_to_gold, market_sql.DAILY_MARKET_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_odd_tables(spark, odd_dir, name):
    fn, query = CASES[name]
    assert_matches_sql(fn(spark, odd_dir), odd_dir, query)


def test_reduced_latest_versions_equal_the_full_ones(spark, odd_dir):
    fields = ["author_id", "created_at", "conversation_id", "in_reply_to_user_id", "lang"]
    slim = feed_reports.latest_fields(spark, odd_dir, *fields)
    full = feed_reports.distinct_posts_latest(spark, odd_dir).select(*slim.columns)
    assert sorted(map(repr, slim.collect())) == sorted(map(repr, full.collect()))


def test_only_the_text_settles_a_tie(spark, tiny_dir):
    """Two made-up versions of a post differ in author and text alone: the smaller text wins."""
    page = feed_reports.feed_pages(spark, tiny_dir).where("size(data) > 0").limit(1)

    def version(author, text):
        changed = lambda p: p.withField("author_id", F.lit(author)).withField("text", F.lit(text))
        return page.withColumn("data", F.transform(F.slice("data", 1, 1), changed))

    tied = version("a", "zz").unionAll(version("b", "aa"))
    assert [r["author_id"] for r in posts.latest_fields(tied, ["author_id"]).collect()] == ["b"]


def test_tag_trends_equal_a_plain_count(spark, odd_dir):
    def part_of_word(c):
        return c == "_" or unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"

    counts = collections.Counter()
    for row in feed_reports.distinct_posts_latest(spark, odd_dir).collect():
        written = re.match(r"\d{4}-\d\d-\d\d(?=[T ]|\Z)", row["created_at"] or "")
        if row["text"] is None or not written:
            continue
        try:
            day = dt.date.fromisoformat(written[0])
        except ValueError:
            continue
        tags, text = set(), row["text"]
        for i, c in enumerate(text[:-1]):
            after = text[i + 1]
            if c in "#@" and part_of_word(after) and unicodedata.category(after)[0] != "M" and not (i and part_of_word(text[i - 1])):
                end = i + 1
                while end < len(text) and part_of_word(text[end]):
                    end += 1
                tags.add(text[i:end].lower())
        counts.update((day - dt.timedelta(day.weekday()), tag) for tag in tags)
    found = feed_reports.weekly_tag_trends(spark, odd_dir).collect()
    assert {(r["week_start"], r["tag"]): r["n_posts"] for r in found} == counts
    for r in found:
        assert r["change"] == r["n_posts"] - counts.get((r["week_start"] - dt.timedelta(7), r["tag"]), 0)


def test_influence_solves_its_equation(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "e")]
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    found = {r["node"]: r["score"] for r in trends.influence_scores(nodes, spark.createDataFrame(pairs, "u string, v string")).collect()}
    out = collections.Counter(u for u, _ in pairs)
    assert abs(sum(found.values()) - 1) < 1e-9
    spread = sum(score for node, score in found.items() if not out[node])
    for node, score in found.items():
        received = sum(found[u] / out[u] for u, v in pairs if v == node)
        assert score == pytest.approx(0.15 / 6 + 0.85 * (received + spread / 6), rel=1e-3)


def test_rerun_of_one_date_leaves_the_others(spark, odd_dir):
    day = dt.date(2024, 2, 2)
    rows = lambda df, keep: sorted(map(repr, (tuple(r) for r in df.collect() if keep(r["ds"]))))
    found = market_reports.backfill_rerun_one_date(spark, odd_dir)
    every = market_reports.scheduled_bars(spark, odd_dir)
    in_time = market_reports.scheduled_bars(spark, odd_dir, received_within="1 hour")
    assert rows(found, lambda ds: ds == day) == rows(every, lambda ds: ds == day)
    assert rows(found, lambda ds: ds != day) == rows(in_time, lambda ds: ds != day)


def test_purge_leaves_the_posts_of_known_accounts(spark, odd_dir):
    pages = feed_reports.feed_pages(spark, odd_dir)
    known = spark.read.parquet(f"{odd_dir}/feed_accounts.parquet").select(F.col("id").alias("author_id"))
    elements = posts.post_elements(pages)
    stay = elements.join(known, "author_id", "left_semi").unionByName(elements.where("author_id IS NULL"), True)
    expected = feed_reports.engagement.daily_engagement(stay, feed_reports.RUN_DATE).collect()
    assert sorted(map(repr, feed_reports.purge_deleted_accounts(spark, odd_dir).collect())) == sorted(map(repr, expected))


def test_purge_keeps_pages_and_posts_without_author(spark, scratch_dir):
    """Made-up pages: one landed twice, one without posts, one without anything; the account x is known."""

    def page(token, authors, users):
        posts_of = None if authors is None else [{"id": f"{token}{n}", "author_id": author} for n, author in enumerate(authors)]
        users_of = None if users is None else {"users": [{"id": user} for user in users]}
        return {"extract_date": dt.date(2024, 2, 1), "search_term": "t", "page_token": token, "data": posts_of, "includes": users_of}

    first = page("a", ["x", "gone", None, "gone"], ["x", "gone", None, "reader"])
    landed = [first, first, page("b", [], ["gone"]), page("c", None, None), page("d", ["x"], None)]
    bronze = f"{scratch_dir}/bronze"
    pipeline.land_pages(spark.createDataFrame(landed, LANDED_PAGE), bronze)
    accounts = spark.createDataFrame([("x",), ("y",)], "id string")

    for purged in ({"gone": 4, "reader": 0}, {}):  # a second purge finds nothing
        stored = pipeline.purge_accounts(spark, bronze, accounts, f"{scratch_dir}/work-{len(purged)}")
        assert {row["id"]: row["n_posts"] for row in spark.read.parquet(stored).collect()} == purged
        left = pipeline.read_landed(spark, bronze).select("page_token", "data.author_id", "includes.users.id").collect()
        assert sorted(map(tuple, left), key=repr) == [
            ("a", ["x", None], ["x", None]), ("a", ["x", None], ["x", None]), ("b", [], []), ("c", None, None), ("d", ["x"], None),
        ]


def test_purge_reads_pages_once_to_find_and_once_to_remove(spark, tiny_dir, scratch_dir):
    pipeline.land_pages(feed_reports.feed_pages(spark, tiny_dir), f"{scratch_dir}/bronze")
    landed = pipeline.read_landed(spark, f"{scratch_dir}/bronze")
    owners = pipeline.deleted_owners(landed, spark.read.parquet(f"{tiny_dir}/feed_accounts.parquet"))
    owners.write.parquet(f"{scratch_dir}/owners")
    purged = pipeline.without_owners(landed, spark.read.parquet(f"{scratch_dir}/owners"))
    find, remove = [df._jdf.queryExecution().executedPlan().toString() for df in (owners, purged)]
    assert find.count("FileScan json") == remove.count("FileScan json") == 1
    assert "text:string" not in find  # only ids are read to find them
    assert "SortMergeJoin" not in remove  # few deleted accounts do not move the pages


def test_migration_covers_both_sources(spark, odd_dir):
    columns = ["author_id", "created_at", *posts.COUNTERS]
    both = posts.post_elements(feed_reports.feed_pages(spark, odd_dir)).select(*columns).unionAll(
        feed_reports.recover_concatenated_pages(spark, odd_dir).select(*columns)
    )
    expected = feed_reports.engagement.daily_engagement(both, feed_reports.RUN_DATE).collect()
    assert sorted(map(repr, feed_reports.migrate_old_objects(spark, odd_dir).collect())) == sorted(map(repr, expected))


def test_compaction_keeps_rows(spark, odd_dir):
    drop_date = lambda df: sorted(map(repr, df.drop("process_date").collect()))
    assert drop_date(feed_reports.compact_silver_posts(spark, odd_dir)) == drop_date(feed_reports.bronze_to_silver(spark, odd_dir))


def test_profile_counts_are_exact(spark, odd_dir):
    rows = feed_reports.profile_layers(spark, odd_dir).collect()
    silver = feed_reports.bronze_to_silver(spark, odd_dir)
    assert len(rows) == 23
    for r in (r for r in rows if r["table_name"] == "silver.posts"):
        values = [v[0] for v in silver.select(r["column_name"]).collect()]
        filled = [v for v in values if v is not None]
        assert (r["n_rows"], r["n_null"]) == (len(values), len(values) - len(filled))
        assert (r["min_value"], r["max_value"]) == (str(min(filled)), str(max(filled)))
        assert r["n_distinct"] == pytest.approx(len(set(filled)), rel=0.05)


def test_schema_comment_is_stored_as_given(spark, tiny_dir):
    row = catalog.change_schema_comment(spark, tiny_dir).first()
    assert row["old_comment"] == "raw landed data"
    assert row["new_comment"] == "the feed's \"raw\" pages, città \\ day"
    with pytest.raises(Exception, match="SCHEMA_NOT_FOUND"):
        catalog.set_schema_comment(spark, "no_such_schema", "text")
