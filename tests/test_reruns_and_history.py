"""Reruns that find nothing, date texts, forecasts from old days and work folders."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakestrata.functions.dates import created_date
from lakestrata.operators import bars, forecast
from lakestrata.operators.engagement import daily_engagement
from lakestrata.operators.posts import latest_posts, merge_latest, post_elements
from lakestrata.plans import feed_reports, posts
from lakestrata.session import read_table, work_root


def test_a_rerun_without_pages_clears_only_its_date(spark, tiny_dir, scratch_dir):
    pages = read_table(spark, tiny_dir, "feed_pages")
    days = [r[0] for r in pages.groupBy("extract_date").count().orderBy("extract_date").limit(2).select("extract_date").collect()]
    bronze = f"{scratch_dir}/bronze"
    for day in days:
        posts.land_run_date(pages, bronze, day)
    before = posts.read_landed(spark, bronze).groupBy("extract_date").count().collect()
    assert {r[0] for r in before} == set(days)
    posts.land_run_date(pages.limit(0), bronze, days[0])
    after = posts.read_landed(spark, bronze).groupBy("extract_date").count().collect()
    assert after == [r for r in before if r[0] == days[1]]


def test_a_run_can_be_limited_to_search_terms(spark, tiny_dir, scratch_dir):
    pages = read_table(spark, tiny_dir, "feed_pages")
    first = pages.orderBy("extract_date", "search_term").first()
    posts.land_run_date(pages, f"{scratch_dir}/bronze", first["extract_date"], [first["search_term"]])
    landed = posts.read_landed(spark, f"{scratch_dir}/bronze")
    assert [r[0] for r in landed.select("search_term").distinct().collect()] == [first["search_term"]]


def test_a_date_followed_by_a_newline_is_no_date(spark):
    texts = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("2024-01-05T10",)], "text string")
    day = dt.date(2024, 1, 5)
    assert [r[0] for r in texts.select(created_date("text")).collect()] == [day, None, day]


def test_old_days_still_count_in_a_forecast(spark):
    days = spark.range(100).select(F.lit("x").alias("search_term"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("day"), F.lit(10.0).alias("n"))
    changed = days.withColumn("n", F.when(F.col("day") < "2024-01-08", 500.0).otherwise(F.col("n")))
    total = lambda history: forecast.forecast_counts(history).agg(F.sum("forecast")).first()[0]
    assert total(days) == pytest.approx(70.0)
    assert total(changed) != pytest.approx(70.0, abs=0.01)


def test_a_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *names: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session)


def test_merging_the_same_posts_again_changes_nothing(spark, odd_dir):
    merged = feed_reports.silver_posts_upsert(spark, odd_dir)
    pages = feed_reports.feed_pages(spark, odd_dir).where("extract_date >= '2024-03-01'")
    again = merge_latest(merged, latest_posts(post_elements(pages)))
    assert again.count() == merged.count() > 0
    assert again.select(*merged.columns).exceptAll(merged).isEmpty()


def test_a_new_run_adds_versions_and_rewrites_none(spark, tiny_dir, scratch_dir):
    pages = feed_reports.feed_pages(spark, tiny_dir)
    runs = sorted(row[0] for row in pages.select("extract_date").distinct().collect())
    middle = runs[len(runs) // 2]
    files = lambda: {path: path.stat().st_mtime_ns for path in Path(scratch_dir, "versions").glob("*/*.parquet")}
    posts.record_engagement_versions(pages.where(F.col("extract_date") <= middle), f"{scratch_dir}/versions")
    before = files()
    stored = posts.record_engagement_versions(pages, f"{scratch_dir}/versions", after=str(middle))
    assert before and before.items() < files().items()
    at_once = posts.record_engagement_versions(pages, f"{scratch_dir}/at-once")
    assert sorted(map(str, stored.collect())) == sorted(map(str, at_once.collect()))
    # What is valid at a run is the gold table of that run.
    valid = stored.where((F.col("valid_from") <= middle) & (F.col("valid_to").isNull() | (F.col("valid_to") > middle)))
    gold = daily_engagement(post_elements(pages.where(F.col("extract_date") <= middle)), str(middle))
    columns = ["created_date", "n_tweets", "n_like", "n_quote", "n_reply", "n_retweet", "weekday"]
    assert sorted(map(str, valid.select(columns).collect())) == sorted(map(str, gold.select(columns).collect()))


def test_drawdown_of_equal_peaks_and_falls(spark):
    # Made up for the test: A peaks twice at 10, falls by half twice and recovers; B only rises; C never recovers.
    closes = {"A": [10, 8, 10, 5, 9, 5, 10, 11], "B": [1, 2, 2], "C": [4, 1, 3]}
    rows = [(symbol, dt.datetime(2024, 1, 1, hour), float(c)) for symbol, own in closes.items() for hour, c in enumerate(own)]
    found = bars.worst_drawdowns(spark.createDataFrame(rows, "symbol string, bar_start timestamp, close double")).collect()
    hours = {row.symbol: (row.max_fall, *[at and at.hour for at in row[2:]]) for row in found}
    assert hours == {"A": (0.5, 2, 3, 6), "B": (0.0, None, None, None), "C": (0.75, 0, 1, None)}
