"""Laws and edge cases of the silver and gold jobs, on small pages built here."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lakestrata.operators import engagement, posts
from lakestrata.plans import feed_reports
from lakestrata.plans import posts as pipeline
from lakestrata.schemas import LANDED_PAGE


def _post(pid, author, created, likes=1, quotes=0, replies=0, reposts=0, metrics=True):
    return {
        "author_id": author,
        "conversation_id": pid,
        "created_at": created,
        "id": pid,
        "in_reply_to_user_id": None,
        "lang": "en",
        "public_metrics": (
            {"like_count": likes, "quote_count": quotes, "reply_count": replies, "retweet_count": reposts}
            if metrics
            else None
        ),
        "text": "made-up text for the test",
    }


def _pages(spark, datas):
    fetched = dt.datetime(2024, 1, 2, 1, 0, 0)
    rows = [
        (dt.date(2024, 1, 2), "term", None if i == 0 else f"t{i}", fetched + dt.timedelta(seconds=i), data, None, None)
        for i, data in enumerate(datas)
    ]
    return spark.createDataFrame(rows, LANDED_PAGE)


def _gold(spark, datas, run="2024-04-01"):
    silver, _ = pipeline.silver_tables(_pages(spark, datas), run)
    return {r["created_date"]: r for r in engagement.daily_engagement(silver, run).collect()}


def test_one_author_three_posts_counts_once(spark):
    day = "2024-01-05T10:00:00.000000+0000"
    gold = _gold(spark, [[_post("1", "a", day, 1), _post("2", "a", day, 2), _post("3", "a", day, 4)]])
    row = gold[dt.date(2024, 1, 5)]
    assert row["n_tweets"] == 1 and row["n_like"] == 7 and row["weekday"] == "Fri"


def test_written_date_ignores_offset_and_zone(spark):
    data = [[_post("1", "a", "2024-03-10T23:30:00.000000-0300")]]
    first = _gold(spark, data)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        second = _gold(spark, data)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert set(first) == set(second) == {dt.date(2024, 3, 10)}


def test_bad_dates_form_one_null_group(spark):
    data = [[_post("1", "a", "not a date"), _post("2", "b", None), _post("3", "c", "2024-02-30T00:00:00.000000+0000"),
             _post("4", "d", "2024-02-03"), _post("5", "e", "2024-02-03 10:00")]]
    gold = _gold(spark, data)
    assert gold[None]["n_tweets"] == 3 and gold[None]["weekday"] is None
    assert gold[dt.date(2024, 2, 3)]["n_tweets"] == 2


def test_null_authors_and_counters(spark):
    gold = _gold(spark, [[_post("1", None, "2024-01-01T00:00:00.000000+0000", metrics=False)]])
    row = gold[dt.date(2024, 1, 1)]
    assert row["n_tweets"] == 0 and row["n_like"] is None and row["n_retweet"] is None


def test_repeated_posts_and_separate_like_and_reply_totals(spark):
    p = _post("1", "a", "2024-01-01T00:00:00.000000+0000", likes=3, replies=5)
    gold = _gold(spark, [[p], [p]])
    row = gold[dt.date(2024, 1, 1)]
    assert (row["n_like"], row["n_reply"]) == (6, 10)


def test_no_data_anywhere_gives_empty_tables(spark, scratch_dir):
    pages = _pages(spark, [None, [], None])
    silver, users = pipeline.silver_tables(pages, "2024-04-01")
    assert silver.count() == 0 and users.count() == 0
    # Landed JSON without any data field still reads with the declared schema.
    bronze = os.path.join(scratch_dir, "bronze")
    os.makedirs(os.path.join(bronze, "extract_date=2024-01-02"))
    with open(os.path.join(bronze, "extract_date=2024-01-02", "part.json"), "w") as fh:
        fh.write(json.dumps({"search_term": "term", "meta": {"result_count": 0}}) + "\n")
    out = pipeline.bronze_to_silver(spark, bronze, os.path.join(scratch_dir, "silver"), "2024-04-01")
    assert spark.read.parquet(out["posts"]).count() == 0
    assert spark.read.parquet(out["posts"]).columns[-1] == "process_date"


def test_extra_metric_with_inference_adds_a_column(spark, scratch_dir):
    bronze = os.path.join(scratch_dir, "bronze")
    os.makedirs(os.path.join(bronze, "extract_date=2024-01-02"))
    post = _post("1", "a", "2024-01-01T00:00:00.000000+0000")
    post["public_metrics"]["bookmark_count"] = 9
    with open(os.path.join(bronze, "extract_date=2024-01-02", "part.json"), "w") as fh:
        fh.write(json.dumps({"data": [post]}) + "\n")
    inferred = spark.read.json(bronze)
    silver = posts.flatten_posts(inferred)
    assert "bookmark_count" in silver.columns
    gold = engagement.daily_engagement(silver, "2024-04-01").first()
    assert gold["n_like"] == 1 and gold["n_tweets"] == 1


def test_silver_laws_and_rerun(spark, small_dir):
    pages = feed_reports.feed_pages(spark, small_dir)
    sizes = pages.select(F.sum(F.coalesce(F.size("data"), F.lit(0))).alias("n")).first()["n"]
    first = feed_reports.bronze_to_silver(spark, small_dir, "2024-04-01")
    second = feed_reports.bronze_to_silver(spark, small_dir, "2024-04-02")
    assert first.count() == sizes
    assert first.drop("process_date").exceptAll(second.drop("process_date")).count() == 0
    assert second.select("process_date").distinct().collect()[0][0] == dt.date(2024, 4, 2)
    users = feed_reports.flatten_users(spark, small_dir)
    user_sizes = pages.select(F.sum(F.coalesce(F.size("includes.users"), F.lit(0)))).first()[0]
    assert users.count() == user_sizes


def test_gold_totals_equal_silver_totals(spark, small_dir):
    silver = feed_reports.bronze_to_silver(spark, small_dir)
    gold = feed_reports.silver_to_gold(spark, small_dir)
    s = silver.agg(*[F.sum(c) for c in ("like_count", "quote_count", "reply_count", "retweet_count")]).first()
    g = gold.agg(*[F.sum(c) for c in ("n_like", "n_quote", "n_reply", "n_retweet")]).first()
    assert tuple(s) == tuple(g)
    assert len(os.listdir(gold.inputFiles()[0].rsplit("/", 1)[0].replace("file:", ""))) >= 1
    assert len([f for f in gold.inputFiles() if f.endswith(".parquet")]) == 1
