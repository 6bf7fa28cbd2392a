"""Reports without a fixed result: checked against brute force, bounds and held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lakestrata.functions.dates import created_date
from lakestrata.operators import forecast, langid
from lakestrata.plans import feed_reports


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_approx_distinct_authors_within_bounds(spark, tables):
    exact = {r["created_date"]: r["n_tweets"] for r in feed_reports.daily_engagement(spark, tables).collect()}
    approx = {r["created_date"]: r["approx_authors"] for r in feed_reports.approx_distinct_authors_daily(spark, tables).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_like_quantiles_have_close_ranks(spark, tables):
    latest = feed_reports.latest_versions(spark, tables)
    values = {}
    for r in latest.select(created_date("created_at").alias("d"), "like_count").collect():
        if r["d"] is not None and r["like_count"] is not None:
            values.setdefault(r["d"], []).append(r["like_count"])
    rows = feed_reports.approx_engagement_quantiles(spark, tables).collect()
    assert {r["created_date"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["created_date"]])
        n = len(vals)
        assert r["n_posts"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in vals
            target = q * n
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - slack <= target + 1 and hi + slack >= target


def test_heavy_hitters_meet_share_bounds(spark, tables):
    latest = feed_reports.latest_versions(spark, tables).where(F.col("author_id").isNotNull())
    counts = {r["author_id"]: r["count"] for r in latest.groupBy("author_id").count().collect()}
    total = sum(counts.values())
    got = {r["author_id"]: r["est_posts"] for r in feed_reports.heavy_hitter_authors(spark, tables).collect()}
    for author, n in counts.items():
        if n >= 0.01 * total:
            assert author in got
        if n < 0.005 * total:
            assert author not in got
    for author, est in got.items():
        assert abs(est - counts[author]) <= 0.005 * total


def test_sample_is_repeatable_and_sized(spark, tables):
    latest_ids = {r["id"] for r in feed_reports.latest_versions(spark, tables).select("id").collect()}
    first = [r["id"] for r in feed_reports.sample_posts(spark, tables, 0.01, 7).collect()]
    again = [r["id"] for r in feed_reports.sample_posts(spark, tables, 0.01, 7).collect()]
    assert sorted(first) == sorted(again)
    assert len(first) == len(set(first)) and set(first) <= latest_ids
    n, p = len(latest_ids), 0.01
    assert abs(len(first) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    bigger = feed_reports.sample_posts(spark, tables, 0.3, 7).count()
    assert abs(bigger - n * 0.3) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1


def test_reply_components_match_union_find(spark, tables):
    latest = feed_reports.latest_versions(spark, tables).select("author_id", "in_reply_to_user_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in latest:
        for node in (r["author_id"], r["in_reply_to_user_id"]):
            if node is not None:
                parent.setdefault(node, node)
    for r in latest:
        a, b = r["author_id"], r["in_reply_to_user_id"]
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    want = {node: min(group) for group in members.values() for node in group}
    got = {r["account_id"]: r["component"] for r in feed_reports.reply_graph_components(spark, tables).collect()}
    assert got == want


def test_language_model_held_out_accuracy(spark, small_dir):
    latest = feed_reports.latest_versions(spark, small_dir).select("id", "text", "lang")
    known = langid.known_language(latest)
    fold = F.pmod(F.xxhash64("id"), F.lit(5))
    model = langid.fit_language_model(known.where(fold != 0))
    scored = langid.predict_language(model, known.where(fold == 0))
    accuracy = scored.select(F.avg((F.col("predicted_lang") == F.col("lang")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_language_fill_covers_missing_posts(spark, odd_dir):
    filled = feed_reports.lang_classifier(spark, odd_dir)
    latest = feed_reports.latest_versions(spark, odd_dir)
    assert filled.count() == latest.count()
    assert filled.where(F.col("lang").isNull() | (F.col("lang") == "und")).count() == 0
    missing = latest.where(F.col("lang").isNull() | (F.col("lang") == "und")).count()
    assert filled.where("filled").count() == missing


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_flat_mean_on_held_out_weeks(spark, scale):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    dated = feed_reports.latest_versions(spark, tables).select(
        "search_term", created_date("created_at").alias("day")
    ).where(F.col("day").isNotNull())
    history = forecast.daily_counts(dated).cache()
    last = history.groupBy("search_term").agg(F.max("day").alias("m"))
    h = history.join(last, "search_term")
    ours, flat = 0.0, 0.0
    for cut in (7, 14, 21):
        train = h.where(F.col("day") <= F.date_sub("m", cut)).drop("m")
        test = h.where((F.col("day") > F.date_sub("m", cut)) & (F.col("day") <= F.date_sub("m", cut - 7))).select(
            "search_term", F.col("day").alias("forecast_date"), "n"
        )
        fc = forecast.forecast_counts(train, 7).join(test, ["search_term", "forecast_date"])
        assert fc.count() == test.count()
        ours += fc.select(F.avg(F.abs(F.col("forecast") - F.col("n")))).first()[0]
        mean = train.groupBy("search_term").agg(F.avg("n").alias("mu")).join(test, "search_term")
        flat += mean.select(F.avg(F.abs(F.col("mu") - F.col("n")))).first()[0]
    assert ours < flat


def test_forecast_shape(spark, small_dir):
    out = feed_reports.daily_volume_forecast(spark, small_dir)
    terms = feed_reports.feed_pages(spark, small_dir).select("search_term").distinct().count()
    assert out.count() == 7 * terms
    assert out.where(F.col("forecast") < 0).count() == 0


def test_trade_size_quantiles_have_close_ranks(spark, tables):
    from lakestrata.plans import market_reports

    sizes = {}
    for r in market_reports.valid_trades(spark, tables).select("symbol", "size").collect():
        sizes.setdefault(r["symbol"], []).append(r["size"])
    rows = market_reports.approx_trade_size_quantiles(spark, tables).collect()
    assert {r["symbol"] for r in rows} == set(sizes)
    for r in rows:
        vals = sorted(sizes[r["symbol"]])
        n = len(vals)
        assert r["n_trades"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.99, r["p99"])):
            assert got in vals
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - slack <= q * n + 1 and hi + slack >= q * n
