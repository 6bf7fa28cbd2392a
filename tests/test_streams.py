"""Stream jobs over two arrivals with a stop between them, against the batch jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestrata.operators import bars
from lakestrata.plans import feed_reports, market_reports
from lakestrata.schemas import COUNTERS, LANDED_PAGE
from lakestrata.session import read_table
from lakestrata.streaming import incremental

RUN_DATES = ["2024-02-16", "2024-04-02"]


@pytest.fixture()
def page_arrivals(spark, tiny_dir):
    pages = spark.read.schema(LANDED_PAGE).parquet(f"{tiny_dir}/feed_pages.parquet")
    early = F.col("fetched_at") < "2024-02-15"
    return [pages.where(early), pages.where(~early)]


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_silver_is_stamped_with_the_run_that_first_saw_a_page(spark, page_arrivals, scratch_dir):
    for arrival, run_date in zip(page_arrivals, RUN_DATES):
        arrival.write.mode("append").parquet(f"{scratch_dir}/source")
        incremental.incremental_silver(spark, f"{scratch_dir}/source", f"{scratch_dir}/silver", f"{scratch_dir}/progress", run_date)
    for table, path in (("posts", "data"), ("users", "includes.users")):
        stored = incremental.read_incremental_silver(spark, f"{scratch_dir}/silver", table)
        found = {str(r[0]): r[1] for r in stored.groupBy("process_date").count().collect()}
        sizes = [pages.select(F.explode(path)).count() for pages in page_arrivals]
        assert found == dict(zip(RUN_DATES, sizes)) and min(sizes) > 0


def test_gold_rewrites_only_touched_dates(spark, tiny_dir, page_arrivals, scratch_dir):
    for arrival, run_date in zip(page_arrivals, RUN_DATES):
        arrival.write.mode("append").parquet(f"{scratch_dir}/source")
        incremental.incremental_gold(spark, f"{scratch_dir}/source", scratch_dir, f"{scratch_dir}/progress", run_date)
    gold = incremental.read_incremental_gold(spark, scratch_dir)
    same_rows(gold.drop("process_date"), feed_reports.daily_engagement(spark, tiny_dir).drop("process_date"))
    touched = {r[0] for r in feed_reports.posts.post_elements(page_arrivals[1]).select(feed_reports.created_date("created_at")).distinct().collect()}
    for row in gold.collect():
        assert str(row["process_date"]) == RUN_DATES[row["created_date"] in touched]


def test_gold_takes_only_summed_fields_from_pages(spark, page_arrivals, scratch_dir, monkeypatch):
    page_arrivals[0].write.parquet(f"{scratch_dir}/source")
    streams, run = [], incremental._run
    monkeypatch.setattr(incremental, "_run", lambda stream, *rest: (streams.append(stream), run(stream, *rest)))
    incremental.incremental_gold(spark, f"{scratch_dir}/source", scratch_dir, f"{scratch_dir}/progress", RUN_DATES[0])
    assert [set(stream.columns) for stream in streams] == [{"author_id", "created_at", *COUNTERS}]


def test_posts_are_emitted_once_over_restarts(spark, page_arrivals, scratch_dir):
    # The last arrival brings all pages again.
    everything = page_arrivals[0].unionByName(page_arrivals[1])
    counts = []
    for arrival in [*page_arrivals, everything]:
        arrival.write.mode("append").parquet(f"{scratch_dir}/source")
        incremental.streaming_post_dedup(spark, f"{scratch_dir}/source", scratch_dir, f"{scratch_dir}/progress")
        counts.append(incremental.read_dedup(spark, scratch_dir).count())
    ids = everything.select(F.explode("data.id").alias("id")).where("id IS NOT NULL").distinct()
    assert 0 < counts[0] < counts[1] == counts[2] == ids.count()
    same_rows(incremental.read_dedup(spark, scratch_dir).select("id"), ids)


def test_bars_follow_late_and_repeated_trades(spark, tiny_dir, scratch_dir):
    ticks, instruments = read_table(spark, tiny_dir, "price_ticks"), read_table(spark, tiny_dir, "instruments")
    early = F.col("received_at") < "2024-02-15"
    for arrival in (ticks.where(early), ticks.where(~early), ticks.where("trade_id % 5 = 0")):
        arrival.write.mode("append").parquet(f"{scratch_dir}/source")
        incremental.streaming_hourly_bars(
            spark, f"{scratch_dir}/source", instruments, scratch_dir, f"{scratch_dir}/progress", ticks.schema
        )
    same_rows(incremental.read_streamed_bars(spark, scratch_dir), market_reports.hourly_bars(spark, tiny_dir))


def test_bars_of_trades_with_repeated_missing_and_unusable_values(spark, scratch_dir, monkeypatch):
    """Made-up trades in two arrivals; the stream holds only the columns that bars need."""
    streams, run = [], incremental._run
    monkeypatch.setattr(incremental, "_run", lambda stream, *rest: (streams.append(stream), run(stream, *rest)))
    schema = "trade_id long, symbol string, ts timestamp, price double, size long, venue string, received_at timestamp"
    instruments = spark.createDataFrame([("AAA", "stock")], "symbol string, asset_class string")
    one, two = dt.datetime(2024, 2, 1, 9, 5), dt.datetime(2024, 2, 2, 9, 5)
    arrivals = [
        [(1, "AAA", one, 5.0, 1, "x", one), (1, " aaa", one, 5.0, 1, "y", two), (None, "AAA", one, 6.0, 1, "x", one), (2, "AAA", None, 9.0, 1, "x", one)],
        # Sent again; the id on another day; without an id; a new trade twice; no price; no such symbol.
        [(1, "AAA", one, 5.0, 1, "x", two), (1, "AAA", two, 7.0, 1, "x", two), (None, "AAA", one, 8.0, 1, "x", two)]
        + 2 * [(3, "AAA", two, 4.0, 1, "x", two)] + [(4, "AAA", two, None, 1, "x", two), (5, "BBB", two, 1.0, 1, "x", two)],
    ]
    found = []
    for arrival in arrivals:
        spark.createDataFrame(arrival, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/source")
        incremental.streaming_hourly_bars(
            spark, f"{scratch_dir}/source", instruments, scratch_dir, f"{scratch_dir}/progress", spark.createDataFrame([], schema).schema
        )
        rows = incremental.read_streamed_bars(spark, scratch_dir).orderBy("bar_start").collect()
        found.append([(row["bar_start"].day, row["low"], row["high"], row["n_trades"]) for row in rows])
    assert found == [[(1, 5.0, 6.0, 2)], [(1, 5.0, 8.0, 3), (2, 4.0, 7.0, 2)]]
    assert [set(stream.columns) for stream in streams] == 2 * [{"trade_id", "symbol", "ts", "price", "size"}]


def test_copies_are_found_where_stored_ids_were_compared(spark, tiny_dir):
    ticks = read_table(spark, tiny_dir, "price_ticks").withColumn("day", F.to_date("ts"))
    instruments = F.broadcast(read_table(spark, tiny_dir, "instruments"))
    valid = bars.valid_trades(ticks.repartition("day", "trade_id"), instruments, "day")
    assert valid._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    same_rows(valid.drop("day"), market_reports.valid_trades(spark, tiny_dir))


def test_bars_are_aggregated_by_hashing(spark, tiny_dir):
    plan = market_reports.hourly_bars(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_checked_rows_are_stored_once_each(spark, odd_dir, scratch_dir):
    market_reports.validate_ticks(spark, odd_dir, f"{scratch_dir}/ticks")
    feed_reports.validate_posts(spark, odd_dir, f"{scratch_dir}/posts")
    n_posts = read_table(spark, odd_dir, "feed_pages").select(F.explode("data")).count()
    for name, rows in (("ticks", read_table(spark, odd_dir, "price_ticks").count()), ("posts", n_posts)):
        stored = spark.read.parquet(f"{scratch_dir}/{name}")
        assert stored.count() == rows
        assert stored.where("(layer = 'silver') <> (reason IS NULL)").isEmpty()
    clean = spark.read.parquet(f"{scratch_dir}/ticks/layer=silver")
    trades = market_reports.valid_trades(spark, odd_dir).select("trade_id", "symbol", "price")
    same_rows(clean.select("trade_id", F.col("clean_symbol").alias("symbol"), "price"), trades)
