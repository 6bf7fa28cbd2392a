"""Author sets per date against counts over all posts, and cursor chains over many tasks.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakestrata.operators import chains
from lakestrata.operators.author_days import AuthorDays, numbered

DAY = dt.date(2024, 1, 1)
POSTS = "created_date date, author_id string"


def _posts(seed: int, first: int, days: int) -> list[tuple]:
    rng = random.Random(seed)
    authors = [None, "", " a", "a", "A", *map(str, range(60))]
    return [(DAY + dt.timedelta(first + rng.randrange(days)), rng.choice(authors)) for _ in range(400)] + [(None, "x")]


def test_ranges_are_exact_over_several_loads(spark, scratch_dir):
    summaries, posts = AuthorDays(spark, scratch_dir), []
    spans = [(DAY, DAY), (DAY, DAY + dt.timedelta(30)), (DAY + dt.timedelta(8), DAY + dt.timedelta(12)), (dt.date(2030, 1, 1),) * 2]
    ranges = spark.createDataFrame(spans, "first_day date, last_day date")
    assert [row.n_authors for row in summaries.count(ranges).collect()] == [0] * 4
    for load, new in enumerate([_posts(1, 0, 10), _posts(2, 5, 12), _posts(2, 5, 12), [], _posts(3, 20, 3)]):
        for _ in range(2 if load == 1 else 1):  # a load that runs again
            summaries.add(spark.createDataFrame(new, POSTS), load)
        posts += new
        if load == 2:
            summaries.compact()
        found = {(row.first_day, row.last_day): row.n_authors for row in summaries.count(ranges).collect()}
        for first, last in spans:
            expected = {author for day, author in posts if day and author is not None and first <= day <= last}
            assert found[first, last] == len(expected)
    numbers = [row.number for row in summaries.authors.read().collect()]
    assert sorted(numbers) == list(range(len(numbers)))


def test_a_new_load_changes_only_its_own_dates(spark, scratch_dir):
    summaries = AuthorDays(spark, scratch_dir)
    summaries.add(spark.createDataFrame(_posts(1, 0, 10), POSTS), 0)
    summaries.add(spark.createDataFrame(_posts(1, 3, 1), POSTS), 1)
    written = spark.read.parquet(summaries.days.folder(1)).select("created_date").distinct().collect()
    assert [row[0] for row in written] == [DAY + dt.timedelta(3)]


def test_numbers_have_no_gaps(spark):
    rows = numbered(spark.range(1000).repartition(7).where(F.col("id") % 3 == 0), first=5)
    assert sorted(row.number for row in rows.collect()) == list(range(5, 5 + 334))


def _page(run: str, token, after, at: int):
    meta = None if after == "lost" else (None, None, 1, after)
    return run, DAY, token, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=at), [], meta


def test_chains_that_cross_tasks_end_at_circles_caps_and_gaps(spark):
    rng = random.Random(2)
    pages, expected = [], {}
    for run, end in {"plain": None, "circle": "t40", "start of circle": "t1", "gap": "nowhere", "lost": "lost"}.items():
        tokens = [None] + [f"t{i}" for i in range(1, 300)]
        after = tokens[1:] + [end]
        times = rng.sample(range(10_000), 300) if run != "plain" else range(300)  # any order of fetching
        pages += [_page(run, *page) for page in zip(tokens, after, times)]
        pages += [_page(run, "x1", "x2", 1), _page(run, "x2", "x1", 2), _page(run, "x3", "t7", 3)]  # never reached
        expected[run] = tokens
    schema = (
        "search_term string, extract_date date, page_token string, fetched_at timestamp, data array<struct<id:string>>, "
        "meta struct<newest_id:string, oldest_id:string, result_count:long, next_token:string>"
    )
    df = spark.createDataFrame(pages, schema)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that tasks share the runs
    try:
        for cap in (None, 1, 2, 150):
            found: dict = {}
            for row in chains.replay_chain(spark, df, cap).orderBy("page_no").collect():
                found.setdefault(row.search_term, []).append(row.page_token)
                assert row.page_no == len(found[row.search_term])
                assert row.is_last == (row.page_no == min(300, cap or 300))
            assert found == {run: tokens[:cap] for run, tokens in expected.items()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
