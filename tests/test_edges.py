"""Edge cases on rows built here: window bounds and long or broken cursor chains."""

from __future__ import annotations

import datetime as dt

from lakestrata.operators import chains, posts
from lakestrata.schemas import LANDED_PAGE


def _page(token, next_token, fetched, ids, meta=True, term="term", day=dt.date(2024, 1, 2)):
    data = [
        {
            "author_id": "a", "conversation_id": i, "created_at": created, "id": i,
            "in_reply_to_user_id": None, "lang": "en", "public_metrics": None,
            "text": "made-up text for the test",
        }
        for i, created in ids
    ]
    body_meta = {"newest_id": None, "oldest_id": None, "result_count": len(ids), "next_token": next_token} if meta else None
    return (day, term, token, fetched, data, None, body_meta)


def test_window_keeps_start_and_drops_end(spark):
    t0 = dt.datetime(2024, 1, 2, 1, 0, 0)
    ids = [
        ("start", "2024-02-01T00:00:00.000000+0000"),
        ("end", "2024-02-08T00:00:00.000000+0000"),
        ("inside_by_offset", "2024-02-07T22:00:00.000000-0100"),
        ("outside_by_offset", "2024-02-01T00:30:00.000000+0100"),
        ("bad", "2024-02-03"),
    ]
    pages = spark.createDataFrame([_page(None, None, t0, ids)], LANDED_PAGE)
    kept = posts.filter_time_window(posts.post_elements(pages), "2024-02-01T00:00:00Z", "2024-02-08T00:00:00Z")
    assert sorted(r["id"] for r in kept.collect()) == ["inside_by_offset", "start"]


def test_chain_of_101_pages_stops_at_the_cap(spark):
    t0 = dt.datetime(2024, 1, 2, 1, 0, 0)
    rows = []
    for i in range(101):
        token = None if i == 0 else f"p{i}"
        nxt = f"p{i + 1}" if i < 100 else None
        rows.append(_page(token, nxt, t0 + dt.timedelta(seconds=i), [(f"id{i}", "2024-01-01T00:00:00.000000+0000")]))
    pages = spark.createDataFrame(rows, LANDED_PAGE)
    capped = chains.replay_chain(spark, pages, 100).orderBy("page_no").collect()
    assert [r["page_no"] for r in capped] == list(range(1, 101))
    assert capped[-1]["is_last"] and capped[-1]["next_token"] == "p100"
    full = chains.replay_chain(spark, pages, None).collect()
    assert len(full) == 101


def test_chain_stops_at_a_page_without_meta_and_ignores_older_fetches(spark):
    t0 = dt.datetime(2024, 1, 2, 1, 0, 0)
    rows = [
        # An older fetch of the same run: its first page must not be used.
        _page(None, "old1", t0, [("o0", "2024-01-01")]),
        _page("old1", None, t0 + dt.timedelta(seconds=1), [("o1", "2024-01-01")]),
        _page(None, "n1", t0 + dt.timedelta(days=2), [("n0", "2024-01-01")]),
        _page("n1", "n2", t0 + dt.timedelta(days=2, seconds=1), [("n1", "2024-01-01")], meta=True),
        _page("n2", None, t0 + dt.timedelta(days=2, seconds=2), [("n2", "2024-01-01")], meta=False),
        _page("n3", None, t0 + dt.timedelta(days=2, seconds=3), [("n3", "2024-01-01")]),
    ]
    pages = spark.createDataFrame(rows + rows[:2], LANDED_PAGE)  # exact copies count once
    got = chains.replay_chain(spark, pages, 100).orderBy("page_no").collect()
    assert [r["page_token"] for r in got] == [None, "n1", "n2"]
    assert not got[-1]["has_meta"]
