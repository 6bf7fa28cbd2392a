"""Cursor-chain replay against a page-by-page walk, and recovery of back-to-back JSON pages."""

from __future__ import annotations

import json
import tracemalloc

import pytest

from lakestrata.operators import objects as landed
from lakestrata.operators.objects import split_concatenated
from lakestrata.plans import feed_reports


def walk_chains(rows, max_pages=None):
    """Brute force: follow each run's cursors one page at a time."""
    runs = {}
    for r in rows:
        runs.setdefault((r["search_term"], r["extract_date"]), []).append(r)
    out = {}
    for key, pages in runs.items():
        by_token = {}
        for p in sorted(pages, key=lambda p: (p["fetched_at"], p["next_token"] or "", p["result_count"] or -1)):
            by_token[p["page_token"]] = p  # latest fetched wins
        page = by_token.get(None)
        taken, seen = [], set()
        while page is not None and id(page) not in seen:
            taken.append(page)
            seen.add(id(page))
            if max_pages is not None and len(taken) >= max_pages:
                break
            if not page["has_meta"] or page["next_token"] is None:
                break
            page = by_token.get(page["next_token"])
        out[key] = [(t["page_token"], t["result_count"]) for t in taken]
    return out


def _page_rows(spark, tables_dir):
    pages = feed_reports.feed_pages(spark, tables_dir)
    return [
        r.asDict()
        for r in pages.selectExpr(
            "search_term", "extract_date", "page_token", "fetched_at",
            "meta.next_token AS next_token", "meta IS NOT NULL AS has_meta",
            "meta.result_count AS result_count",
        ).collect()
    ]


def _replayed(df):
    got = {}
    for r in df.orderBy("page_no").collect():
        got.setdefault((r["search_term"], r["extract_date"]), []).append((r["page_token"], r["result_count"]))
    return got


def test_replay_matches_page_walk(spark, small_dir):
    rows = _page_rows(spark, small_dir)
    want = {k: v for k, v in walk_chains(rows, 100).items() if v}
    assert _replayed(feed_reports.replay_paged_search(spark, small_dir)) == want


def test_replay_with_small_cap_on_odd_rows(spark, odd_dir):
    rows = _page_rows(spark, odd_dir)
    want = {k: v for k, v in walk_chains(rows, 3).items() if v}
    df = feed_reports.replay_paged_search(spark, odd_dir, max_pages=3)
    assert _replayed(df) == want
    # A run cut by the cap shows it on its last page.
    assert all(len(v) <= 3 for v in want.values())


def test_chain_health_counts_pages(spark, odd_dir):
    rows = _page_rows(spark, odd_dir)
    want = walk_chains(rows)
    health = {
        (r["search_term"], r["extract_date"]): r for r in feed_reports.run_chain_health(spark, odd_dir).collect()
    }
    assert set(health) == set(want)
    for key, pages in want.items():
        assert health[key]["chain_pages"] == len(pages)


def test_split_keeps_braces_inside_text():
    # Made-up pages for the test: texts hold }{, quotes, backslashes and escapes.
    pages = [
        {"data": [{"id": "1", "text": 'a }{ b "q" \\ c'}], "meta": {"next_token": "t2"}},
        {"data": [{"id": "2", "text": "café }{"}], "meta": {"next_token": "t3"}},
        {"data": [{"id": "3", "text": "\n}\n{"}]},
    ]
    body = json.dumps(pages[0]) + json.dumps(pages[1], ensure_ascii=False) + "\n" + json.dumps(pages[2])
    objects, truncated = split_concatenated(body)
    assert [json.loads(o) for o in objects] == pages
    assert truncated is False
    objects, truncated = split_concatenated(body + '{"data": [{"id": "4", "te')
    assert len(objects) == 3 and truncated is True
    assert split_concatenated("") == ([], False)
    assert split_concatenated(None) == ([], False)


def test_pages_longer_than_the_first_look_are_found_whole():
    # Made-up pages: letters of one to four bytes lie across every place where decoding may stop.
    pages = [{"data": [{"id": str(n), "text": "x" * (n % 5) + "aé語😀}{" * 3_000 * (1 + n % 3)}]} for n in range(12)]
    body = " ".join(json.dumps(page, ensure_ascii=False) for page in pages)
    objects, truncated = split_concatenated(body)
    assert [json.loads(text) for text in objects] == pages and truncated is False
    objects, truncated = split_concatenated(body[:-5])
    assert [json.loads(text) for text in objects] == pages[:-1] and truncated is True


def test_a_large_body_is_never_decoded_whole():
    page = json.dumps({"data": [{"id": "1", "text": "é" * 4_000}]}, ensure_ascii=False).encode()
    body = page * 1_000
    tracemalloc.start()
    try:
        spans, truncated = landed.page_spans(body)
        held = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(spans) == 1_000 and not truncated
    assert held < len(body) / 10


def test_objects_that_end_in_a_cut_off_page_are_listed(spark):
    # Made-up bodies: whole pages, a cut-off second page, nothing, and no JSON object.
    rows = [("whole", '{"data": []} {"data": []}'), ("cut", '{"data": []}{"da'), ("empty", ""), ("null", None), ("other", "[1]")]
    stored = spark.createDataFrame(rows, "object_key string, body string")
    assert {row[0] for row in landed.cut_off_objects(stored).collect()} == {"cut", "other"}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_recovered_posts_equal_elements_of_complete_objects(spark, small_dir, odd_dir, which):
    from lakestrata.session import read_table

    tables = small_dir if which == "small" else odd_dir
    bodies = read_table(spark, tables, "feed_objects").select("object_key", "body").collect()
    want = 0
    for row in bodies:
        objects, _ = split_concatenated(row["body"])
        want += sum(len(json.loads(o).get("data") or []) for o in objects)
    got = feed_reports.recover_concatenated_pages(spark, tables)
    assert got.count() == want
    truncated = {r["object_key"] for r in got.where("truncated").select("object_key").distinct().collect()}
    assert truncated <= {r["object_key"] for r in bodies if split_concatenated(r["body"])[1]}
