"""Catalog behaviour, landing reruns and catch-up, raw page tokens and zone independence."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from lakestrata.operators.objects import split_concatenated
from lakestrata.plans import catalog, feed_reports, market_reports
from lakestrata.plans import posts as pipeline
from lakestrata.session import read_table


def test_layer_schemas_are_created_once_and_drop_needs_cascade(spark, tiny_dir):
    rows = {r["namespace"]: r["comment"] for r in catalog.layer_schemas(spark, tiny_dir).collect()}
    assert rows == catalog.LAYER_COMMENTS
    created = catalog.create_layer_schemas(spark)
    try:
        assert catalog.create_layer_schemas(spark) == []  # a second run changes nothing
        feed_reports.feed_pages(spark, tiny_dir).write.saveAsTable("bronze.feed_pages")
        with pytest.raises(Exception):
            spark.sql("DROP SCHEMA bronze")
        catalog.drop_schemas(spark, ["bronze"], cascade=True)
        assert "bronze" not in {r[0] for r in spark.sql("SHOW SCHEMAS").collect()}
    finally:
        catalog.drop_schemas(spark, created, cascade=True)


def test_listings(spark, tiny_dir):
    assert "spark_catalog" in {r["catalog"] for r in catalog.show_catalogs(spark, tiny_dir).collect()}
    schemas = {r["namespace"].lower() for r in catalog.show_schemas(spark, tiny_dir).collect()}
    assert {"default", "bronze", "silver", "gold"} <= schemas
    tables = {(r["namespace"], r["tableName"], r["isTemporary"]) for r in catalog.show_tables(spark, tiny_dir).collect()}
    assert tables == {("silver", "posts", False), ("silver", "users", False), ("", "preview", True)}
    # The listings leave the session as they found it.
    assert "silver" not in {r[0] for r in spark.sql("SHOW SCHEMAS").collect()}


def test_external_table_describe_and_drop(spark, tiny_dir):
    rows = catalog.describe_table(spark, tiny_dir).collect()
    first = [(r["col_name"], r["data_type"]) for r in rows[:10]]
    assert first[0] == ("author_id", "string") and first[4] == ("like_count", "bigint")
    details = {r["col_name"]: r["data_type"] for r in rows}
    assert details["Type"] == "EXTERNAL" and details["Provider"] == "parquet"
    dropped = catalog.drop_table(spark, tiny_dir).first()
    silver_rows = feed_reports.bronze_to_silver(spark, tiny_dir).count()
    assert (dropped["still_listed"], dropped["files_rows"], dropped["second_drop_failed"]) == (False, silver_rows, True)


def test_insert_values_by_position(spark, tiny_dir):
    rows = catalog.insert_values(spark, tiny_dir).collect()
    instruments = read_table(spark, tiny_dir, "instruments").select("lot_size", "symbol").collect()
    want = sorted([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")] + [(r[0], r[1]) for r in instruments], key=repr)
    assert sorted([(r["id"], r["desc"]) for r in rows], key=repr) == want


def test_external_formats_round_trip(spark, odd_dir):
    rows = {r["format"]: r for r in catalog.external_table_formats(spark, odd_dir).collect()}
    n = feed_reports.bronze_to_silver(spark, odd_dir).count()
    assert set(rows) == set(catalog.EXTERNAL_FORMATS)
    for fmt, r in rows.items():
        assert r["rows_read"] == n and r["matches"], fmt


def test_copies_are_compared_as_multisets(spark):
    """Made-up rows: nulls equal nulls, and a repeated row counts as often as it occurs."""
    table = lambda rows: spark.createDataFrame(rows, "id string, n int")
    written = [("a", 1), ("a", 1), (None, None), ("", 2)]
    copies = {
        "same": written[::-1],
        "once": [("a", 1), (None, None), ("", 2)],
        "other": [("a", 1), ("a", 1), (None, None), (None, 2)],
        "more": [*written, ("b", 3)],
        "empty": [],
    }
    found = catalog.compare_copies(table(written), {name: table(rows) for name, rows in copies.items()})
    assert found == {"same": (4, True), "once": (3, False), "other": (4, False), "more": (5, False), "empty": (0, False)}
    assert catalog.compare_copies(table([]), {"empty": table([])}) == {"empty": (0, True)}


def test_formats_are_compared_with_posts_in_one_pass(spark, tiny_dir, monkeypatch):
    compared, compare = [], catalog.compare_copies
    monkeypatch.setattr(catalog, "compare_copies", lambda written, copies: compared.append(set(copies)) or compare(written, copies))
    before = spark.catalog.listTables()
    catalog.external_table_formats(spark, tiny_dir)
    assert compared == [{"csv", "json", "parquet", "orc"}, {"text"}]
    assert spark.catalog.listTables() == before


def test_convert_refuses_existing_target(spark, tiny_dir, scratch_dir):
    target = os.path.join(scratch_dir, "posts-orc")
    first = catalog.convert_format(spark, tiny_dir, "orc", target).count()
    with pytest.raises(Exception):
        catalog.convert_format(spark, tiny_dir, "orc", target)
    assert spark.read.orc(target).count() == first


def test_inspect_schema_paths(spark, tiny_dir):
    rows = {r["path"]: r for r in catalog.inspect_schema(spark, tiny_dir).collect()}
    assert len(rows) == 28
    assert rows["data[].public_metrics.like_count"]["data_type"] == "bigint"
    assert rows["data[].public_metrics.like_count"]["depth"] == 2
    assert rows["includes.users[].name"]["depth"] == 2
    assert rows["extract_date"]["data_type"] == "date"


def test_landing_rerun_replaces_only_its_date(spark, tiny_dir, scratch_dir):
    pages = feed_reports.feed_pages(spark, tiny_dir)
    bronze = os.path.join(scratch_dir, "bronze")
    pipeline.land_pages(pages, bronze)
    days = sorted(r[0] for r in pages.select("extract_date").distinct().collect())
    other = os.path.join(bronze, f"extract_date={days[0]}")
    before = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    pipeline.land_run_date(pages, bronze, days[-1])
    assert {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)} == before
    landed = pipeline.read_landed(spark, bronze)
    assert landed.count() == pages.count()
    assert landed.exceptAll(pages.select(*landed.columns)).count() == 0


def test_object_page_tokens_match_decoder(spark, small_dir):
    want = []
    for row in read_table(spark, small_dir, "feed_objects").select("object_key", "body").collect():
        objects, _ = split_concatenated(row["body"])
        for i, text in enumerate(objects, start=1):
            meta = json.loads(text).get("meta")
            want.append((row["object_key"], i, meta is not None, (meta or {}).get("result_count"), (meta or {}).get("next_token")))
    got = [tuple(r) for r in feed_reports.object_page_tokens(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_results_do_not_depend_on_session_zone(spark, odd_dir):
    def run():
        return (
            sorted(map(tuple, market_reports.daily_bars(spark, odd_dir).collect()), key=repr),
            sorted(map(tuple, feed_reports.filter_time_window(spark, odd_dir).collect()), key=repr),
            sorted(map(tuple, feed_reports.hourly_post_activity(spark, odd_dir).collect()), key=repr),
        )

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base


def test_landed_json_schema_agrees_except_times(spark, tiny_dir):
    rows = {r["path"]: r for r in catalog.landed_json_schema(spark, tiny_dir).collect()}
    assert len(rows) == 28
    assert rows["fetched_at"]["inferred_type"] == "string" and not rows["fetched_at"]["matches"]
    assert rows["data[].public_metrics.like_count"]["matches"]
    assert rows["extract_date"]["inferred_type"] == "date"
    # Containers holding a time field differ as a whole; all plain fields but the time agree.
    plain = [r for p, r in rows.items() if "<" not in (r["declared_type"] or "") and p != "fetched_at"]
    assert all(r["matches"] for r in plain)


def test_daily_run_twice_gives_same_landing_and_gold(spark, tiny_dir, scratch_dir):
    from lakestrata.plans import jobs

    root = os.path.join(scratch_dir, "lake")
    pages = feed_reports.feed_pages(spark, tiny_dir)
    days = sorted(r[0] for r in pages.select("extract_date").distinct().collect())
    args = ["daily_run", "--tables", tiny_dir, "--root", root]
    # Earlier days are already landed; the chain then runs for the last day.
    earlier = pages.where(F.col("extract_date") < F.lit(days[-1]))
    pipeline.land_pages(earlier, os.path.join(root, "bronze", "feed"))
    last = ["--run_date", str(days[-1])]
    jobs.run(spark, jobs._parser().parse_args(args + last))
    landed_once = pipeline.read_landed(spark, os.path.join(root, "bronze", "feed")).collect()
    gold_once = spark.read.parquet(os.path.join(root, "gold", "tweets")).collect()
    jobs.run(spark, jobs._parser().parse_args(args + last))
    landed_twice = pipeline.read_landed(spark, os.path.join(root, "bronze", "feed")).collect()
    gold_twice = spark.read.parquet(os.path.join(root, "gold", "tweets")).collect()
    assert sorted(map(repr, landed_once)) == sorted(map(repr, landed_twice))
    assert sorted(map(repr, gold_once)) == sorted(map(repr, gold_twice))
    assert len(landed_once) == pages.count()
    expected = feed_reports.daily_engagement(spark, tiny_dir, str(days[-1])).collect()
    assert sorted(map(repr, gold_once)) == sorted(map(repr, expected))
