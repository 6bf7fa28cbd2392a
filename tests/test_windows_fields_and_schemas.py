"""Overlapping windows, fields of landed bodies and schemas that exist already.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from lakestrata.operators.intervals import assign_windows
from lakestrata.operators.objects import field_types, provider_fields
from lakestrata.plans import catalog, feed_reports


def test_windows_of_any_length_equal_a_nested_loop(spark):
    rng = random.Random(1)
    start = dt.datetime(1969, 12, 1)
    moment = lambda: start + dt.timedelta(seconds=rng.randrange(0, 90 * 86400), microseconds=rng.choice([0, 1, 999999]))
    rows = [(i, moment()) for i in range(300)] + [(7, start), (7, start), (8, None)]
    windows = [(i, a, a + dt.timedelta(seconds=int(10 ** rng.uniform(0, 7)))) for i, a in enumerate(moment() for _ in range(80))]
    windows += [(99, start, start), (99, start, start), (100, rows[3][1], rows[3][1]), (101, start, None), (102, rows[0][1], start)]
    df = spark.createDataFrame(rows, "id int, at timestamp")
    spans = spark.createDataFrame(windows, "name int, first timestamp, last timestamp")
    found = assign_windows(df, spans, "at", "first", "last")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    expected = Counter((i, name) for i, at in rows for name, a, b in windows if at and b and a <= at <= b)
    assert Counter((row.id, row["name"]) for row in found.collect()) == expected
    assert assign_windows(df, spans.limit(0), "at", "first", "last").collect() == []


def test_dates_and_numbers_as_windows(spark):
    days = spark.range(40).selectExpr("date_add(DATE '2024-01-01', int(id)) AS day")
    spans = spark.sql("SELECT DATE '2024-01-03' AS a, DATE '2024-01-20' AS b")
    assert assign_windows(days, spans, "day", "a", "b").count() == 18
    assert assign_windows(spark.range(-50, 50), spark.sql("SELECT -9 AS a, 9 AS b"), "id", "a", "b").count() == 19


def test_every_sent_field_is_listed(spark):
    page = {"data": [{"id": "1", "n": 1, "geo": {"at": [[1.5], None]}}, {"id": None, "Id": True}], "meta": {}, "odd}{": "}{"}
    assert Counter(field_types(page)) == Counter(
        [("data", "array"), ("data[].id", "string"), ("data[].n", "number"), ("data[].geo", "object"), ("data[].geo.at", "array")]
        + [("data[].id", "null"), ("data[].Id", "boolean"), ("meta", "object"), ("odd}{", "string")]
    )
    day = dt.date(2024, 1, 1)
    bodies = [json.dumps(page) * 2 + '{"cut', "", None, json.dumps(page)]
    objects = spark.createDataFrame([(day, body) for body in bodies], "extract_date date, body string").repartition(2)
    found = {(row.path, row.json_type): (row.n_values, row.n_pages) for row in provider_fields(objects).collect()}
    assert found["data", "array"] == (3, 3) and found["data[].id", "null"] == (3, 3) and len(found) == 9


def test_listed_fields_match_the_parsed_pages(spark, odd_dir):
    found = feed_reports.provider_fields(spark, odd_dir).where("path = 'data[].id'").agg({"n_values": "sum"}).first()[0]
    assert found == feed_reports.recover_concatenated_pages(spark, odd_dir).count()


@pytest.fixture()
def own_bronze(spark, scratch_dir):
    spark.sql(f"CREATE SCHEMA bronze COMMENT 'mine' LOCATION '{scratch_dir}/bronze.db'")
    yield
    spark.sql("DROP SCHEMA bronze CASCADE")


def test_an_existing_schema_keeps_its_comment_and_tables(spark, tiny_dir, own_bronze):
    row = catalog.change_schema_comment(spark, tiny_dir).first()
    assert row.old_comment == "mine" and row.n_rows == feed_reports.feed_pages(spark, tiny_dir).count()
    assert catalog.schema_comment(spark, "bronze") == "mine"
    assert not spark.catalog.tableExists("bronze.feed_pages")
    with pytest.raises(ValueError):
        catalog.schema_properties(spark, tiny_dir)


def test_properties_change_one_by_one(spark, own_bronze):
    catalog.set_schema_properties(spark, "bronze", {"a": "1", "b": "x, (y)\n'\"\\"})
    catalog.set_schema_properties(spark, "bronze", {"a": "2"})
    found = catalog.schema_properties_of(spark, "bronze")
    assert (found["a"], found["b"]) == ("2", "x, (y)\n'\"\\")
    assert catalog.schema_comment(spark, "bronze") == "mine"
