"""How tables are laid out and read: pruned partitions, buckets, merged files, landed views, profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestrata.plans import catalog, feed_reports, weather_reports
from lakestrata.plans import posts as pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_partition_is_read_alone(spark, tiny_dir):
    found = catalog.scan_one_partition(spark, tiny_dir)
    assert "PartitionFilters: [isnotnull(process_date" in _plan(found)
    files = {row[0] for row in found.select(F.input_file_name()).distinct().collect()}
    assert files and all("process_date=2024-04-02" in name for name in files)


def test_bucketed_tables_join_without_a_shuffle(spark, scratch_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = spark.range(500).selectExpr("string(id) AS id", "string(id % 7) AS conversation_id", "'a' AS author_id", "id AS like_count")
    try:
        catalog.save_bucketed(rows, "made_up_starts", "id", 8)
        catalog.save_bucketed(rows.drop("like_count"), "made_up_members", "conversation_id", 8)
        joined = catalog.join_thread_starts(spark.table("made_up_members"), spark.table("made_up_starts"))
        assert "SortMergeJoin" in _plan(joined) and "Exchange" not in _plan(joined)
        assert joined.count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for name in ("made_up_starts", "made_up_members"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_described_table_names_its_files(spark, tiny_dir):
    rows = {row.col_name: row.data_type for row in catalog.describe_table(spark, tiny_dir).collect()}
    assert "silver-posts" in rows["Location"] and rows["Type"] == "EXTERNAL"


def test_requested_fields_keep_order_and_records(spark, odd_dir):
    pages = feed_reports.feed_pages(spark, odd_dir)
    found = feed_reports.project_requested_fields(spark, odd_dir, ("text", "id"), ("username",))
    assert found.schema["posts"].dataType.elementType.names == ["text", "id"]
    assert found.schema["users"].dataType.elementType.names == ["username"]
    count = lambda df, posts, users: df.agg(F.count("*"), F.sum(F.size(posts)), F.sum(F.size(users))).first()
    assert count(found, "posts", "users") == count(pages, "data", "includes.users")
    ids = lambda df, column: sorted(str(row[0]) for row in df.select(F.explode(column)).collect())
    assert ids(found, "posts.id") == ids(pages, "data.id")


def test_landed_weather_views_hold_their_columns(spark, tiny_dir, scratch_dir):
    snapshots = weather_reports.snapshots(spark, tiny_dir)
    weather_reports.land_snapshot_views(snapshots, scratch_dir)
    first = ["location_id", "row_index", "datetime"]
    for view, columns in {"raw": ["icon", "stations"], "conditions": ["description", "icon"], "temperatures": ["tempmin", "temp", "tempmax"]}.items():
        landed = spark.read.csv(f"{scratch_dir}/{view}", header=True, quote='"', escape='"', multiLine=True)
        assert set(first[:2] + columns) <= set(landed.columns)
        assert landed.count() == snapshots.count()
        if view == "conditions":
            assert landed.columns == [*first, *columns, "snapshot_date"]
            texts = lambda df: sorted(str(row[0]) for row in df.select("description").collect())
            assert texts(landed) == texts(snapshots)


def test_empty_texts_count_as_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "value string")
    assert pipeline.profile_columns(rows, "made up").first().n_distinct == 3
    assert pipeline.profile_columns(rows.where("value IS NULL"), "made up").first().n_distinct == 0


def test_small_files_are_merged_without_a_shuffle(spark, tiny_dir, scratch_dir):
    rows = feed_reports.bronze_to_silver(spark, tiny_dir).repartition(20)
    rows.write.parquet(f"{scratch_dir}/many")
    assert pipeline.compact(spark, f"{scratch_dir}/many", f"{scratch_dir}/few") == (20, 1)
    again = spark.read.parquet(f"{scratch_dir}/few")
    assert again.exceptAll(rows).isEmpty() and rows.exceptAll(again).isEmpty()
    merged = feed_reports.compact_silver_posts(spark, tiny_dir)
    assert len(merged.inputFiles()) == 1 and merged.count() == rows.count()
    assert merged.where("process_date IS NULL").isEmpty()
