"""Tables written batch by batch, compacted while the stream goes on."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestrata.streaming import batch_table
from lakestrata.streaming.batch_table import BatchTable


def _batch(spark, number: int):
    """Made-up rows of one arrival: 20 keys on three dates, the first date shared by all arrivals."""
    day = F.when(F.col("id") % 3 == 0, 0).otherwise(number // 5 + F.col("id") % 3)
    return spark.range(20).select((F.col("id") + 7 * number).alias("key"), day.cast("int").alias("day"), F.lit(1).alias("n"))


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select("key", "day", "n").collect()))


def test_files_follow_dates_and_not_arrivals(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "RUNS", 3)
    table = BatchTable(spark, f"{scratch_dir}/table", ("day",))
    sums = lambda rows: rows.groupBy("key", "day").agg(F.sum("n").cast("int").alias("n"))
    expected: dict = {}
    for number in range(40):
        table.write(_batch(spark, number), number)
        for key, day, n in _rows(_batch(spark, number)):
            expected[key, day] = expected.get((key, day), 0) + n
        if number % 4 == 3:
            before, after = table.compact(sums)
            assert after <= before
            assert table.compact(sums) == (after, after)
    total = sums(table.read())
    assert _rows(total) == sorted((*key, n) for key, n in expected.items())
    dates = total.select("day").distinct().count()
    assert table.n_files() <= 2 * dates
    assert len(table.runs()) <= 6


def test_a_batch_that_runs_again_counts_once(spark, scratch_dir):
    table = BatchTable(spark, f"{scratch_dir}/table", ("day",))
    for number in (0, 1, 1):
        table.write(_batch(spark, number), number)
    once = _rows(table.read())
    table.compact()
    table.write(_batch(spark, 1), 1)
    assert _rows(table.read()) == _rows(table.read(until=1)) == once
    assert once == sorted(_rows(_batch(spark, 0)) + _rows(_batch(spark, 1)))


def test_an_unfinished_merge_is_ignored(spark, scratch_dir):
    table = BatchTable(spark, f"{scratch_dir}/table", ("day",))
    for number in range(3):
        table.write(_batch(spark, number), number)
    rows = _rows(table.read())
    # As if the writer had stopped before its last step: no mark of completion.
    unfinished = _batch(spark, 0).write.partitionBy("day").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(table.folder(2, 1))
    assert _rows(table.read()) == rows
    # As if it had stopped before the merged batches were cleared.
    table.write(table.read(), 2, 1)
    assert _rows(table.read()) == rows
    table.write(_batch(spark, 3), 3)
    table.compact()
    assert _rows(table.read()) == sorted(rows + _rows(_batch(spark, 3)))


def test_tables_without_rows(spark, scratch_dir):
    table = BatchTable(spark, f"{scratch_dir}/table", ("day",))
    assert table.read() is None and table.compact() == (0, 0)
    table.write(_batch(spark, 0).limit(0), 0)
    assert table.read() is None and table.compact() == (0, 0)
    plain = BatchTable(spark, f"{scratch_dir}/plain")
    plain.write(_batch(spark, 0).limit(0), 0)
    assert plain.read().count() == 0


def test_whole_files_are_merged_without_a_shuffle(spark, scratch_dir):
    table = BatchTable(spark, f"{scratch_dir}/table")
    for number in range(5):
        table.write(_batch(spark, number).repartition(4), number, gather=False)
    rows, jobs = _rows(table.read()), spark.sparkContext.statusTracker()
    earlier = set(jobs.getJobIdsForGroup(None))
    assert table.compact() == (20, 1)
    merging = [jobs.getJobInfo(job) for job in set(jobs.getJobIdsForGroup(None)) - earlier]
    assert merging and all(len(job.stageIds) == 1 for job in merging)
    assert _rows(table.read()) == rows
