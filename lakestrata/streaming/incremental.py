"""Incremental jobs on Structured Streaming.

Landed files are read as a file stream with a declared schema and run with
``trigger(availableNow=True)``: each run processes every file that arrived
since the last run, in one or more micro-batches, then stops.  Progress
lives in the checkpoint folder, so a stopped job resumes where it left off
and never processes a file twice.

Every micro-batch writes into folders named after its batch id (see
:mod:`lakestrata.streaming.batch_table`), so a batch re-run after a failure
replaces its own output instead of adding to it.  Reads of earlier state
exclude the current batch's folder for the same reason.  No watermark is
used: late rows always count, as in a full recomputation.
``compact_silver`` and ``compact_gold`` merge the files that many arrivals
leave; the streams then go on from where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata import sinks
from lakestrata.functions.dates import created_date, lit_date, utc_day, weekday_label
from lakestrata.operators import bars, posts
from lakestrata.plans.posts import silver_tables
from lakestrata.schemas import COUNTERS, GOLD_DAILY, LANDED_PAGE, SILVER_POSTS, SILVER_USERS
from lakestrata.streaming.batch_table import BatchTable

def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def page_stream(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Landed pages arriving as files in ``source``, with the declared schema."""
    return spark.readStream.schema(LANDED_PAGE).format(fmt).load(source)


# -- silver -----------------------------------------------------------------------


def incremental_silver(spark: SparkSession, source: str, silver: str, checkpoint: str, process_date, fmt="parquet"):
    """Flatten newly landed pages once each; append silver posts and users.

    Rows are stamped with the date of the run that processed them.
    """
    lit_date(process_date)

    def handle(batch: DataFrame, batch_id: int) -> None:
        post_rows, user_rows = silver_tables(batch, process_date)
        BatchTable(spark, f"{silver}/posts").write(post_rows, batch_id, gather=False)
        BatchTable(spark, f"{silver}/users").write(user_rows, batch_id, gather=False)

    _run(page_stream(spark, source, fmt).select("data", "includes"), handle, checkpoint)


def read_incremental_silver(spark: SparkSession, silver: str, table: str = "posts") -> DataFrame:
    schema = SILVER_POSTS if table == "posts" else SILVER_USERS
    rows = BatchTable(spark, f"{silver}/{table}").read()
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact_silver(spark: SparkSession, silver: str) -> dict[str, tuple[int, int]]:
    """Merge the small files of both tables; returns the number of files of each before and after."""
    return {table: BatchTable(spark, f"{silver}/{table}").compact() for table in ("posts", "users")}


# -- gold ---------------------------------------------------------------------------


ENGAGEMENT = ("like_count", "quote_count", "reply_count", "retweet_count")


def _author_sums(rows: DataFrame) -> DataFrame:
    """Engagement per creation date and author."""
    return rows.groupBy("created_date", "author_id").agg(*[F.sum(c).alias(c) for c in ENGAGEMENT])


def _engagement_state(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root.rstrip('/')}/state", ("created_date",))


def incremental_gold(spark: SparkSession, source: str, root: str, checkpoint: str, process_date, fmt="parquet"):
    """Keep daily engagement current; each arrival rewrites only the dates it touches.

    State is the per-batch (created_date, author) partial sums, partitioned
    by date, so distinct authors stay exact across arrivals and only the
    touched dates are read back.  A batch reads all columns of its stream each
    time it is used, so the stream holds only the fields that are summed.
    """
    table = _engagement_state(spark, root)
    gold_root = f"{root.rstrip('/')}/gold"
    day = lit_date(process_date)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(_author_sums(batch.withColumn("created_date", created_date("created_at"))), batch_id)
        sums, state = table.read_batch(batch_id), table.read(until=batch_id)
        if sums is None:
            return
        touched = [r[0] for r in sums.select("created_date").distinct().collect()]  # at most one per day
        has_null = any(d is None for d in touched)
        dates = [d for d in touched if d is not None]
        cond = F.col("created_date").isin(dates) if dates else F.lit(False)
        if has_null:
            cond = cond | F.col("created_date").isNull()
        gold = (
            state.where(cond)
            .groupBy("created_date")
            .agg(
                F.count_distinct("author_id").alias("n_tweets"),
                F.sum("like_count").alias("n_like"),
                F.sum("quote_count").alias("n_quote"),
                F.sum("reply_count").alias("n_reply"),
                F.sum("retweet_count").alias("n_retweet"),
            )
            .withColumn("weekday", weekday_label("created_date"))
            .withColumn("process_date", day)
        )
        sinks.replace_partitions(gold, gold_root, ["created_date"])

    summed = posts.slim_elements(page_stream(spark, source, fmt), ["author_id", "created_at", *COUNTERS])
    _run(summed, handle, checkpoint)


def compact_gold(spark: SparkSession, root: str) -> dict[str, tuple[int, int]]:
    """Merge the saved sums of all arrivals; returns the number of files before and after.

    The gold table itself always has one file a date.
    """
    gold = spark.read.parquet(f"{root.rstrip('/')}/gold")
    n_gold = len(gold.inputFiles())
    return {"state": _engagement_state(spark, root).compact(_author_sums), "gold": (n_gold, n_gold)}


def read_incremental_gold(spark: SparkSession, root: str) -> DataFrame:
    gold = spark.read.parquet(f"{root.rstrip('/')}/gold")
    return gold.select(*[F.col(f.name).cast(f.dataType) for f in GOLD_DAILY.fields])


# -- first-arrival de-duplication -------------------------------------------------------

DEDUP_COLUMNS = ["id", "author_id", "created_at", "like_count", "fetched_at"]
DEDUP_SCHEMA = "id string, author_id string, created_at string, like_count long, fetched_at timestamp"


def _id_range(col="id"):
    """Post ids grow with time: a range of 2**50 ids covers about three days.

    Ids that are no number share the range -1.
    """
    return F.coalesce(F.shiftright(F.col(col).try_cast("long"), 50), F.lit(-1).cast("long"))


def _emitted_posts(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root.rstrip('/')}/posts", ("id_range",))


def streaming_post_dedup(spark: SparkSession, source: str, root: str, checkpoint: str, fmt="parquet"):
    """Append each post id once, with the first version to arrive.

    Within an arrival the version on the earliest fetched page wins (ties:
    smaller search term, then smaller like count, nulls lowest); ids already
    emitted by earlier batches are skipped with an anti-join.  Posts are
    stored by id range, and only the ranges that an arrival holds are read.
    """
    emitted = _emitted_posts(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        elements = posts.post_elements(batch).where(F.col("id").isNotNull())
        order = F.struct(
            F.unix_micros("fetched_at"), F.col("search_term"), F.col("like_count").isNotNull(), F.col("like_count"),
            F.col("author_id"), F.col("created_at"),
        )
        first = elements.groupBy("id").agg(
            F.min_by(F.struct("author_id", "created_at", "like_count", "fetched_at"), order).alias("v")
        ).select("id", "v.*", _id_range().alias("id_range"))
        before = emitted.read(until=batch_id - 1)
        if before is not None:
            ids = posts.slim_elements(batch, ["id"])
            ranges = [r[0] for r in ids.select(_id_range()).distinct().collect()]  # at most 2**14
            before = before.where(F.col("id_range").isin(ranges))
            first = first.join(before.select("id"), "id", "left_anti")
        emitted.write(first.select(*DEDUP_COLUMNS, "id_range"), batch_id)

    _run(page_stream(spark, source, fmt), handle, checkpoint)


def read_dedup(spark: SparkSession, root: str) -> DataFrame:
    rows = _emitted_posts(spark, root).read()
    return spark.createDataFrame([], DEDUP_SCHEMA) if rows is None else rows.select(*DEDUP_COLUMNS)


# -- hourly bars ---------------------------------------------------------------------------


def tick_stream(spark: SparkSession, source: str, schema, fmt: str = "parquet") -> DataFrame:
    return spark.readStream.schema(schema).format(fmt).load(source)


def streaming_hourly_bars(
    spark: SparkSession, source: str, instruments: DataFrame, root: str, checkpoint: str, tick_schema, fmt="parquet"
):
    """Keep hourly bars current from arriving trades, late trades and re-sent copies included.

    Valid new trades (ids not stored by earlier batches on the same UTC day;
    copies share their time, so they share the day) are stored by day.  The
    bars of each touched day are then recomputed from that day's stored
    trades and that day's bar partition is replaced; other days stay.
    A batch reads all columns of its stream each time it is used, so the
    stream holds only those that bars need.
    """
    trades = BatchTable(spark, f"{root.rstrip('/')}/trades", ("day",))
    bars_root = f"{root.rstrip('/')}/bars"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, touched = batch.withColumn("day", utc_day("ts")), F.col("day").isNotNull()
        before = trades.read(until=batch_id - 1)
        if before is not None:
            days = [r[0] for r in fresh.select("day").distinct().collect()]  # at most one per day
            touched = F.col("day").isin(days)
            fresh = fresh.join(before.where(touched).select("day", "trade_id"), ["day", "trade_id"], "left_anti")
        # Stored ids are left out first: copies within the arrival are then found without another shuffle.
        fresh = bars.valid_trades(fresh, instruments, "day")
        trades.write(fresh.select("day", "trade_id", "symbol", "ts", "price", "size"), batch_id)
        stored = trades.read(until=batch_id)
        if stored is None:
            return
        hourly = bars.hourly_bars(stored.where(touched)).withColumn("day", utc_day("bar_start"))
        sinks.replace_partitions(hourly, bars_root, ["day"])

    ticks = tick_stream(spark, source, tick_schema, fmt).select("trade_id", "symbol", "ts", "price", "size")
    _run(ticks, handle, checkpoint)


def read_streamed_bars(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(f"{root.rstrip('/')}/bars")
    return df.select("symbol", "bar_start", "open", "high", "low", "close", "volume", "n_trades")
