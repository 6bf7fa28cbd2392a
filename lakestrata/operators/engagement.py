"""Engagement aggregates over flat posts.

Aggregations are declared with ``groupBy().agg()`` so Spark plans partial
(map-side) and final hash aggregates.  Exact distinct counts are rewritten
by Spark into a pre-aggregation on (group, author) followed by a count,
which keeps a prolific author from skewing one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import checkpoint

from lakestrata.functions.dates import created_date, created_ts, lit_date, utc_hour_of_day, weekday_label
from lakestrata.schemas import COUNTERS

_TOTAL_NAMES = {
    "like_count": "n_like",
    "quote_count": "n_quote",
    "reply_count": "n_reply",
    "retweet_count": "n_retweet",
}
VERSION_VALUES = ["n_tweets", *_TOTAL_NAMES.values()]


def daily_engagement(posts: DataFrame, process_date) -> DataFrame:
    """Per creation date: distinct authors (``n_tweets``) and four totals.

    ``n_tweets`` counts distinct non-null authors, not posts.  Totals are
    sums of non-null counters and null for a group that has none.  The null
    date (missing or malformed text) is one group.
    """
    return (
        posts.groupBy(created_date("created_at").alias("created_date"))
        .agg(
            F.count_distinct("author_id").alias("n_tweets"),
            *[F.sum(c).alias(n) for c, n in _TOTAL_NAMES.items()],
        )
        .withColumn("weekday", weekday_label("created_date"))
        .withColumn("process_date", lit_date(process_date))
    )


def version_starts(posts: DataFrame) -> DataFrame:
    """The rows of :func:`daily_engagement` that each run changed, with the run's date as ``valid_from``.

    A run is the ``extract_date`` of its pages and builds the table from all
    pages up to it.  Nothing is built twice: an author counts in the first run
    that saw them on a date, and running sums over a date's runs, one row each,
    give its values after every run.
    """
    per_author = posts.groupBy(created_date("created_at").alias("created_date"), "author_id", "extract_date").agg(
        *[F.sum(c).alias(n) for c, n in _TOTAL_NAMES.items()]
    )
    first_run = F.min("extract_date").over(Window.partitionBy("created_date", "author_id"))
    new_author = F.col("author_id").isNotNull() & (F.col("extract_date") == first_run)
    per_run = (
        per_author.withColumn("n_tweets", new_author.cast("long"))
        .groupBy("created_date", F.col("extract_date").alias("valid_from"))
        .agg(*[F.sum(n).alias(n) for n in VERSION_VALUES])
    )
    by_run = Window.partitionBy("created_date").orderBy("valid_from")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, 0)
    tables = per_run.select("created_date", "valid_from", F.struct(*[F.sum(n).over(so_far).alias(n) for n in VERSION_VALUES]).alias("v"))
    changed = tables.withColumn("before", F.lag("v").over(by_run)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changed.select("created_date", "valid_from", "v.*")


def engagement_versions(starts: DataFrame) -> DataFrame:
    """Every version of each date's row; it is valid until the next version of the date begins."""
    by_run = Window.partitionBy("created_date").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(by_run).alias("valid_to")
    return starts.select("created_date", "valid_from", valid_to, *VERSION_VALUES, weekday_label("created_date").alias("weekday"))


def engagement_by_term_day(latest: DataFrame) -> DataFrame:
    """Per search term and creation date, over the latest post versions."""
    return latest.groupBy(
        "search_term", created_date("created_at").alias("created_date")
    ).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("author_id").alias("n_authors"),
        *[F.sum(c).alias(n) for c, n in _TOTAL_NAMES.items()],
    )


def engagement_score(df: DataFrame):
    """Likes + reposts + replies + quotes, a null counter counting 0."""
    total = F.lit(0).cast("long")
    for c in COUNTERS:
        total = total + F.coalesce(F.col(c), F.lit(0).cast("long"))
    return total


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, salt_col: str, buckets: int = 64):
    """The first ``k`` rows of each group under an ordering, as ``rank``.

    Two rounds keep a hot group from sorting in one task: first the top
    ``k`` of each (group, bucket of ``salt_col``), then the top ``k`` of the
    at most ``k * buckets`` survivors per group.  The ordering must be total
    for the ranks to be repeatable.
    """
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    first = Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
    survivors = df.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k).drop("_rn")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_posts_per_day(latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most engaging posts of each creation date, ties by smaller id."""
    scored = latest.select(
        created_date("created_at").alias("created_date"),
        "id",
        "author_id",
        engagement_score(latest).alias("engagement"),
    ).where(F.col("created_date").isNotNull())
    ranked = top_k_per_group(
        scored, ["created_date"], [F.col("engagement").desc(), F.col("id").asc()], k, "id"
    )
    return ranked.select("created_date", "rank", "id", "author_id", "engagement")


def top_authors_per_term(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most prolific authors of each search term."""
    counts = (
        latest.where(F.col("author_id").isNotNull())
        .groupBy("search_term", "author_id")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    ranked = top_k_per_group(
        counts, ["search_term"], [F.col("n_posts").desc(), F.col("author_id").asc()], k, "author_id"
    )
    return ranked.select("search_term", "rank", "author_id", "n_posts")


def conversation_summary(latest: DataFrame) -> DataFrame:
    """Per thread: posts, authors, replies, time span and whether the root is present."""
    ts = created_ts("created_at")
    return (
        latest.where(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.count("in_reply_to_user_id").alias("n_replies"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.max(F.coalesce(F.col("id") == F.col("conversation_id"), F.lit(False))).alias("root_seen"),
        )
    )


def hourly_post_activity(latest: DataFrame) -> DataFrame:
    """Posts and distinct authors by UTC hour of day."""
    return (
        latest.withColumn("_ts", created_ts("created_at"))
        .where(F.col("_ts").isNotNull())
        .groupBy(utc_hour_of_day("_ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("author_id").alias("n_authors"))
    )


def weekday_engagement_profile(latest: DataFrame) -> DataFrame:
    """Average daily posts and likes per post for each weekday."""
    dated = latest.withColumn("_d", created_date("created_at")).where(F.col("_d").isNotNull())
    return (
        dated.groupBy(weekday_label("_d").alias("weekday"))
        .agg(
            F.count_distinct("_d").alias("n_days"),
            F.count(F.lit(1)).alias("n_posts"),
            F.avg("like_count").alias("avg_likes_per_post"),
        )
        .select(
            "weekday",
            "n_days",
            "n_posts",
            (F.col("n_posts") / F.col("n_days")).alias("avg_posts_per_day"),
            "avg_likes_per_post",
        )
    )


def engagement_by_language(latest: DataFrame) -> DataFrame:
    """Posts, authors and likes per language value, null as its own group."""
    return latest.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("author_id").alias("n_authors"),
        F.sum("like_count").alias("total_likes"),
        F.avg("like_count").alias("avg_likes"),
    )


def engagement_rolling_7d(latest: DataFrame) -> DataFrame:
    """Trailing seven-day posts, likes and distinct authors per term and day.

    The posts are first reduced to one row per (term, day, author) with its
    post count and likes; that small table is checkpointed and used twice.
    Each of its rows is spread to the seven days whose window covers it and
    summed or counted per day: an exact distinct count with no per-term sort
    and no all-pairs join.  Days without posts come from a per-term calendar
    between the term's first and last dates.
    """
    dated = latest.select(
        "search_term", "author_id", "like_count", created_date("created_at").alias("d")
    ).where(F.col("d").isNotNull())
    per_author = checkpoint(
        dated.groupBy("search_term", "d", "author_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("like_count").alias("likes")
        )
    )
    spread = F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), 6))).alias("day")
    windows = (
        per_author.select("search_term", "author_id", "n", "likes", spread)
        .groupBy("search_term", "day")
        .agg(
            F.sum("n").alias("posts_7d"),
            F.sum("likes").alias("likes_7d"),
            F.count_distinct("author_id").alias("authors_7d"),
        )
    )
    calendar = (
        per_author.groupBy("search_term")
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        .select("search_term", F.explode(F.sequence("lo", "hi")).alias("day"))
    )
    return calendar.join(windows, ["search_term", "day"], "left").select(
        "search_term",
        "day",
        F.coalesce("posts_7d", F.lit(0).cast("long")).alias("posts_7d"),
        F.coalesce("likes_7d", F.lit(0).cast("long")).alias("likes_7d"),
        F.coalesce("authors_7d", F.lit(0).cast("long")).alias("authors_7d"),
    )


def _dated_authors(latest: DataFrame) -> DataFrame:
    return (
        latest.select("author_id", created_date("created_at").alias("d"))
        .where(F.col("d").isNotNull() & F.col("author_id").isNotNull())
        .distinct()
    )


def new_authors_per_day(latest: DataFrame) -> DataFrame:
    """Per creation date: authors posting and authors posting for the first time.

    One pass: distinct (author, date) pairs, each author's first date by a
    window over that author's dates (at most one row per day), then one
    aggregate per date.
    """
    pairs = _dated_authors(latest)
    first = F.min("d").over(Window.partitionBy("author_id"))
    return (
        pairs.withColumn("first_d", first)
        .groupBy(F.col("d").alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("n_authors"),
            F.count(F.when(F.col("d") == F.col("first_d"), 1)).alias("n_new"),
        )
    )


def author_weekly_retention(latest: DataFrame) -> DataFrame:
    """Weekly cohorts by first post week and their activity in later weeks.

    One pass: distinct (author, week) pairs, the cohort week by a window per
    author (one row per active week), one aggregate per (cohort, offset),
    and the cohort size from the offset-0 row by a window over that small
    result.
    """
    weeks = _dated_authors(latest).select(
        "author_id", F.date_trunc("week", "d").cast("date").alias("week")
    ).distinct()
    cohort = F.min("week").over(Window.partitionBy("author_id"))
    active = (
        weeks.withColumn("cohort_week", cohort)
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "week_offset", "cohort_size", "n_active"
    )
