"""Flattening, filtering and version selection of posts on landed pages.

Flattening is a generator plus a projection: no shuffle, one whole-stage
code-generated unit.  Picking the latest version of each post is combined
map-side before the shuffle, so a post id seen on many pages never lands
whole in one task.  Reports that need a few fields use ``latest_fields``,
which leaves the long texts unread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import created_date, created_ts, lit_date, lit_instant, utc_day
from lakestrata.schemas import COUNTERS
from lakestrata.session import checkpoint

PAGE_KEYS = ["search_term", "extract_date", "page_token", "fetched_at"]


def flatten_posts(pages: DataFrame) -> DataFrame:
    """One row per element of ``data``: five post fields plus every metric.

    Null or empty ``data`` gives no row (``explode``, not ``explode_outer``).
    ``lang`` and ``in_reply_to_user_id`` are dropped.  Metrics are expanded
    with a star, so extra provider counters become extra columns.
    """
    return pages.select(F.explode("data").alias("p")).select(
        "p.author_id",
        "p.conversation_id",
        "p.created_at",
        "p.id",
        "p.public_metrics.*",
        "p.text",
    )


def flatten_users(pages: DataFrame) -> DataFrame:
    """One row per element of ``includes.users``; repeated ids are kept."""
    return pages.select(F.inline("includes.users"))


def stamp_process_date(df: DataFrame, process_date) -> DataFrame:
    """Add the run date as a constant ``process_date`` column."""
    return df.withColumn("process_date", lit_date(process_date))


def post_elements(pages: DataFrame, page_cols: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Every post element with its page's run columns, metrics lifted out."""
    p = F.col("p")
    return pages.select(*page_cols, F.explode("data").alias("p")).select(
        *page_cols,
        p["id"].alias("id"),
        p["author_id"].alias("author_id"),
        p["conversation_id"].alias("conversation_id"),
        p["created_at"].alias("created_at"),
        p["in_reply_to_user_id"].alias("in_reply_to_user_id"),
        p["lang"].alias("lang"),
        p["text"].alias("text"),
        p["public_metrics"].isNull().alias("metrics_missing"),
        *[p["public_metrics"][c].alias(c) for c in COUNTERS],
    )


# Where each post column lives inside a ``data`` element.
ELEMENT_PATHS = {
    "id": "id",
    "author_id": "author_id",
    "conversation_id": "conversation_id",
    "created_at": "created_at",
    "in_reply_to_user_id": "in_reply_to_user_id",
    "lang": "lang",
    "text": "text",
    **{c: f"public_metrics.{c}" for c in COUNTERS},
}


def slim_elements(pages: DataFrame, fields: Sequence[str], page_cols: Sequence[str] = ()) -> DataFrame:
    """Post elements reduced to ``fields``, reading only those fields from storage.

    Each field is taken from the whole ``data`` array first (``data.author_id``
    is an array of author ids), which Spark prunes down to the scan, and the
    arrays are zipped back into rows.  Exploding ``data`` itself would make the
    scan read every post field, long texts included.  One row per element,
    as with ``explode``; null or empty ``data`` gives none.
    """
    zipped = F.arrays_zip(*[F.col(f"data.{ELEMENT_PATHS[f]}").alias(f) for f in fields])
    return pages.select(*page_cols, F.inline(zipped))


def user_elements(pages: DataFrame) -> DataFrame:
    """Every ``includes.users`` element with its page's fetch time."""
    return pages.select("fetched_at", F.inline("includes.users"))


LATEST_COLUMNS = [
    "id",
    "author_id",
    "conversation_id",
    "created_at",
    "in_reply_to_user_id",
    "lang",
    "text",
    *COUNTERS,
    "search_term",
    "extract_date",
    "fetched_at",
]


def _desc_nulls_low(c: str) -> list[Column]:
    # For a "smallest wins" ordering: non-null first, then greater value first.
    return [F.col(c).isNull(), F.negative(F.col(c))]


def version_rank(df: DataFrame) -> Column:
    """Ordering of post versions, smallest first = the version to keep.

    Greatest fetch time wins; ties go to the greatest like, retweet, reply
    and quote counts (nulls lowest), then the smallest search term, then
    the smallest text; the remaining fields only make the pick total.
    """
    return F.struct(
        F.negative(F.unix_micros("fetched_at")),
        *_desc_nulls_low("like_count"),
        *_desc_nulls_low("retweet_count"),
        *_desc_nulls_low("reply_count"),
        *_desc_nulls_low("quote_count"),
        F.col("search_term"),
        F.col("text"),
        F.col("author_id"),
        F.col("conversation_id"),
        F.col("created_at"),
        F.col("in_reply_to_user_id"),
        F.col("lang"),
        F.col("extract_date"),
    )


def latest_posts(elements: DataFrame) -> DataFrame:
    """One row per non-null post id: its most recently fetched version."""
    rest = [c for c in LATEST_COLUMNS if c != "id"]
    picked = (
        elements.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct(*rest), version_rank(elements)).alias("v"))
    )
    return picked.select("id", *[F.col("v")[c].alias(c) for c in rest])


def latest_fields(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The latest version of each post reduced to ``id``, counters, search term, fetch time and ``fields``.

    Equal to those columns of :func:`latest_posts`.  Versions are ranked
    without texts, and equal rows are dropped among the best.  Only where the best
    versions of an id still differ in these columns are the whole elements
    of those ids read, for the text to settle the tie.
    """
    wanted = ["id", *COUNTERS, *[c for c in fields if c not in COUNTERS]]
    seen = slim_elements(pages, wanted, ["search_term", "fetched_at"]).where(F.col("id").isNotNull())
    counters = [F.col(c).desc_nulls_last() for c in ("like_count", "retweet_count", "reply_count", "quote_count")]
    best = Window.partitionBy("id").orderBy(F.col("fetched_at").desc_nulls_first(), *counters, "search_term")
    top = checkpoint(seen.withColumn("_rank", F.rank().over(best)).where("_rank = 1").drop("_rank").distinct())
    tied = top.groupBy("id").count().where("count > 1").select("id")
    if tied.isEmpty():
        return top
    settled = latest_posts(post_elements(pages).join(tied, "id", "left_semi"))
    return top.join(tied, "id", "left_anti").unionByName(settled.select(*top.columns))


def post_changes(elements: DataFrame) -> DataFrame:
    """Per UTC day of fetching, the posts that are new or have other values than the day before.

    The latest version within a day is also the latest of all at its end, so
    each day keeps one version of a post, and only these are compared in
    order.  A change of nothing but the page that held the post is none.
    """
    values = [c for c in LATEST_COLUMNS if c not in ("id", "search_term", "extract_date", "fetched_at")]
    dated = elements.where(F.col("id").isNotNull()).withColumn("change_date", utc_day("fetched_at"))
    daily = dated.groupBy("id", "change_date").agg(F.min_by(F.struct(*values), version_rank(dated)).alias("v"))
    before = F.lag("v").over(Window.partitionBy("id").orderBy("change_date"))
    return (
        daily.withColumn("before", before)
        .where(~F.col("v").eqNullSafe(F.col("before")))
        .select("change_date", "id", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"), "v.*")
    )


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of latest versions into a table keyed by post id.

    A batch version replaces the stored row when it is later, or equally
    late and preferred by the version ordering; unmatched batch ids are
    inserted and stored ids absent from the batch stay.  Both inputs hold
    one row per id, so this is one union and one aggregate, and applying
    the same batch again changes nothing.
    """
    return latest_posts(stored.select(*LATEST_COLUMNS).unionByName(batch.select(*LATEST_COLUMNS)))


def filter_keyword(posts: DataFrame, term: str) -> DataFrame:
    """Posts whose text contains ``term``, both lower-cased; null never matches."""
    return posts.where(F.lower(F.col("text")).contains(term.lower()))


def filter_time_window(posts: DataFrame, start, end) -> DataFrame:
    """Posts created in ``[start, end)``, honouring each text's offset."""
    ts = created_ts("created_at")
    return posts.withColumn("created_ts", ts).where(
        (F.col("created_ts") >= lit_instant(start)) & (F.col("created_ts") < lit_instant(end))
    )


def project_requested_fields(
    pages: DataFrame, post_fields: Sequence[str], user_fields: Sequence[str]
) -> DataFrame:
    """Narrow the records inside each page to the requested fields, in order."""

    def narrow(array_col: Column, fields: Sequence[str]) -> Column:
        return F.transform(array_col, lambda x: F.struct(*[x[f].alias(f) for f in fields]))

    return pages.select(
        "search_term",
        "extract_date",
        "fetched_at",
        narrow(F.col("data"), post_fields).alias("posts"),
        narrow(F.col("includes.users"), user_fields).alias("users"),
    )


VALIDATION_RULES = [
    "missing_id",
    "missing_author",
    "bad_created_at",
    "missing_metrics",
    "negative_metric",
    "missing_text",
]


def post_failure_reason(elements: DataFrame) -> Column:
    """The first validation rule a post element fails, null when it passes."""
    counters = [F.col(c) for c in COUNTERS]
    any_null = F.col("metrics_missing")
    for c in counters:
        any_null = any_null | c.isNull()
    any_negative = F.lit(False)
    for c in counters:
        any_negative = any_negative | F.coalesce(c < 0, F.lit(False))
    return (
        F.when(F.col("id").isNull() | (F.col("id") == ""), "missing_id")
        .when(F.col("author_id").isNull(), "missing_author")
        .when(created_ts("created_at").isNull(), "bad_created_at")
        .when(any_null, "missing_metrics")
        .when(any_negative, "negative_metric")
        .when(F.col("text").isNull(), "missing_text")
    )


def late_posts_by_run(elements: DataFrame) -> DataFrame:
    """Per run day: posts, posts created before that day, and the largest lag in days.

    ``elements`` holds post elements with their page's ``extract_date``.
    A post is late when its written creation date is before the run day;
    posts without a valid date are counted apart.
    """
    d = created_date("created_at")
    lag = F.datediff(F.col("extract_date"), d)
    return elements.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(lag > 0, 1)).alias("n_late"),
        F.count(F.when(d.isNull(), 1)).alias("n_undated"),
        F.max(F.when(lag > 0, lag)).alias("max_lag_days"),
    )


def page_count_mismatches(pages: DataFrame) -> DataFrame:
    """Pages whose ``meta.result_count`` differs from the number of posts they carry.

    Pages without meta are left out; a null or missing ``data`` counts as
    zero posts.
    """
    n = F.coalesce(F.size("data"), F.lit(0)).cast("long")
    size = F.when(F.col("data").isNull(), F.lit(0).cast("long")).otherwise(n)
    return pages.where(F.col("meta").isNotNull()).select(
        "search_term",
        "extract_date",
        "page_token",
        "fetched_at",
        F.col("meta.result_count").alias("result_count"),
        size.alias("n_posts"),
    ).where(~F.col("result_count").eqNullSafe(F.col("n_posts")))
