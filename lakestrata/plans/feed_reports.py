"""Reports over the landed search feed, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding the raw tables as Parquet
(``feed_pages.parquet``, ``feed_accounts.parquet`` ...).  Parameters have
defaults that make each report runnable as is; callers pass their own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata import sinks
from lakestrata.functions.dates import created_date, created_ts, iso_bounds_text, utc_day
from lakestrata.operators import accounts, chains, engagement, forecast, graph, intervals, langid, objects, posts, sketches, text_search, trends
from lakestrata.operators.author_days import AuthorDays
from lakestrata.plans import posts as pipeline
from lakestrata.schemas import COUNTERS, LANDED_PAGE, SILVER_POSTS
from lakestrata.session import checkpoint, read_table, scratch_path, table_path

logger = logging.getLogger(__name__)

RUN_DATE = "2024-04-01"


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed pages table, read with the declared nested schema."""
    return spark.read.schema(LANDED_PAGE).parquet(table_path(tables_dir, "feed_pages"))


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each post id over all landed pages."""
    return posts.latest_posts(posts.post_elements(feed_pages(spark, tables_dir)))


def latest_fields(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Latest version of each post id with its counters, search term and ``fields``; no texts are read."""
    return posts.latest_fields(feed_pages(spark, tables_dir), fields)


def active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of different authors per calendar week, month and year and over all dates.

    The posts are read once, into a small set of authors per date; all ranges
    are answered from these sets.
    """
    dated = posts.slim_elements(feed_pages(spark, tables_dir), ["author_id", "created_at"])
    summaries = AuthorDays(spark, scratch_path(spark, "author-days"))
    summaries.add(dated.select(created_date("created_at").alias("created_date"), "author_id"), 0)
    stored = summaries.days.read()
    if stored is None:
        return spark.createDataFrame([], "period string, first_day date, last_day date, n_authors long")
    day, lengths = F.col("created_date"), {"week": "7 days", "month": "1 month", "year": "1 year"}
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            F.date_trunc(name, day).cast("date").alias("first_day"),
            (F.date_trunc(name, day) + F.expr(f"INTERVAL {length}") - F.expr("INTERVAL 1 day")).cast("date").alias("last_day"),
        )
        for name, length in lengths.items()
    ]
    ranges = stored.select("created_date").distinct().select(F.inline(F.array(*periods))).distinct()
    whole = stored.select(F.lit("all").alias("period"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    return summaries.count(checkpoint(ranges.unionByName(whole)))


def engagement_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and likes of each reporting window: weeks, months and each day's last 30 days.

    The windows overlap and differ in length; a post counts in each that holds its date.
    """
    dated = latest_fields(spark, tables_dir, "created_at").select(created_date("created_at").alias("day"), "like_count")
    daily = checkpoint(dated.dropna(subset=["day"]).groupBy("day").agg(F.count("*").alias("posts"), F.sum("like_count").alias("likes")))
    spans = {"week": "7 days", "month": "1 month"}
    kinds = [
        F.struct(
            F.lit(name).alias("kind"),
            F.date_trunc(name, "day").cast("date").alias("first_day"),
            (F.date_trunc(name, "day") + F.expr(f"INTERVAL {length}") - F.expr("INTERVAL 1 day")).cast("date").alias("last_day"),
        )
        for name, length in spans.items()
    ]
    trailing = F.struct(F.lit("last_30_days").alias("kind"), F.date_sub("day", 29).alias("first_day"), F.col("day").alias("last_day"))
    windows = daily.select(F.inline(F.array(*kinds, trailing))).distinct()
    tagged = intervals.assign_windows(daily, windows, "day", "first_day", "last_day")
    return tagged.groupBy(*windows.columns).agg(F.sum("posts").alias("n_posts"), F.sum("likes").alias("n_likes"))


def search_posts(spark: SparkSession, tables_dir: str, queries: list[str] | None = None) -> DataFrame:
    """The ten most relevant posts for each query, from a stored word index of all posts.

    By default each search term is a query, alone and with common words of two languages.
    """
    index = scratch_path(spark, "word-index")
    text_search.write_index(latest_versions(spark, tables_dir).select("id", "text"), index)
    if queries is None:
        term = F.col("search_term")
        asked = F.array(term, F.concat(term, F.lit(" the new")), F.concat(term, F.lit(" de la")))
        wanted = feed_pages(spark, tables_dir).select("search_term").distinct().select(F.explode(asked).alias("query"))
    else:
        wanted = spark.createDataFrame([(query,) for query in queries], "query string")
    return text_search.search(spark, index, wanted)


# -- the layered pipeline ----------------------------------------------------


def daily_engagement(spark: SparkSession, tables_dir: str, process_date: str = RUN_DATE) -> DataFrame:
    """Gold: per creation date, distinct authors and engagement totals.

    Reads only the author, creation time and counters of each post.
    """
    slim = posts.slim_elements(feed_pages(spark, tables_dir), ["author_id", "created_at", *COUNTERS])
    return engagement.daily_engagement(slim, process_date)


def bronze_to_silver(spark: SparkSession, tables_dir: str, process_date: str = RUN_DATE) -> DataFrame:
    """Rebuild silver posts and users from the landed pages; return the stored posts."""
    out = pipeline.bronze_to_silver(
        spark, table_path(tables_dir, "feed_pages"), scratch_path(spark, "silver"), process_date, "parquet"
    )
    return pipeline.read_silver_posts(spark, out["posts"])


def flatten_users(spark: SparkSession, tables_dir: str, process_date: str = RUN_DATE) -> DataFrame:
    """Silver users: one row per user record on each landed page."""
    _, users = pipeline.silver_tables(feed_pages(spark, tables_dir), process_date)
    return users


def silver_to_gold(spark: SparkSession, tables_dir: str, process_date: str = RUN_DATE) -> DataFrame:
    """Rebuild silver, then gold from stored silver as one file; return the stored gold."""
    root = scratch_path(spark, "layers")
    out = pipeline.bronze_to_silver(
        spark, table_path(tables_dir, "feed_pages"), f"{root}/silver", process_date, "parquet"
    )
    gold = pipeline.silver_to_gold(spark, out["posts"], f"{root}/gold", process_date)
    return spark.read.parquet(gold)


def posts_daily_run(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-31") -> DataFrame:
    """The daily chain for one run date over a bronze folder where all days are landed."""
    root = scratch_path(spark, "daily-run")
    pages = feed_pages(spark, tables_dir)
    pipeline.land_pages(pages.where(F.col("extract_date") != F.lit(run_date).cast("date")), f"{root}/bronze/feed")
    return pipeline.posts_daily_run(spark, pages, root, run_date)


def land_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every page as JSON lines under ``extract_date=`` and return the landed rows.

    One page per line (never back to back); fetch times keep their
    microseconds; the rows read back equal the pages, nested fields included.
    """
    bronze = scratch_path(spark, "bronze-feed")
    pipeline.land_pages(feed_pages(spark, tables_dir), bronze)
    landed = pipeline.read_landed(spark, bronze)
    return landed.select(*[f.name for f in LANDED_PAGE.fields])


def read_landed_pages(spark: SparkSession, tables_dir: str, process_date: str = RUN_DATE) -> DataFrame:
    """Land every page as JSON lines under ``extract_date=``, read them back, flatten.

    The bronze round trip of the daily pipeline: one page per line (never
    back to back), dates recovered by partition discovery, the declared
    schema on read.  The posts equal those of the silver job.
    """
    bronze = scratch_path(spark, "bronze-feed")
    pipeline.land_pages(feed_pages(spark, tables_dir), bronze)
    landed = pipeline.read_landed(spark, bronze)
    posts_df, _ = pipeline.silver_tables(landed, process_date)
    return posts_df


def run_request_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request bounds and landing object name of every (term, day) run."""
    runs = feed_pages(spark, tables_dir).select("search_term", "extract_date").distinct()
    ds = F.date_format("extract_date", "yyyy-MM-dd")
    ds_nodash = F.date_format("extract_date", "yyyyMMdd")
    return runs.select(
        "search_term",
        "extract_date",
        ds.alias("ds"),
        ds_nodash.alias("ds_nodash"),
        iso_bounds_text(F.col("extract_date")).alias("start_time"),
        iso_bounds_text(F.date_add("extract_date", 1)).alias("end_time"),
        F.concat(
            F.lit("bronze/feed/"), F.col("search_term"), F.lit("/extract_date="), ds,
            F.lit("/"), F.col("search_term"), F.lit("_"), ds_nodash, F.lit(".json"),
        ).alias("object_key"),
    )


def project_requested_fields(
    spark: SparkSession,
    tables_dir: str,
    post_fields=("id", "author_id", "created_at", "text"),
    user_fields=("id", "username"),
) -> DataFrame:
    """Pages with their records narrowed to the requested fields."""
    return posts.project_requested_fields(feed_pages(spark, tables_dir), post_fields, user_fields)


# -- filters ------------------------------------------------------------------


def busiest_term(spark: SparkSession, tables_dir: str) -> str:
    """The search term with the most landed pages (smallest term on ties)."""
    row = (
        feed_pages(spark, tables_dir)
        .groupBy("search_term")
        .count()
        .orderBy(F.col("count").desc(), F.col("search_term"))
        .first()
    )
    return row["search_term"] if row else ""


def filter_keyword(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """Posts whose text mentions a term, case-insensitively (default: busiest term)."""
    term = term if term is not None else busiest_term(spark, tables_dir)
    elements = posts.slim_elements(feed_pages(spark, tables_dir), ["id", "author_id", "created_at", "text"])
    return posts.filter_keyword(elements, term)


def filter_time_window(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-02-01T00:00:00Z",
    end: str = "2024-02-08T00:00:00Z",
) -> DataFrame:
    """Posts created in a half-open window of instants."""
    elements = posts.slim_elements(feed_pages(spark, tables_dir), ["id", "author_id", "created_at"])
    return posts.filter_time_window(elements, start, end)


def validate_posts(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Check every post once; write valid ones to silver and failures to quarantine.

    Both are partitions of one table, ``layer=silver`` and ``layer=quarantine``,
    so a single pass writes them.  Returns the quarantined posts with the
    first rule each one fails.
    """
    dest = dest or scratch_path(spark, "validated")
    checked = posts.post_elements(feed_pages(spark, tables_dir))
    checked = checked.withColumn("reason", posts.post_failure_reason(checked)).drop("metrics_missing")
    failed = sinks.split_by_reason(checked, dest)
    return failed.select("search_term", "extract_date", "fetched_at", "id", "reason")


def late_posts_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late posts arrive: per run day, late posts and the largest lag in days."""
    elements = posts.slim_elements(feed_pages(spark, tables_dir), ["created_at"], ["extract_date"])
    return posts.late_posts_by_run(elements)


def page_count_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages whose declared result count differs from their posts."""
    return posts.page_count_mismatches(feed_pages(spark, tables_dir))


# -- care of the layer tables --------------------------------------------------


def _rebuild(spark: SparkSession, root: str, process_date: str) -> DataFrame:
    """Rebuild silver and gold from the pages landed below ``root``; return the stored gold."""
    silver = pipeline.bronze_to_silver(spark, f"{root}/bronze/feed", f"{root}/silver", process_date)
    return spark.read.parquet(pipeline.silver_to_gold(spark, silver["posts"], f"{root}/gold", process_date))


def posts_backfill(spark: SparkSession, tables_dir: str, landed_before: str = "2024-02-15", **options) -> DataFrame:
    """Catch up on missed days where only pages before ``landed_before`` are landed; one row per term and date."""
    root = scratch_path(spark, "posts-backfill")
    pages = feed_pages(spark, tables_dir)
    pipeline.land_pages(pages.where(F.col("extract_date") < F.lit(landed_before).cast("date")), f"{root}/bronze/feed")
    return pipeline.catch_up(spark, pages, root, **options)


def migrate_old_objects(spark: SparkSession, tables_dir: str, process_date: str = RUN_DATE) -> DataFrame:
    """Land the pages of old-layout objects beside today's pages and rebuild; return gold over both.

    Objects that end in a cut-off page are listed in the table ``cut_off_objects``.
    """
    root = scratch_path(spark, "migration")
    old = read_table(spark, tables_dir, "feed_objects")
    recovered = objects.landed_rows(old)
    columns = [f.name for f in LANDED_PAGE.fields]
    pages = feed_pages(spark, tables_dir).select(*columns).unionByName(recovered.select(*columns))
    pipeline.land_pages(pages, f"{root}/bronze/feed")
    sinks.overwrite(objects.cut_off_objects(old), f"{root}/cut_off_objects")
    return _rebuild(spark, root, process_date)


def purge_deleted_accounts(spark: SparkSession, tables_dir: str, process_date: str = RUN_DATE) -> DataFrame:
    """Remove all that accounts missing from the directory wrote from every layer; return the new gold."""
    root = scratch_path(spark, "purge")
    pipeline.land_pages(feed_pages(spark, tables_dir), f"{root}/bronze/feed")
    pipeline.purge_accounts(spark, f"{root}/bronze/feed", read_table(spark, tables_dir, "feed_accounts"), f"{root}/purge")
    return _rebuild(spark, root, process_date)


def compact_silver_posts(spark: SparkSession, tables_dir: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of a silver post table that holds one file per run date; return its rows."""
    root = scratch_path(spark, "compaction")
    columns = [f.name for f in SILVER_POSTS.fields if f.name != "process_date"]
    daily = posts.post_elements(feed_pages(spark, tables_dir), ["extract_date"])
    by_date = daily.select(*columns, F.col("extract_date").alias("process_date"))
    sinks.replace_partitions(by_date, f"{root}/posts", ["process_date"])
    before, after = pipeline.compact(spark, f"{root}/posts", f"{root}/posts-compacted", target_bytes)
    logger.info("silver posts: %d files before, %d after", before, after)
    return pipeline.read_silver_posts(spark, f"{root}/posts-compacted")


def profile_layers(spark: SparkSession, tables_dir: str, process_date: str = RUN_DATE) -> DataFrame:
    """Type, nulls, distinct values and range of every column of the stored silver and gold tables."""
    root = scratch_path(spark, "profile")
    silver = pipeline.bronze_to_silver(spark, table_path(tables_dir, "feed_pages"), f"{root}/silver", process_date, "parquet")
    gold = pipeline.silver_to_gold(spark, silver["posts"], f"{root}/gold", process_date)
    profiles = [
        pipeline.profile_columns(spark.read.parquet(path), name)
        for name, path in (("silver.posts", silver["posts"]), ("silver.users", silver["users"]), ("gold.posts", gold))
    ]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


# -- latest post versions -----------------------------------------------------


def distinct_posts_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: its most recently fetched version."""
    return latest_versions(spark, tables_dir)


def engagement_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past version of the daily engagement table, as it stood after each run."""
    return pipeline.record_engagement_versions(feed_pages(spark, tables_dir), scratch_path(spark, "engagement-versions"))


def post_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the posts that are new or changed, to keep copies held elsewhere current."""
    return posts.post_changes(posts.post_elements(feed_pages(spark, tables_dir)))


def engagement_by_term_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and creation date, from the latest version of each post."""
    return engagement.engagement_by_term_day(latest_fields(spark, tables_dir, "author_id", "created_at"))


def top_posts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most engaging posts of each creation date."""
    return engagement.top_posts_per_day(latest_fields(spark, tables_dir, "author_id", "created_at"), 3)


def top_authors_per_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most prolific authors of each search term."""
    return engagement.top_authors_per_term(latest_fields(spark, tables_dir, "author_id"), 5)


def conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation thread: size, authors, replies, span and root presence."""
    return engagement.conversation_summary(latest_fields(spark, tables_dir, "author_id", "conversation_id", "created_at", "in_reply_to_user_id"))


def hourly_post_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting activity by UTC hour of day."""
    return engagement.hourly_post_activity(latest_fields(spark, tables_dir, "author_id", "created_at"))


def weekday_engagement_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily posts and likes per post by weekday."""
    return engagement.weekday_engagement_profile(latest_fields(spark, tables_dir, "created_at"))


def engagement_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, authors and likes per language value."""
    return engagement.engagement_by_language(latest_fields(spark, tables_dir, "author_id", "lang"))


def engagement_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day posts, likes and authors per term, every calendar day."""
    return engagement.engagement_rolling_7d(latest_fields(spark, tables_dir, "author_id", "created_at"))


def new_authors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation date: posting authors and first-time authors."""
    return engagement.new_authors_per_day(latest_fields(spark, tables_dir, "author_id", "created_at"))


def author_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly author cohorts and their activity in later weeks."""
    return engagement.author_weekly_retention(latest_fields(spark, tables_dir, "author_id", "created_at"))


# -- accounts -----------------------------------------------------------------


def latest_account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per user seen on landed pages."""
    return accounts.latest_account_profiles(posts.user_elements(feed_pages(spark, tables_dir)))


def account_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display-name history of each user as seen on landed pages."""
    return accounts.account_name_history(posts.user_elements(feed_pages(spark, tables_dir)))


def expand_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page with the directory records of its distinct authors."""
    elements = posts.slim_elements(feed_pages(spark, tables_dir), ["author_id"], posts.PAGE_KEYS)
    return accounts.expand_authors(elements, read_table(spark, tables_dir, "feed_accounts"))


def posts_with_author_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct post with its author's profile and account age."""
    return accounts.posts_with_author_profile(
        latest_fields(spark, tables_dir, "author_id", "created_at"), read_table(spark, tables_dir, "feed_accounts")
    )


# -- raw objects and cursor chains ---------------------------------------------


def recover_concatenated_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post of every complete page in old-layout objects, flattened."""
    return objects.recovered_posts(read_table(spark, tables_dir, "feed_objects"))


def provider_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the provider sent, per landing date and JSON type."""
    return objects.provider_fields(read_table(spark, tables_dir, "feed_objects"))


def object_page_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging cursor and result count of every complete page in raw objects."""
    return objects.page_tokens(read_table(spark, tables_dir, "feed_objects"))


def replay_paged_search(spark: SparkSession, tables_dir: str, max_pages: int = 100) -> DataFrame:
    """Pages reached along each run's cursor chain from its latest first page."""
    chain = chains.replay_chain(spark, feed_pages(spark, tables_dir), max_pages)
    return chain.select(
        "search_term",
        "extract_date",
        "page_no",
        "page_token",
        "result_count",
        (F.col("is_last") & F.col("next_token").isNotNull()).alias("truncated"),
    )


def cap_pages(spark: SparkSession, tables_dir: str, max_pages: int = 3) -> DataFrame:
    """Posts on the first ``max_pages`` pages of each run's cursor chain."""
    pages = feed_pages(spark, tables_dir)
    return chains.posts_on_pages(pages, chains.replay_chain(spark, pages, max_pages))


def run_chain_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: landed rows, fetches, pages reachable by cursor and a clean end."""
    pages = feed_pages(spark, tables_dir)
    runs = pages.groupBy(*chains.RUN).agg(
        F.count(F.lit(1)).alias("n_page_rows"),
        F.count_distinct(F.when(F.col("page_token").isNull(), F.col("fetched_at"))).alias("n_fetches"),
    )
    chain = chains.replay_chain(spark, pages, None)
    ends = chain.where("is_last").select(
        *chains.RUN,
        F.col("page_no").cast("long").alias("chain_pages"),
        (F.col("has_meta") & F.col("next_token").isNull()).alias("ends_cleanly"),
    )
    return runs.join(ends, chains.RUN, "left").select(
        *chains.RUN,
        "n_page_rows",
        "n_fetches",
        F.coalesce("chain_pages", F.lit(0).cast("long")).alias("chain_pages"),
        F.coalesce("ends_cleanly", F.lit(False)).alias("ends_cleanly"),
    )


def resume_cut_searches(spark: SparkSession, tables_dir: str, max_pages: int = 3) -> DataFrame:
    """The request that fetches the missing rest of every search run that stopped before its end.

    Runs stop at the page cap, or where a cursor or its page is missing.  The
    source serves the newest posts first, so the rest lies before the oldest
    post taken.
    """
    pages = feed_pages(spark, tables_dir)
    chain = checkpoint(chains.replay_chain(spark, pages, max_pages))
    tokens = pages.where("page_token IS NOT NULL").select(*chains.RUN, F.col("page_token").alias("next_token")).distinct()
    last = chain.where("is_last").join(tokens.withColumn("known", F.lit(True)), [*chains.RUN, "next_token"], "left")
    ends = last.select(
        *chains.RUN,
        F.col("page_no").alias("n_pages"),
        (F.col("has_meta") & F.col("next_token").isNull()).alias("complete"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )
    times = chains.posts_on_pages(pages, chain, "created_at").select(*chains.RUN, created_ts("created_at").alias("ts"))
    oldest = times.where(utc_day("ts") == F.col("extract_date")).groupBy(*chains.RUN).agg(F.min("ts").alias("oldest"))
    cut = pages.select(*chains.RUN).distinct().join(ends, chains.RUN, "left").where("complete IS NOT TRUE")
    second = F.pmod(F.unix_seconds("oldest"), F.lit(86400)) + 1  # the first whole second after the oldest post
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    within = F.concat(F.date_format("extract_date", "yyyy-MM-dd"), F.lit("T"), clock, F.lit(".00Z"))
    return cut.join(oldest, chains.RUN, "left").select(
        *chains.RUN,
        F.when(F.col("known"), "page_cap").otherwise("lost_cursor").alias("reason"),
        F.coalesce("n_pages", F.lit(0)).alias("n_pages"),
        iso_bounds_text(F.col("extract_date")).alias("start_time"),
        F.when(second < 86400, within).otherwise(iso_bounds_text(F.date_add("extract_date", 1))).alias("end_time"),
    )


# -- keyed silver table ---------------------------------------------------------


def silver_posts_upsert(spark: SparkSession, tables_dir: str, split_date: str = "2024-03-01") -> DataFrame:
    """Build the keyed post table from pages before ``split_date`` and merge the rest into it.

    Each version of the table is written to its own folder.  Merging the same
    batch again leaves the rows unchanged.
    """
    root = scratch_path(spark, "silver-keyed")
    pages = feed_pages(spark, tables_dir)
    cut = F.lit(split_date).cast("date")
    initial = posts.latest_posts(posts.post_elements(pages.where(F.col("extract_date") < cut)))
    batch = posts.latest_posts(posts.post_elements(pages.where(F.col("extract_date") >= cut)))
    sinks.overwrite(initial, f"{root}/v1")
    sinks.overwrite(posts.merge_latest(spark.read.parquet(f"{root}/v1"), batch), f"{root}/v2")
    return spark.read.parquet(f"{root}/v2").select(*posts.LATEST_COLUMNS)


# -- approximate and sampled views -------------------------------------------------


def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per creation date (theta sketches)."""
    slim = posts.slim_elements(feed_pages(spark, tables_dir), ["author_id", "created_at"])
    return sketches.approx_distinct_authors_daily(slim)


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per creation date."""
    return sketches.like_quantiles_by_day(latest_fields(spark, tables_dir, "created_at"))


def heavy_hitter_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors writing about 1% or more of all distinct posts."""
    return sketches.heavy_hitters(latest_fields(spark, tables_dir, "author_id"), 0.01)


def sample_posts(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable hash-based sample of distinct posts."""
    latest = latest_versions(spark, tables_dir)
    return sketches.hash_sample(latest, "id", fraction, seed).select(
        "id", "author_id", "created_at", "text", "like_count"
    )


# -- graph, language and forecast ----------------------------------------------------


def _reply_graph(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts that wrote or were replied to, and (replier, author) pairs of different accounts."""
    nodes = latest.select(F.explode(F.array("author_id", "in_reply_to_user_id")).alias("node")).where("node IS NOT NULL")
    edges = latest.select(F.col("author_id").alias("u"), F.col("in_reply_to_user_id").alias("v")).where("u != v")
    return nodes, edges


def reply_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped into communities connected by replies."""
    return graph.connected_components(*_reply_graph(latest_fields(spark, tables_dir, "author_id", "in_reply_to_user_id")))


def influential_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score accounts by replies, a reply from an influential account counting for more."""
    nodes, edges = _reply_graph(latest_fields(spark, tables_dir, "author_id", "in_reply_to_user_id"))
    links = checkpoint(edges.distinct())
    repliers = links.groupBy(F.col("v").alias("node")).agg(F.count(F.lit(1)).alias("n_repliers"))
    return trends.influence_scores(nodes.distinct(), links).join(repliers, "node", "left").select(
        F.col("node").alias("account_id"), "score", F.coalesce("n_repliers", F.lit(0).cast("long")).alias("n_repliers")
    )


def weekly_tag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags and mentions per week with the change from the week before."""
    return trends.weekly_tag_trends(latest_versions(spark, tables_dir))


def lang_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with their language filled in where missing or undetermined.

    The model is trained on the distinct posts whose language is known.
    """
    latest = latest_versions(spark, tables_dir).select("id", "text", "lang")
    model = langid.fit_language_model(latest)
    return langid.fill_languages(latest, model)


def daily_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Next days' post counts per search term from daily counts of distinct posts."""
    latest = latest_fields(spark, tables_dir, "created_at")
    dated = latest.select("search_term", created_date("created_at").alias("day")).where(
        F.col("day").isNotNull()
    )
    return forecast.forecast_counts(forecast.daily_counts(dated), horizon)
