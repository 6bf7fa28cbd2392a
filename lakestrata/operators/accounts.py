"""Accounts seen on landed pages: current profiles, name history, author lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import created_date, leading_date10, utc_hour_start


def latest_account_profiles(users: DataFrame) -> DataFrame:
    """One row per user id: the profile on the most recently fetched page.

    ``users`` holds ``includes.users`` elements with their page's
    ``fetched_at``.  Ties on the fetch time go to the greatest name, then
    username.  Combined map-side, so an account that
    appears on every page does not gather in one task.
    """
    order = F.struct("fetched_at", "name", "username", "created_at")
    return (
        users.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by(F.struct("username", "name", "created_at"), order).alias("v"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct("name").alias("n_names"),
        )
        .select(
            "id",
            F.col("v.username").alias("username"),
            F.col("v.name").alias("name"),
            F.col("v.created_at").alias("created_at"),
            "first_seen",
            "last_seen",
            "n_names",
        )
    )


def account_name_history(users: DataFrame) -> DataFrame:
    """Slowly changing history of display names, one row per version.

    Observations are ordered per id by fetch time, then name.  A version is
    a maximal run of consecutive observations with the same name.  Runs are
    found in two levels so a very active account is never sorted whole in
    one task: first within each (id, UTC hour of the fetch), then across the
    hours of an id using one summary row per hour.
    """
    obs = (
        users.where(F.col("id").isNotNull())
        .select("id", "name", "fetched_at")
        .distinct()
        .withColumn("hour", utc_hour_start("fetched_at"))
    )
    in_hour = Window.partitionBy("id", "hour").orderBy("fetched_at", "name")
    obs = obs.withColumn("prev_in_hour", F.lag("name").over(in_hour)).withColumn(
        "pos", F.row_number().over(in_hour)
    )
    # Last name of each (id, hour), then the last name of the previous hour with data.
    hour_last = obs.groupBy("id", "hour").agg(
        F.max_by("name", F.struct("fetched_at", "name")).alias("last_name")
    )
    by_hour = Window.partitionBy("id").orderBy("hour")
    hour_last = hour_last.withColumn("prev_hour_last", F.lag("last_name").over(by_hour)).withColumn(
        "has_prev_hour", F.lag("hour").over(by_hour).isNotNull()
    )
    starts = (
        obs.join(hour_last.select("id", "hour", "prev_hour_last", "has_prev_hour"), ["id", "hour"])
        .withColumn(
            "prev_name",
            F.when(F.col("pos") == 1, F.col("prev_hour_last")).otherwise(F.col("prev_in_hour")),
        )
        .withColumn(
            "has_prev",
            F.when(F.col("pos") == 1, F.col("has_prev_hour")).otherwise(F.lit(True)),
        )
        .where(~F.col("has_prev") | ~F.col("prev_name").eqNullSafe(F.col("name")))
        .select("id", "name", F.col("fetched_at").alias("valid_from"))
    )
    versions = Window.partitionBy("id").orderBy("valid_from", "name")
    return starts.withColumn("valid_to", F.lead("valid_from").over(versions)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def expand_authors(elements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each page's distinct authors with their directory records.

    Exact copies of a page collapse to one set of rows; authors missing from
    the directory and null authors give nothing.
    """
    pairs = (
        elements.where(F.col("author_id").isNotNull())
        .select("search_term", "extract_date", "page_token", "fetched_at", F.col("author_id").alias("id"))
        .distinct()
    )
    return pairs.join(accounts.select("id", "username", "name"), "id").select(
        "search_term", "extract_date", "page_token", "fetched_at", "id", "username", "name"
    )


def posts_with_author_profile(latest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each post with its author's profile and account age on the posting date.

    A left join on the author id: posts whose author is missing from the
    directory keep null profile columns.  Adaptive execution splits a
    prolific author's partition if it is skewed.
    """
    acc = accounts.select(
        F.col("id").alias("author_id"),
        "username",
        "followers_count",
        "verified",
        leading_date10("created_at").alias("account_date"),
    )
    return latest.select("id", "author_id", created_date("created_at").alias("post_date")).join(
        acc, "author_id", "left"
    ).select(
        "id",
        "author_id",
        "username",
        "followers_count",
        "verified",
        F.datediff("post_date", "account_date").alias("account_age_days"),
    )
