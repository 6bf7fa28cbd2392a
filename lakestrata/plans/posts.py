"""The posts pipeline: landed pages (bronze) -> posts and users (silver) -> daily engagement (gold).

``bronze_to_silver`` and ``silver_to_gold`` are the two batch jobs, each
runnable with ``spark-submit`` and three arguments (``--source``, ``--dest``,
``--process_date``); table names are appended to ``dest``.  Each run
rebuilds its tables whole from all of its input and stamps every row with
that run's date.  ``posts_daily_run`` chains landing, silver and gold for
one run date.
"""

from __future__ import annotations

import argparse

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata import sinks
from lakestrata.functions.dates import as_date, lit_date
from lakestrata.operators.engagement import daily_engagement, engagement_versions, version_starts
from lakestrata.operators.posts import flatten_posts, flatten_users, slim_elements, stamp_process_date
from lakestrata.schemas import COUNTERS, LANDED_PAGE, SILVER_POSTS
from lakestrata.session import checkpoint
from lakestrata.sources.pages import read_pages


def silver_tables(pages: DataFrame, process_date) -> tuple[DataFrame, DataFrame]:
    """The silver post and user frames of a set of landed pages."""
    posts = stamp_process_date(flatten_posts(pages), process_date)
    users = stamp_process_date(flatten_users(pages), process_date)
    return posts, users


def bronze_to_silver(
    spark: SparkSession,
    source: str,
    dest: str,
    process_date,
    source_format: str = "json",
    table_format: str = "parquet",
) -> dict[str, str]:
    """Rebuild ``dest/posts`` and ``dest/users`` from every landed page.

    Pages are read with the declared schema, so each of the two writes scans
    only the nested fields it needs and no inference pass is made.  Nothing
    is de-duplicated: a page landed twice gives its posts twice.
    """
    as_date(process_date)
    if source_format == "json":
        pages = read_landed(spark, source)
    else:
        pages = read_pages(spark, source, source_format)
    pages = pages.select("data", "includes")
    posts, users = silver_tables(pages, process_date)
    out = {"posts": f"{dest.rstrip('/')}/posts", "users": f"{dest.rstrip('/')}/users"}
    sinks.overwrite(posts, out["posts"], table_format)
    sinks.overwrite(users, out["users"], table_format)
    return out


def silver_to_gold(
    spark: SparkSession,
    source: str,
    dest: str,
    process_date,
    table_format: str = "parquet",
) -> str:
    """Read silver posts by path, compute daily engagement, replace ``dest/tweets``.

    The gold table is one row per creation date, so it is written as a
    single data file.
    """
    as_date(process_date)
    posts = spark.read.format(table_format).load(source)
    gold = daily_engagement(posts, process_date)
    target = f"{dest.rstrip('/')}/tweets"
    sinks.overwrite_single_file(gold, target, table_format)
    return target


# Landed JSON keeps microsecond fetch times (the JSON default is milliseconds).
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_pages(pages: DataFrame, bronze: str) -> None:
    """Land pages as JSON lines under ``extract_date=<day>``, one page per line.

    Only the dates present in ``pages`` are replaced; other landed dates stay.
    Rows are gathered by date first, a large date in several parts, so the
    number of files follows the data and not the number of input splits.
    """
    columns = [f.name for f in LANDED_PAGE.fields]
    sinks.replace_partitions(
        pages.select(*columns).hint("rebalance", F.col("extract_date")),
        bronze,
        ["extract_date"],
        "json",
        one_file_per_partition=False,
        timestampFormat=JSON_TIME_FORMAT,
    )


def land_run_date(pages: DataFrame, bronze: str, run_date, search_terms: Sequence[str] | None = None) -> None:
    """Land one run date's pages, of all or of some search terms.

    The date's folder is replaced as a whole, so a rerun that finds no pages
    leaves none; other dates stay untouched.
    """
    day = as_date(run_date)
    found = pages.where(F.col("extract_date") == F.lit(day))
    if search_terms is not None:
        found = found.where(F.col("search_term").isin(list(search_terms)))
    columns = [f.name for f in LANDED_PAGE.fields if f.name != "extract_date"]
    folder = f"{bronze.rstrip('/')}/extract_date={day}"
    found.select(*columns).write.mode("overwrite").option("timestampFormat", JSON_TIME_FORMAT).json(folder)


def record_engagement_versions(pages: DataFrame, path: str, after: str | None = None) -> DataFrame:
    """Add the versions of daily engagement that runs later than ``after`` began; return all stored versions.

    Only the start of a version is stored, in a folder of its run, so a new
    run closes earlier versions without writing them again.  Recording a run
    twice replaces its folder by an equal one.
    """
    elements = slim_elements(pages, ["author_id", "created_at", *COUNTERS], ["extract_date"])
    starts = version_starts(elements)
    new = starts if after is None else starts.where(F.col("valid_from") > lit_date(after))
    sinks.replace_partitions(new, path, ["valid_from"])
    return engagement_versions(pages.sparkSession.read.schema(starts.schema).parquet(path))


def read_landed(spark: SparkSession, bronze: str) -> DataFrame:
    """Read every landed date back, ``extract_date`` from the folder names."""
    return spark.read.schema(LANDED_PAGE).option("timestampFormat", JSON_TIME_FORMAT).json(bronze)


def posts_daily_run(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    run_date,
    table_format: str = "parquet",
    search_terms: Sequence[str] | None = None,
) -> DataFrame:
    """Land a run date's pages, rebuild silver from all landed days, rebuild gold.

    ``search_terms`` limits the landed pages to some terms (default: all).
    """
    root = root.rstrip("/")
    land_run_date(pages, f"{root}/bronze/feed", run_date, search_terms)
    silver = bronze_to_silver(spark, f"{root}/bronze/feed", f"{root}/silver", run_date, "json", table_format)
    gold = silver_to_gold(spark, silver["posts"], f"{root}/gold", run_date, table_format)
    return spark.read.format(table_format).load(gold)


def catch_up(
    spark: SparkSession, pages: DataFrame, root: str, search_terms: Sequence[str] | None = None, start=None, end=None
) -> DataFrame:
    """Land every (search term, date) pair in range that has no landed page; rebuild silver and gold once.

    Returns, for each term and calendar date in range, the pages and posts
    of the pair and whether it was landed now, before, or has no pages.
    """
    root = root.rstrip("/")
    bronze, pair = f"{root}/bronze/feed", ["search_term", "extract_date"]
    if search_terms is not None:
        pages = pages.where(F.col("search_term").isin(list(search_terms)))
    first, last = pages.agg(F.min("extract_date"), F.max("extract_date")).first()
    first, last = as_date(start) if start else first, as_date(end) if end else last
    wanted = pages.where(F.col("extract_date").between(F.lit(first), F.lit(last)))

    def append(rows: DataFrame) -> None:
        rows = rows.select(*[f.name for f in LANDED_PAGE.fields]).hint("rebalance", F.col("extract_date"))
        rows.write.mode("append").option("timestampFormat", JSON_TIME_FORMAT).partitionBy("extract_date").json(bronze)

    append(pages.limit(0))  # so that the folder exists
    done = checkpoint(read_landed(spark, bronze).select(*pair).distinct())
    append(wanted.join(done, pair, "left_anti"))
    if last is not None:
        silver = bronze_to_silver(spark, bronze, f"{root}/silver", last)
        silver_to_gold(spark, silver["posts"], f"{root}/gold", last)

    n_posts = F.coalesce(F.greatest(F.size("data"), F.lit(0)), F.lit(0))
    found = wanted.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_pages"), F.sum(n_posts).alias("n_posts"))
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("extract_date")
    grid = pages.select("search_term").distinct().select("search_term", dates)
    status = F.when(F.col("n_pages").isNull(), "no_pages").when(F.col("before"), "already_landed").otherwise("landed")
    return grid.join(found, pair, "left").join(done.withColumn("before", F.lit(True)), pair, "left").select(
        "search_term",
        F.col("extract_date").alias("run_date"),
        F.coalesce("n_pages", F.lit(0).cast("long")).alias("n_pages"),
        F.coalesce("n_posts", F.lit(0).cast("long")).alias("n_posts"),
        status.alias("status"),
    )


def _with_owners(landed: DataFrame) -> DataFrame:
    """Pages with the ids of their ``authors`` and ``users`` and a hash of both, ``page_key``.

    Pages that share a hash also share their deleted accounts, which changes
    nothing: these are removed from every page.
    """
    none = F.array().cast("array<string>")
    authors, users = F.coalesce("data.author_id", none), F.coalesce("includes.users.id", none)
    return landed.select("*", authors.alias("authors"), users.alias("users"), F.xxhash64(authors, users).alias("page_key"))


def deleted_owners(landed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every post and user record of an account missing from ``accounts``: its page, the account and whether it is a post."""
    pages = _with_owners(landed).select("page_key", F.size("authors").alias("n_posts"), F.concat("authors", "users").alias("ids"))
    owners = pages.select("page_key", "n_posts", F.posexplode("ids").alias("at", "id")).where("id IS NOT NULL")
    return owners.join(accounts.select("id"), "id", "left_anti").selectExpr("page_key", "id", "at < n_posts AS is_post")


def without_owners(landed: DataFrame, gone: DataFrame) -> DataFrame:
    """All pages without the posts and user records listed by :func:`deleted_owners`."""
    per_page = gone.groupBy("page_key").agg(F.collect_set("id").alias("deleted"))
    deleted = F.coalesce("deleted", F.array().cast("array<string>"))

    def stays(owner):
        return owner.isNull() | ~F.array_contains(deleted, owner)

    purged = (
        _with_owners(landed)
        .join(per_page, "page_key", "left")
        .withColumn("data", F.filter("data", lambda post: stays(post["author_id"])))
        .withColumn("includes", F.col("includes").withField("users", F.filter("includes.users", lambda user: stays(user["id"]))))
    )
    return purged.select(*landed.columns)


def purge_accounts(spark: SparkSession, bronze: str, accounts: DataFrame, work: str) -> str:
    """Remove the posts and user records of accounts missing from ``accounts`` from the landed pages.

    Pages stay, as do posts without an author.  The purged pages are written
    below ``work`` in full before they replace the landed dates.  Returns the
    folder of the purge list: each account with its number of removed posts.
    """
    landed = read_landed(spark, bronze)
    sinks.overwrite(deleted_owners(landed, accounts), f"{work}/deleted_owners")
    gone = spark.read.parquet(f"{work}/deleted_owners")
    sinks.overwrite(gone.groupBy("id").agg(F.count_if("is_post").alias("n_posts")), f"{work}/purged_accounts")
    sinks.overwrite(without_owners(landed, gone), f"{work}/purged_pages")
    land_pages(spark.read.parquet(f"{work}/purged_pages"), bronze)
    return f"{work}/purged_accounts"


def compact(spark: SparkSession, source: str, dest: str, target_bytes: int = 128 << 20) -> tuple[int, int]:
    """Rewrite a Parquet table into files of about ``target_bytes`` in a new folder.

    Whole files are put together without a shuffle, so rows that were written
    together stay together.  The old files stay as they are.  Returns the
    number of files before and after.
    """
    table = spark.read.parquet(source)
    files = table.select("_metadata.file_path", "_metadata.file_size").distinct()
    n_files, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("file_size"), F.lit(0))).first()
    table.coalesce(max(1, -(-size // target_bytes))).write.mode("errorifexists").parquet(dest)
    return n_files, len(spark.read.parquet(dest).inputFiles())


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: type, rows, nulls, estimated distinct values (standard error below 1%) and range as text."""

    def distinct(column: str):
        text = F.col(column).cast("string")
        empty = F.coalesce(F.max(F.when(text == "", 1)), F.lit(0))  # the sketch leaves empty texts out
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text, 14)), F.lit(0).cast("long")) + empty

    measured = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(F.lit(1)).alias("n_rows"),
            (F.count(F.lit(1)) - F.count(field.name)).alias("n_null"),
            distinct(field.name).alias("n_distinct"),
            F.min(field.name).cast("string").alias("min_value"),
            F.max(field.name).cast("string").alias("max_value"),
        )
        for position, field in enumerate(table.schema.fields)
    ]
    return table.agg(F.array(*measured).alias("columns")).select(F.inline("columns"))


def read_silver_posts(spark: SparkSession, path: str, table_format: str = "parquet") -> DataFrame:
    """Read a silver post table in the format it was written."""
    return spark.read.format(table_format).schema(SILVER_POSTS).load(path)


def _parse_args(argv=None):
    parser = argparse.ArgumentParser(description="Rebuild a layer of the posts pipeline")
    parser.add_argument("job", choices=["bronze_to_silver", "silver_to_gold"])
    parser.add_argument("--source", required=True)
    parser.add_argument("--dest", required=True)
    parser.add_argument("--process_date", required=True)
    parser.add_argument("--format", default="parquet", help="table format of silver and gold")
    parser.add_argument("--source_format", default="json", help="format of landed pages")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    """Command-line entry: ``python -m lakestrata.plans.posts <job> --source --dest --process_date``."""
    args = _parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if args.job == "bronze_to_silver":
        bronze_to_silver(spark, args.source, args.dest, args.process_date, args.source_format, args.format)
    else:
        silver_to_gold(spark, args.source, args.dest, args.process_date, args.format)


if __name__ == "__main__":
    main()
