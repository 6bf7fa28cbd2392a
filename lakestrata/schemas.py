"""Explicit schemas of the bronze, silver and gold tables.

Bronze is read with a declared nested schema rather than inferred: the
scan then reads only the declared fields, an input with no ``data`` at all
still yields typed (empty) tables, and inference never costs an extra pass
over the data.  Fields of structs are in the alphabetical order that JSON
inference would give, so inferred and declared reads agree.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

METRICS = StructType(
    [
        StructField("like_count", LongType()),
        StructField("quote_count", LongType()),
        StructField("reply_count", LongType()),
        StructField("retweet_count", LongType()),
    ]
)

POST = StructType(
    [
        StructField("author_id", StringType()),
        StructField("conversation_id", StringType()),
        StructField("created_at", StringType()),
        StructField("id", StringType()),
        StructField("in_reply_to_user_id", StringType()),
        StructField("lang", StringType()),
        StructField("public_metrics", METRICS),
        StructField("text", StringType()),
    ]
)

USER = StructType(
    [
        StructField("created_at", StringType()),
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("username", StringType()),
    ]
)

META = StructType(
    [
        StructField("newest_id", StringType()),
        StructField("oldest_id", StringType()),
        StructField("result_count", LongType()),
        StructField("next_token", StringType()),
    ]
)

# The body of one search response page.
PAGE_BODY = StructType(
    [
        StructField("data", ArrayType(POST)),
        StructField("includes", StructType([StructField("users", ArrayType(USER))])),
        StructField("meta", META),
    ]
)

# A landed page row: the run it belongs to plus the response body.
LANDED_PAGE = StructType(
    [
        StructField("extract_date", DateType()),
        StructField("search_term", StringType()),
        StructField("page_token", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
    + list(PAGE_BODY.fields)
)

SILVER_POSTS = StructType(
    [
        StructField("author_id", StringType()),
        StructField("conversation_id", StringType()),
        StructField("created_at", StringType()),
        StructField("id", StringType()),
        StructField("like_count", LongType()),
        StructField("quote_count", LongType()),
        StructField("reply_count", LongType()),
        StructField("retweet_count", LongType()),
        StructField("text", StringType()),
        StructField("process_date", DateType()),
    ]
)

SILVER_USERS = StructType(list(USER.fields) + [StructField("process_date", DateType())])

GOLD_DAILY = StructType(
    [
        StructField("created_date", DateType()),
        StructField("n_tweets", LongType()),
        StructField("n_like", LongType()),
        StructField("n_quote", LongType()),
        StructField("n_reply", LongType()),
        StructField("n_retweet", LongType()),
        StructField("weekday", StringType()),
        StructField("process_date", DateType()),
    ]
)

BAR = StructType(
    [
        StructField("symbol", StringType()),
        StructField("bar_start", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("n_trades", LongType()),
    ]
)

LANDED_BAR = StructType(
    [BAR.fields[0], StructField("ds", DateType())] + list(BAR.fields[1:])
)

COUNTERS = ["like_count", "quote_count", "reply_count", "retweet_count"]

__all__ = [
    "BAR",
    "COUNTERS",
    "GOLD_DAILY",
    "LANDED_BAR",
    "LANDED_PAGE",
    "META",
    "METRICS",
    "PAGE_BODY",
    "POST",
    "SILVER_POSTS",
    "SILVER_USERS",
    "USER",
]
