"""Approximate aggregates and sampling for large-scale dashboards.

All sketches are Spark aggregate functions that merge partial results, so
they are combined map-side and shuffle one small sketch per group and
partition instead of the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import checkpoint

from lakestrata.functions.dates import created_date

# Theta sketches keep up to 2**14 hashes: exact below that many distinct
# values, about 0.8% relative standard error above.
THETA_LG_ENTRIES = 14
# percentile_approx accuracy: rank error at most 1/10,000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group_col, value_col: str, name: str) -> DataFrame:
    """Estimated distinct non-null values of ``value_col`` per group (theta sketch)."""
    sketch = F.theta_sketch_agg(F.col(value_col), THETA_LG_ENTRIES)
    return df.groupBy(group_col).agg(F.theta_sketch_estimate(sketch).alias(name))


def approx_distinct_authors_daily(posts: DataFrame) -> DataFrame:
    """Estimated distinct authors per creation date, null date as one group.

    Null authors are ignored by the sketch, so a date whose posts all lack
    an author still gets a row, with 0.
    """
    dated = posts.select(created_date("created_at").alias("created_date"), "author_id")
    return approx_distinct_by(dated, "created_date", "author_id", "approx_authors")


def like_quantiles_by_day(latest: DataFrame) -> DataFrame:
    """Exact post count and approximate like-count quantiles per creation date."""
    dated = latest.select(created_date("created_at").alias("created_date"), "like_count").where(
        F.col("created_date").isNotNull() & F.col("like_count").isNotNull()
    )
    q = F.percentile_approx("like_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return dated.groupBy("created_date").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("q")).select(
        "created_date",
        "n_posts",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_hitters(latest: DataFrame, share: float = 0.01) -> DataFrame:
    """Authors writing at least about ``share`` of all posts, with their post counts.

    Per-author counts are a hash aggregate combined map-side, so the shuffle
    carries one row per author and partition; a hot author costs no more
    than any other.  The counts are checkpointed and summed for the total.
    Authors at or above three quarters of the share are returned, so every
    author above the share is included and none below half of it.
    """
    counts = checkpoint(
        latest.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
            F.count(F.lit(1)).alias("est_posts")
        )
    )
    # The total comes from the checkpointed per-author counts, not a second
    # pass over the posts.
    total = counts.agg(F.sum("est_posts")).first()[0] or 0
    return counts.where(F.col("est_posts") >= F.lit(total * share * 0.75))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its key.

    The decision is a hash of the key and the seed, so the same seed on the
    same input keeps the same rows whatever the partitioning or row order.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale)) / F.lit(float(scale))
    return df.where(u < F.lit(fraction))
