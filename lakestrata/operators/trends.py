"""Hashtags and mentions by week, and influence of accounts in the reply network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import created_date, week_monday
from lakestrata.session import checkpoint

# A # or @ that starts a word, then letters, decimal digits, underscores and combining marks.
TAG_PATTERN = r"(?<![\p{L}\p{Nd}_\p{M}])[#@][\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{M}]*"


def weekly_tag_trends(latest: DataFrame) -> DataFrame:
    """Posts and authors per Monday-start week and tag, with the change from the week before.

    A post counts once per tag.  The window that looks up the week before
    runs over one row per week and tag.
    """
    tags = F.array_distinct(
        F.transform(F.regexp_extract_all("text", F.lit(TAG_PATTERN), F.lit(0)), lambda tag: F.lower(tag))
    )
    dated = latest.withColumn("day", created_date("created_at")).where("day IS NOT NULL AND text IS NOT NULL")
    weeks = (
        dated.select(week_monday("day").alias("week_start"), F.explode(tags).alias("tag"), "author_id")
        .groupBy("week_start", "tag")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("author_id").alias("n_authors"))
    )
    by_week = Window.partitionBy("tag").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    before = F.when(follows, F.lag("n_posts").over(by_week)).otherwise(F.lit(0))
    return weeks.withColumn("change", F.col("n_posts") - before)


def influence_scores(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Score, summing to 1, of each ``node`` by the scores of the nodes that link to it.

    ``nodes`` holds each node once and ``links`` each pair ``u``, ``v`` once.
    A node passes ``damping`` of its score on in equal parts; nodes without
    links pass theirs to all, which only scales the solution.  So each node
    gets 1 plus what its links bring, until eight steps together raise no
    score by more than ``tolerance``, and the scores are scaled at the end.
    """
    outgoing = links.groupBy("u").agg((damping / F.count(F.lit(1))).alias("share"))
    shares = checkpoint(links.join(outgoing, "u").select("u", "v", "share"))
    before = base = checkpoint(nodes.select("node", F.lit(1.0).alias("score")))
    while True:
        after = before
        for _ in range(8):
            passed = shares.join(after.withColumnRenamed("node", "u"), "u")
            passed = passed.select(F.col("v").alias("node"), (F.col("share") * F.col("score")).alias("score"))
            after = base.unionAll(passed).groupBy("node").agg(F.sum("score").alias("score"))
        after = checkpoint(after)
        change = 1 - F.col("earlier") / F.col("score")
        compared = after.join(before.withColumnRenamed("score", "earlier"), "node")
        largest, whole = compared.agg(F.max(change), F.sum("score")).first()
        if largest is None or largest < tolerance:
            return after.select("node", (F.col("score") / F.lit(whole)).alias("score"))
        before = after
