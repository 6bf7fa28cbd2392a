"""Seven-day forecast of daily post counts per search term.

The model per term is a least-squares linear trend over its whole history
multiplied by a weekday index (the ratio of each weekday's mean count to the
overall mean).  Days weigh less the older they are, by half every
``half_life`` days.  All parts are plain aggregates per term, so thousands of
terms are fitted in one job with no per-term Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_counts(dated: DataFrame) -> DataFrame:
    """Posts per (search_term, day) with days without posts filled as 0.

    ``dated`` has ``search_term`` and ``day``; the calendar of each term
    runs from its first to its last day.
    """
    counts = dated.groupBy("search_term", "day").agg(F.count(F.lit(1)).cast("double").alias("n"))
    calendar = counts.groupBy("search_term").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        "search_term", F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(counts, ["search_term", "day"], "left").select(
        "search_term", "day", F.coalesce("n", F.lit(0.0)).alias("n")
    )


def forecast_counts(history: DataFrame, horizon: int = 7, half_life: float = 21.0) -> DataFrame:
    """Forecast ``horizon`` days after each term's last day.

    ``history`` has ``search_term``, ``day`` and ``n``, one row per day.
    Columns out: search_term, forecast_date, horizon, forecast (>= 0),
    fitted_days.
    """
    last = history.groupBy("search_term").agg(F.max("day").alias("last_day"))
    aged = history.join(last, "search_term").withColumn("t", F.datediff("day", "last_day").cast("double"))
    weighed = aged.withColumn("w", F.pow(F.lit(0.5), -F.col("t") / half_life))
    w, t, n = F.col("w"), F.col("t"), F.col("n")
    mean_t, mean_n = F.sum(w * t) / F.sum(w), F.sum(w * n) / F.sum(w)
    spread = F.sum(w * t * t) / F.sum(w) - mean_t * mean_t
    together = F.sum(w * t * n) / F.sum(w) - mean_t * mean_n
    trend = weighed.groupBy("search_term", "last_day").agg(
        mean_n.alias("mean_n"),
        mean_t.alias("mean_t"),
        F.when(spread > 1e-9, together / spread).otherwise(0.0).alias("slope"),
        F.count(F.lit(1)).alias("fitted_days"),
    )
    weekday = weighed.groupBy("search_term", F.dayofweek("day").alias("dow")).agg(mean_n.alias("dow_mean"))
    season = weekday.join(trend.select("search_term", "mean_n"), "search_term").select(
        "search_term",
        "dow",
        F.when(F.col("mean_n") > 0, F.col("dow_mean") / F.col("mean_n")).otherwise(F.lit(1.0)).alias("index"),
    )
    ahead = trend.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).withColumn("forecast_date", F.date_add("last_day", F.col("horizon")))
    level = F.col("mean_n") + F.col("slope") * (F.col("horizon").cast("double") - F.col("mean_t"))
    return (
        ahead.join(season, (ahead["search_term"] == season["search_term"]) & (F.dayofweek(ahead["forecast_date"]) == season["dow"]), "left")
        .select(
            ahead["search_term"],
            "forecast_date",
            "horizon",
            F.greatest(level * F.coalesce("index", F.lit(1.0)), F.lit(0.0)).alias("forecast"),
            "fitted_days",
        )
    )
