"""Weather rows: current versions, weekly snapshot windows, checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import lit_date, utc_midnight, week_monday

WEATHER_RULES = ["missing_temp", "min_above_max", "mean_outside"]

PROVIDER_COLUMNS = [
    "location_id",
    "location",
    "datetime",
    "tempmax",
    "tempmin",
    "temp",
    "humidity",
    "precip",
    "preciptype",
    "snow",
    "windspeed",
    "cloudcover",
    "sunrise",
    "sunset",
    "conditions",
    "description",
    "icon",
    "stations",
    "fetched_at",
]


def current_versions(weather: DataFrame) -> DataFrame:
    """The current row of each (location_id, datetime).

    Greatest fetch time wins; ties between differing rows go to the greatest
    tempmax, then tempmin, then temp (nulls lowest), then description; the
    other columns only make the pick total.  An aggregate with
    ``max_by`` (combined map-side), not a window.
    """
    rest = [c for c in PROVIDER_COLUMNS if c not in ("location_id", "datetime")]
    order = F.struct(
        "fetched_at", "tempmax", "tempmin", "temp", "description",
        "location", "icon", "conditions", "humidity", "precip", "snow",
        "windspeed", "cloudcover", "sunrise", "sunset", "stations",
    )
    picked = weather.groupBy("location_id", "datetime").agg(
        F.max_by(F.struct(*rest), order).alias("v")
    )
    return picked.select(*[
        F.col(c) if c in ("location_id", "datetime") else F.col("v")[c].alias(c) for c in PROVIDER_COLUMNS
    ])


def assign_snapshots(rows: DataFrame, first_monday, last_monday) -> DataFrame:
    """Tag each row with every weekly window ``[d, d+7]`` (Monday ``d``) covering it.

    A date lies in the window of its own week's Monday and, when it is a
    Monday itself, also in the previous week's.  The candidates are
    generated per row, so no range join is needed.
    """
    monday = week_monday("datetime")
    candidates = F.when(
        F.col("datetime") == monday, F.array(monday, F.date_sub(monday, 7))
    ).otherwise(F.array(monday))
    return rows.withColumn("snapshot_date", F.explode(candidates)).where(
        (F.col("snapshot_date") >= lit_date(first_monday)) & (F.col("snapshot_date") <= lit_date(last_monday))
    )


def weekly_snapshots(current: DataFrame, first_monday, last_monday) -> DataFrame:
    """Week-ahead snapshot rows with a zero-based row index per snapshot."""
    tagged = assign_snapshots(current, first_monday, last_monday)
    w = Window.partitionBy("location_id", "snapshot_date").orderBy("datetime")
    return tagged.withColumn("row_index", (F.row_number().over(w) - 1).cast("int"))


def weather_failure_reason(weather: DataFrame):
    """The first temperature rule a row fails, null when it passes."""
    return (
        F.when(F.col("tempmin").isNull() | F.col("temp").isNull() | F.col("tempmax").isNull(), "missing_temp")
        .when(F.col("tempmin") > F.col("tempmax"), "min_above_max")
        .when((F.col("temp") < F.col("tempmin")) | (F.col("temp") > F.col("tempmax")), "mean_outside")
    )


def weekly_summary(current: DataFrame) -> DataFrame:
    """Per location and Monday-start week: temperature and precipitation summary."""
    return current.groupBy("location_id", week_monday("datetime").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("temp").alias("avg_temp"),
        F.min("tempmin").alias("min_temp"),
        F.max("tempmax").alias("max_temp"),
        F.sum("precip").alias("total_precip"),
        F.count(F.when(F.array_contains(F.col("preciptype"), "rain"), 1)).alias("rain_days"),
    )


def condition_frequency(current: DataFrame) -> DataFrame:
    """Days per location and icon, with the share of the location's days."""
    counts = current.groupBy("location_id", "icon").agg(F.count(F.lit(1)).alias("n_days"))
    totals = counts.groupBy("location_id").agg(F.sum("n_days").alias("_total"))
    return counts.join(totals, "location_id").select(
        "location_id", "icon", "n_days", (F.col("n_days") / F.col("_total")).alias("share")
    )


def forecast_revisions(weather: DataFrame) -> DataFrame:
    """Days fetched again with different values and how far the mean temperature moved."""
    versions = weather.select(*PROVIDER_COLUMNS).distinct()
    current = current_versions(weather).select(
        "location_id", "datetime", F.col("temp").alias("current_temp")
    )
    stats = versions.groupBy("location_id", "datetime").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.min_by("temp", F.struct(F.col("fetched_at"), F.col("temp").isNull(), F.col("temp"))).alias("first_temp"),
    ).where(F.col("n_versions") >= 2)
    return stats.join(current, ["location_id", "datetime"]).select(
        "location_id",
        "datetime",
        "n_versions",
        "first_fetch",
        "last_fetch",
        (F.col("current_temp") - F.col("first_temp")).alias("temp_change"),
    )


def forecast_error_by_lead(weather: DataFrame, first_monday, last_monday) -> DataFrame:
    """Per location and days ahead: how far the mean temperature known on each Monday was off.

    The forecast of a snapshot is the current version among the rows fetched
    before the end of its Monday (UTC); the final value is the current
    version of all rows.  Cases that lack either temperature are left out.
    """
    order = F.struct("fetched_at", "tempmax", "tempmin", "temp", "description")
    temp = F.max_by("temp", order)
    final = weather.groupBy("location_id", "datetime").agg(temp.alias("final"))
    known = assign_snapshots(weather, first_monday, last_monday).where(
        F.col("fetched_at") < utc_midnight(F.date_add("snapshot_date", 1))
    )
    forecast = known.groupBy("location_id", "datetime", "snapshot_date").agg(temp.alias("forecast"))
    error = F.abs(F.col("forecast") - F.col("final"))
    cases = forecast.join(final, ["location_id", "datetime"]).select(
        "location_id", F.datediff("datetime", "snapshot_date").alias("lead_days"), error.alias("error")
    )
    return cases.where("error IS NOT NULL").groupBy("location_id", "lead_days").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count(F.when(F.col("error") > 0, 1)).alias("n_changed"),
        F.avg("error").alias("mean_abs_error"),
        F.max("error").alias("max_abs_error"),
    )
