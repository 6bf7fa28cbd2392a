"""Weather jobs and reports, each a function of (spark, tables_dir).

Provider rows come from ``weather_daily.parquet``.  The weekly job lands,
for each Monday, that day and the seven after it (so consecutive
snapshots share a Monday) as raw, temperature and condition CSV views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructField, StructType

from lakestrata import sinks
from lakestrata.functions.dates import lit_date
from lakestrata.operators import schedule, weather
from lakestrata.session import read_table, scratch_path

FIRST_MONDAY = "2024-01-01"
LAST_MONDAY = "2024-03-25"


def _weather(spark, tables_dir):
    return read_table(spark, tables_dir, "weather_daily")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each (location, day)."""
    return weather.current_versions(_weather(spark, tables_dir))


def snapshots(spark: SparkSession, tables_dir: str, first=FIRST_MONDAY, last=LAST_MONDAY) -> DataFrame:
    """Week-ahead snapshot rows of current versions for every Monday in range."""
    return weather.weekly_snapshots(current(spark, tables_dir), first, last)


SNAPSHOT_COLUMNS = [
    "location_id", "snapshot_date", "datetime", "row_index", "location",
    "tempmin", "temp", "tempmax", "description", "icon",
]


def land_snapshot_views(snap: DataFrame, root: str) -> None:
    """Write raw, temperature and condition CSV views under each snapshot date.

    Each view has a header and the row index first; a rerun replaces only
    the snapshot dates it writes.  Arrays are written as comma-joined text.
    """
    snap = snap.persist()
    try:
        raw_cols = [
            F.array_join("preciptype", ",").alias("preciptype") if c == "preciptype" else F.col(c)
            for c in weather.PROVIDER_COLUMNS
            if c != "location_id"
        ]
        views = {
            "raw": raw_cols,
            "temperatures": ["datetime", "tempmin", "temp", "tempmax"],
            "conditions": ["datetime", "description", "icon"],
        }
        for name, cols in views.items():
            frame = snap.select("snapshot_date", "location_id", "row_index", *cols)
            # Gathered by date, a date with many locations in several files.
            sinks.replace_partitions(
                frame.hint("rebalance", F.col("snapshot_date")),
                f"{root.rstrip('/')}/{name}",
                ["snapshot_date"],
                "csv",
                one_file_per_partition=False,
                header="true",
                **sinks.CSV_WRITE_OPTIONS,
            )
    finally:
        snap.unpersist()


def weather_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the three weekly views; return the snapshot rows."""
    snap = snapshots(spark, tables_dir)
    land_snapshot_views(snap, scratch_path(spark, "weather"))
    return snap.select(*SNAPSHOT_COLUMNS)


TEMPERATURE_VIEW = StructType(
    [
        StructField("location_id", LongType()),
        StructField("snapshot_date", DateType()),
        StructField("datetime", DateType()),
        StructField("row_index", IntegerType()),
        StructField("tempmin", DoubleType()),
        StructField("temp", DoubleType()),
        StructField("tempmax", DoubleType()),
    ]
)


def read_temperature_view(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed temperature view back; ``snapshot_date`` comes from the folders."""
    raw = spark.read.option("header", "true").option("inferSchema", "true").csv(f"{root.rstrip('/')}/temperatures")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TEMPERATURE_VIEW.fields])


def read_weather_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the weekly views, then read the temperature view back from its CSV folders."""
    root = scratch_path(spark, "weather")
    land_snapshot_views(snapshots(spark, tables_dir), root)
    return read_temperature_view(spark, root)


def forecast_range(spark: SparkSession, tables_dir: str, location_id: int | None = None, d: str = "2024-02-05"):
    """One location's current rows from ``d`` through ``d + 7``.

    Default location: the smallest location id.
    """
    rows = _weather(spark, tables_dir)
    if location_id is None:
        location_id = rows.agg(F.min("location_id")).first()[0]
    day = lit_date(d)
    chosen = rows.where(
        (F.col("location_id") == F.lit(location_id))
        & (F.col("datetime") >= day)
        & (F.col("datetime") <= F.date_add(day, 7))
    )
    return weather.current_versions(chosen)


def assign_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather row tagged with each weekly window that covers it."""
    rows = _weather(spark, tables_dir).select("location_id", "datetime", "fetched_at")
    return weather.assign_snapshots(rows, FIRST_MONDAY, LAST_MONDAY)


def interval_calendar(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = "2023-12-25",
    end: str | None = "2024-04-01",
    weekdays=schedule.MONDAYS,
) -> DataFrame:
    """Schedule dates with the next schedule date as interval end.

    A missing bound defaults to the earliest or latest weather day.
    """
    span = _weather(spark, tables_dir).agg(F.min("datetime").alias("lo"), F.max("datetime").alias("hi"))
    if start is not None:
        span = span.withColumn("lo", lit_date(start))
    if end is not None:
        span = span.withColumn("hi", lit_date(end))
    return schedule.interval_calendar(span, weekdays)


def validate_weather(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write rows failing a temperature rule to quarantine; return them."""
    dest = dest or scratch_path(spark, "weather-checks")
    rows = _weather(spark, tables_dir)
    bad = rows.withColumn("reason", weather.weather_failure_reason(rows)).where(F.col("reason").isNotNull())
    sinks.overwrite(bad.select("location_id", "datetime", "fetched_at", "reason"), f"{dest}/quarantine")
    return spark.read.parquet(f"{dest}/quarantine")


def weekly_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly temperature and precipitation per location."""
    return weather.weekly_summary(current(spark, tables_dir))


def condition_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Icon frequency per location."""
    return weather.condition_frequency(current(spark, tables_dir))


def weather_forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days re-fetched with different values and the move of the mean temperature."""
    return weather.forecast_revisions(_weather(spark, tables_dir))


def forecast_error_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the week-ahead snapshots were off, per location and days ahead."""
    return weather.forecast_error_by_lead(_weather(spark, tables_dir), FIRST_MONDAY, LAST_MONDAY)
