"""Command-line entry points for the scheduled jobs.

``python -m lakestrata.plans.jobs <job> ...`` (or ``spark-submit`` with the
package on ``--py-files``):

* ``daily_run --tables DIR --root ROOT --run_date D``: land that day's pages
  under ``ROOT/bronze/feed``, rebuild ``ROOT/silver`` and ``ROOT/gold``.
* ``backfill --tables DIR --dest ROOT --asset_class stock|crypto
  [--start D --end D] [--rerun]``: land hourly bars as one CSV per
  (symbol, run date), skipping pairs already landed unless ``--rerun``; a
  rerun replaces only the partitions of its range.
* ``weather_snapshots --tables DIR --dest ROOT [--first D --last D]``: land
  the weekly raw, temperature and condition views.

``DIR`` is a folder of raw tables stored as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lakestrata.operators import schedule
from lakestrata.plans import feed_reports, market_reports, weather_reports
from lakestrata.plans import posts as pipeline

_PLANS = {"stock": market_reports.STOCKS, "crypto": market_reports.CRYPTO}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Scheduled lakehouse jobs")
    jobs = parser.add_subparsers(dest="job", required=True)

    daily = jobs.add_parser("daily_run", help="land one day's pages, rebuild silver and gold")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--root", required=True)
    daily.add_argument("--run_date", required=True)
    daily.add_argument("--format", default="parquet")
    daily.add_argument("--search_terms", nargs="+", help="land only these terms (default: all)")

    backfill = jobs.add_parser("backfill", help="land hourly bars per symbol and run date")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--dest", required=True)
    backfill.add_argument("--asset_class", choices=sorted(_PLANS), required=True)
    backfill.add_argument("--start")
    backfill.add_argument("--end")
    backfill.add_argument(
        "--rerun", action="store_true", help="land every pair in range again, even if already landed"
    )

    weather = jobs.add_parser("weather_snapshots", help="land weekly weather views")
    weather.add_argument("--tables", required=True)
    weather.add_argument("--dest", required=True)
    weather.add_argument("--first", default=weather_reports.FIRST_MONDAY)
    weather.add_argument("--last", default=weather_reports.LAST_MONDAY)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one parsed job in a session."""
    if args.job == "daily_run":
        pages = feed_reports.feed_pages(spark, args.tables)
        pipeline.posts_daily_run(spark, pages, args.root, args.run_date, args.format, args.search_terms)
    elif args.job == "backfill":
        asset_class, weekdays, start, end = _PLANS[args.asset_class]
        plan = (asset_class, weekdays, args.start or start, args.end or end)
        rows = market_reports.scheduled_bars(spark, args.tables, plan)
        if args.rerun:
            schedule.replace_run_dates(spark, rows, args.dest, plan[2], plan[3])
        else:
            schedule.land_by_symbol_day(spark, rows, args.dest)
    else:
        snap = weather_reports.snapshots(spark, args.tables, args.first, args.last)
        weather_reports.land_snapshot_views(snap, args.dest)


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    run(SparkSession.builder.getOrCreate(), args)


if __name__ == "__main__":
    main()
