"""Readers for landed search pages (bronze)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.schemas import LANDED_PAGE


def read_pages(
    spark: SparkSession,
    path: str,
    fmt: str = "json",
    schema=None,
    infer: bool = False,
) -> DataFrame:
    """Read landed pages from a path in the given format.

    By default the declared page schema is used, so the scan reads only the
    declared fields and a folder without any ``data`` still gives typed
    empty results.  ``infer=True`` falls back to schema inference (one extra
    pass over JSON), which keeps provider fields the declared schema lacks.
    Landed JSON folders named ``extract_date=...`` give that column back by
    partition discovery.
    """
    reader = spark.read.format(fmt)
    if not infer:
        reader = reader.schema(schema or LANDED_PAGE)
    return reader.load(path)
