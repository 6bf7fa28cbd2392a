"""Exact distinct authors of any range of dates from small stored summaries.

Every author gets a number once.  A date's authors are then a set of bits, kept
in buckets of 32,768 numbers, and the authors of a range are the union of its
dates' sets: one ``or`` over a few kilobytes a date and bucket, however many
posts the authors wrote.  Sketches answer such questions roughly; bits stay
exact and can be merged just as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.session import checkpoint
from lakestrata.streaming.batch_table import BatchTable


def numbered(rows: DataFrame, first: int = 0, name: str = "number") -> DataFrame:
    """Number rows from ``first`` on without gaps, in no set order.

    Rows count within their partition; only the partitions' sizes are summed up in one place.
    """
    placed = checkpoint(rows.withColumn("_at", F.monotonically_increasing_id()))
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).count()
    earlier = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_before"))
    found = placed.join(F.broadcast(starts), part == F.col("_part"))  # one row a partition
    return found.select(*rows.columns, (F.col("_before") + place + first).alias(name))


class AuthorDays:
    """Stored author sets per creation date below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.authors = BatchTable(spark, f"{root.rstrip('/')}/authors")
        self.days = BatchTable(spark, f"{root.rstrip('/')}/days", ("created_date",))

    def add(self, posts: DataFrame, load: int) -> None:
        """Add the authors of new posts (``created_date``, ``author_id``) to their dates.

        ``load`` numbers the loads from 0; a load that runs again replaces
        itself.  Posts without a date or author are left out.  Repeated posts
        change nothing.
        """
        pairs = checkpoint(posts.select("created_date", "author_id").dropna().distinct())
        new, known = pairs.select("author_id").distinct(), self.authors.read(until=load - 1)
        first = 0
        if known is not None:
            new = new.join(known, "author_id", "left_anti")
            first = known.agg(F.max("number")).first()[0]
            first = 0 if first is None else first + 1
        self.authors.write(numbered(new, first), load)
        placed = pairs.join(self.authors.read(until=load), "author_id")
        bucket = F.bitmap_bucket_number("number").alias("bucket")
        self.days.write(
            placed.groupBy("created_date", bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("authors")), load
        )

    def count(self, ranges: DataFrame) -> DataFrame:
        """Add ``n_authors`` to ranges with a ``first_day`` and ``last_day``, both included."""
        stored = self.days.read()
        if stored is None:
            return ranges.withColumn("n_authors", F.lit(0).cast("long"))
        keys = ranges.columns
        dates = ranges.select("*", F.explode(F.sequence("first_day", "last_day")).alias("created_date"))
        union = dates.join(stored, "created_date").groupBy(*keys, "bucket").agg(F.bitmap_or_agg("authors").alias("authors"))
        counts = union.groupBy(*keys).agg(F.sum(F.bitmap_count("authors")).alias("n_authors"))
        return ranges.join(counts, keys, "left").withColumn("n_authors", F.coalesce("n_authors", F.lit(0).cast("long")))

    def compact(self) -> None:
        """Merge the files of many loads."""
        self.authors.compact()
        self.days.compact(lambda rows: rows.groupBy("created_date", "bucket").agg(F.bitmap_or_agg("authors").alias("authors")))
