"""Writers for path tables and landed folders.

Every path is a Hadoop-compatible URI; object stores are reached through
the caller's ``spark.hadoop.fs.*`` settings.  Partition replacement is
asked for per write (``partitionOverwriteMode=dynamic`` as a writer
option) so the session's settings are never changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# CSV options that keep text exactly: quotes are doubled, white space is not
# trimmed, a null is an empty unquoted field and an empty string is "".
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading back: quoted fields may span lines, and the null marker is a text
# that written data never holds, so an unquoted empty field is the only null.
CSV_READ_OPTIONS = dict(CSV_WRITE_OPTIONS, multiLine="true", nullValue="\u0000null\u0000", emptyValue="")


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole path table."""
    df.write.format(fmt).mode("overwrite").save(path)


def split_by_reason(df: DataFrame, path: str) -> DataFrame:
    """Write checked rows in one pass and return the stored rows that failed.

    Rows without a ``reason`` go to the partition ``layer=silver``, the others
    to ``layer=quarantine``.
    """
    layer = F.when(F.col("reason").isNull(), "silver").otherwise("quarantine")
    stored = df.withColumn("layer", layer)
    stored.write.mode("overwrite").partitionBy("layer").parquet(path)
    # The declared schema lets an input without rows be read back too.
    return df.sparkSession.read.schema(stored.schema).parquet(path).where(F.col("layer") == "quarantine")


def overwrite_single_file(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table with exactly one data file.

    ``repartition(1)`` rather than ``coalesce(1)``: the upstream aggregate
    keeps its parallelism and only the (small) result moves to one writer.
    Use it only for outputs known to be small, such as one row per day.
    """
    df.repartition(1).write.format(fmt).mode("overwrite").save(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    one_file_per_partition: bool = True,
    **options: str,
) -> None:
    """Write rows under their partition folders, replacing only those partitions.

    With ``one_file_per_partition`` (for small outputs such as bars or
    snapshot views) rows are first clustered by the partition columns into
    a fixed number of tasks, several times the cluster's parallelism, so
    each partition is one file and the many small files are written in
    parallel rather than by the few tasks adaptive execution would merge
    tiny shuffle partitions into.  Without it (for large outputs such as
    landed pages) there is no shuffle: every task writes its own rows into
    their partition folders.  Partitions not present in ``df`` stay.
    """
    if one_file_per_partition:
        tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(tasks, *partition_cols)
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*partition_cols)
        .save(path)
    )


def copy_refusing_existing(df: DataFrame, path: str, fmt: str) -> None:
    """Write to a new location; fail, leaving it untouched, if it exists."""
    df.write.format(fmt).mode("errorifexists").save(path)
