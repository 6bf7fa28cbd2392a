"""Tag rows with every time window that covers them, for windows of any length and overlap.

A comparison of times alone would compare each row with each window.  Here
windows are sorted into scales by their length: a window of the scale ``s`` is
longer than half of ``2**s`` and touches at most two of the bins of that width.
A row lies in one bin of each scale that occurs, so rows and windows meet by an
equal scale and bin, and only those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def _number(df: DataFrame, name: str) -> Column:
    """Dates as days and times as microseconds."""
    kind = df.schema[name].dataType
    if isinstance(kind, DateType):
        return F.unix_date(name).cast("long")
    return F.unix_micros(F.col(name).cast("timestamp")) if isinstance(kind, (TimestampType, TimestampNTZType)) else F.col(name).cast("long")


def assign_windows(rows: DataFrame, windows: DataFrame, at: str, first: str, last: str) -> DataFrame:
    """Each row with each window from ``first`` to ``last``, both included, that holds its ``at``.

    All three columns are dates, times or whole numbers, of the same kind.
    Repeated rows and windows are each kept.  Rows in no window, rows without a
    time and windows that end before they begin or lack an end give nothing.
    The two frames must not share column names.
    """
    start, end = _number(windows, first), _number(windows, last)
    # The scale is the number of binary digits of the length, one day or microsecond counting as 0.
    digits = F.when(end > start, F.length(F.bin(end - start))).otherwise(0)
    binned = windows.where(start <= end).withColumn("_scale", digits)
    low, high = (F.call_function("shiftright", bound, F.col("_scale")) for bound in (start, end))
    bins = F.when(low == high, F.array(low)).otherwise(F.array(low, high))
    binned = binned.withColumn("_bin", F.explode(bins))
    scales = [row[0] for row in binned.select("_scale").distinct().collect()]  # at most 64
    places = F.array(*[F.struct(F.lit(s).alias("_scale"), F.shiftright(_number(rows, at), s).alias("_bin")) for s in scales])
    if not scales:
        places = F.array().cast("array<struct<_scale:int,_bin:bigint>>")
    placed = rows.where(F.col(at).isNotNull()).select("*", F.inline(places))
    met = placed.join(binned, ["_scale", "_bin"]).where(F.col(at).between(F.col(first), F.col(last)))
    return met.select(*rows.columns, *windows.columns)
