"""Arrow batches in bounded slices, and tables stored between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakestrata.session import scratch_path

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes (or one row) in each piece."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def bytes_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of the texts of a batch, null as empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def without_clashes(docs: DataFrame, working: tuple[str, ...], run: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``run``, which adds and drops the ``working`` columns, while columns of these names have others."""
    names = {name: f"{name} of the input" for name in docs.columns if name.lower() in working}
    return run(docs.withColumnsRenamed(names)).withColumnsRenamed({own: name for name, own in names.items()})


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back: it is computed once."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(df: DataFrame, column: str, decide: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """Rows whose text ``decide`` marks True, all columns unchanged, without a shuffle."""

    def filtered(batches):
        for batch in slices(batches, column):
            yield batch.filter(pa.array(decide(texts_of(batch, column)), pa.bool_()))

    return df.mapInArrow(filtered, df.schema)
