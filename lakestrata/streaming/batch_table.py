"""Tables that a stream writes batch by batch, and their levelled compaction.

Each micro-batch writes its own folder below ``level=0``, named by its batch
id, so a batch that runs again after a failure replaces its own output.
Compaction merges all folders of the lower levels into one run of the next
level that has room; a level holds at most ``RUNS`` runs.  So a row is written
again only a few times however long the stream goes on, and the number of
files follows the amount of data and not the number of arrivals.

A run is named by the last batch id in it.  It counts from the moment Spark
has marked it as complete; folders of lower levels with the same or smaller
ids are then ignored, and emptied.  Whatever step a compaction stops at,
readers see each row once, and the next compaction carries on.  The same rule
makes a merged batch that the stream runs again harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
RUNS = 8
# Merged files of tables without partitions hold about this many bytes at least.
MERGED_BYTES = 8 << 20


class BatchTable:
    """One table of a stream below ``root``; ``partitions`` are the columns that split each folder."""

    def __init__(self, spark: SparkSession, root: str, partitions: tuple[str, ...] = ()):
        self.spark, self.root, self.partitions = spark, root.rstrip("/"), partitions

    def folder(self, batch_id: int, level: int = 0) -> str:
        return f"{self.root}/level={level}/{BATCH}={batch_id:012d}"

    def write(self, rows: DataFrame, batch_id: int, level: int = 0, gather: bool = True) -> None:
        """Store the rows of a batch, in few files for each partition.

        Without ``gather`` every task writes its own rows, which saves a
        shuffle where the rows come from files and need no order.
        """
        if gather:
            rows = rows.hint("rebalance", *map(F.col, self.partitions))
        rows.write.mode("overwrite").partitionBy(*self.partitions).parquet(self.folder(batch_id, level))

    def _complete(self) -> list[tuple[int, int]]:
        """Level and batch id of every complete folder."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        marks = hadoop.Path(f"{self.root}/level=*/{BATCH}=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        names = [str(status.getPath()).split("/")[-3:-1] for status in found]
        return [(int(level.split("=")[1]), int(batch.split("=")[1])) for level, batch in names]

    def runs(self) -> list[tuple[int, int]]:
        """Level and last batch id of the folders that make up the table, the highest level first."""
        live, merged = [], -1
        for level, batch_id in sorted(self._complete(), key=lambda run: (-run[0], run[1])):
            if live and level < live[-1][0]:
                merged = max(own for _, own in live)
            if batch_id > merged:
                live.append((level, batch_id))
        return live

    def read(self, until: int | None = None, below: int | None = None) -> DataFrame | None:
        """All rows, or those of batches up to ``until`` and levels ``below``; None if there are none.

        ``until`` may lie within a merged run only where the stream repeats its
        last batch; the run is then read whole, the batch being part of it.
        """
        chosen = [
            self.folder(own, level)
            for level, own in self.runs()
            if (until is None or level or own <= until) and (below is None or level < below)
        ]
        return self._load(chosen)

    def read_batch(self, batch_id: int) -> DataFrame | None:
        """The rows that a batch has just written, also where a merged run holds them already; None if there are none."""
        return self._load([self.folder(batch_id)])

    def _load(self, folders: list[str]) -> DataFrame | None:
        # Folders without rows have no schema to infer.
        filled = [path for path in folders if self._has_files(path)]
        return self.spark.read.option("basePath", self.root).parquet(*filled).drop("level", BATCH) if filled else None

    def _has_files(self, path: str) -> bool:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        status = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        return any(not file.getPath().getName().startswith(("_", ".")) for file in status)

    def _size(self, below: int) -> int:
        """Bytes of the runs of levels ``below``."""
        folders = [self.spark._jvm.org.apache.hadoop.fs.Path(self.folder(own, level)) for level, own in self.runs() if level < below]
        conf = self.spark._jsc.hadoopConfiguration()
        return sum(folder.getFileSystem(conf).getContentSummary(folder).getLength() for folder in folders)

    def n_files(self) -> int:
        """Number of data files of the table."""
        rows = self.read()
        return 0 if rows is None else len(rows.inputFiles())

    def compact(self, merge: Callable[[DataFrame], DataFrame] | None = None) -> tuple[int, int]:
        """Merge small runs; returns the number of files before and after.

        ``merge`` may combine rows, such as partial sums of one key.  Without
        it, files of a table without partitions are put together as they are,
        with no shuffle.  Run it between runs of the stream, not while a batch
        is being written.  A table of one merged run stays as it is.
        """
        live, before = self.runs(), self.n_files()
        if any(level == 0 for level, _ in live):
            target = 1
            while sum(level == target for level, _ in live) >= RUNS:
                target += 1
            rows = self.read(below=target)
            if rows is not None:
                gather = bool(merge or self.partitions)
                rows = merge(rows) if merge else rows
                if not gather:
                    rows = rows.coalesce(max(1, -(-self._size(target) // MERGED_BYTES)))
                self.write(rows, max(batch_id for _, batch_id in live), target, gather)
                nothing = self.spark.range(0).withColumn(BATCH, F.lit(0))
                for level in range(target):
                    nothing.write.mode("overwrite").partitionBy(BATCH).parquet(f"{self.root}/level={level}")
        return before, self.n_files()
