"""Session helpers: shared work folders and table locations.

Jobs that need to store an intermediate table (to cut lineage, to read a
table back in the format written, or to keep streaming progress) put it
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
A local session that has none gets one under its warehouse folder; on a
cluster that folder may be on one machine's disk, so it is refused there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint(df):
    """Cut a frame's lineage with a reliable checkpoint in the shared folder.

    Makes sure the session has its checkpoint folder first (see
    :func:`work_root`), then checkpoints eagerly; the data survives the
    loss of any executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
