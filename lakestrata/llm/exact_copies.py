"""Exact copies by progressive refinement, in DataFrame operations only.

Texts are compared without white space.  Rows are grouped by size, then within
shared sizes by a hash of the first characters, and only rows that still share
a group are grouped by the digest of the whole content.  A row that is alone
in its size or prefix group never takes part in a later, wider shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import stored, without_clashes

PARTS = 32
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """A text without its ASCII white space; null gives an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _sharing(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that share ``keys`` with another row.

    Each group is dealt in several parts, with a copy of its one row in the
    list of groups for each, so that no task gets a very large group whole.
    """
    groups = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    groups = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parted = rows.withColumn("_part", F.pmod(F.xxhash64("_id", "text_sha256"), F.lit(PARTS)).cast("int"))
    return parted.join(groups, [*keys, "_part"], "left_semi").drop("_part")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 200) -> DataFrame:
    """Group equal texts and choose the row that stays.

    Returns one row per input row: the id, ``keep_id`` (the row with the
    longest original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the compared text.  Null and empty texts are one group.
    Rows that repeat an id and text are copies of each other and all carry
    that id as ``keep_id``; a null id sorts before all others.
    """
    content = without_white_space(F.col("_text"))
    # The digest of every row is part of the result, so each text is read once, here.
    rows = stored(
        docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .select("_id", F.length("_text").alias("_chars"), content.alias("_content"))
        .select(
            "_id",
            "_chars",
            F.octet_length("_content").alias("_size"),
            F.xxhash64(F.substring("_content", 1, prefix)).alias("_head"),
            F.sha2(F.col("_content"), 256).alias("text_sha256"),
        ),
        "copies",
    )
    same_head = _sharing(_sharing(rows, ["_size"]), ["_size", "_head"])
    groups = (
        same_head.groupBy("text_sha256")
        .agg(F.count("*").alias("_n"), F.min(F.struct(-F.col("_chars"), F.col("_id"))).alias("_best"))
        .where("_n > 1")
        .select("text_sha256", "_n", F.col("_best._id").alias("_keep"), F.lit(True).alias("_shared"))
    )
    joined = rows.join(groups.repartition(F.rand(7)), "text_sha256", "left")
    keep = F.when(F.col("_shared"), F.col("_keep")).otherwise(F.col("_id"))
    return joined.select(
        F.col("_id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def _row_key(row_id: Column, digest: Column) -> Column:
    return F.concat_ws(":", row_id.cast("string"), digest)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all columns of ``docs``.

    Rows that repeat an id and text leave one row; if such rows differ in
    white space, any of them.
    """
    found = exact_copies(docs, id_col, text_col).where("kept")
    keep = found.select(_row_key(F.col(id_col), F.col("text_sha256")).alias("_row_key"))
    digest = F.sha2(without_white_space(F.col(text_col)), 256)

    def kept(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_row_key", _row_key(F.col(id_col), digest))
        return keyed.join(keep, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")

    return without_clashes(docs, ("_row_key",), kept)
