"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes a session, the documents its predecessor kept and the folder
of tables, and returns a frame that is stored before the next stage reads it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.llm import bpe, contamination, exact_copies, language, near_copies
from lakestrata.llm.batches import stored
from lakestrata.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose text is in no language that the labelled documents teach."""
    return language.keep_identified(docs, language.learn_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of each group of texts that differ in white space only."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints at most 4 bits apart."""
    return near_copies.drop_near_copies(docs, shingle=4, distance=4)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents of which a twentieth or more repeats passages of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
