"""Reports of the corpus operators over a folder of tables.

Each takes a session and a folder that holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet, and covers every row of its table.
"""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import (
    bpe,
    contamination,
    exact_copies,
    fill_in_middle,
    language,
    near_copies,
    page_text,
    repeated_bytes,
    repeated_words,
    resampling,
    token_files,
    toxicity,
    vector_copies,
)
from lakestrata.llm.batches import slices, texts_of
from lakestrata.session import read_table, scratch_path


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text, decode the ids again, and report both as digests.

    ``ids_sha256`` is the digest of the decimal ids joined by commas,
    ``decoded_sha256`` that of the decoded text.
    """

    def digests(batches):
        codec = bpe.codec(bpe.vocabulary_path())
        decimals = [str(i).encode() for i in range(codec.size)]
        for batch in slices(batches):
            lengths, ids_digests, text_digests = [], [], []
            for ids in codec.encode(texts_of(batch)):
                ids = ids.tolist()
                lengths.append(len(ids))
                ids_digests.append(hashlib.sha256(b",".join(map(decimals.__getitem__, ids))).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(ids_digests), pa.array(text_digests)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the row that stays of its group of equal texts."""
    return exact_copies.exact_copies(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat 13-word passages of the benchmark."""
    found = contamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(~held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    found = toxicity.score_toxicity(docs, lexicon)
    predicted = (F.col("score") >= toxicity.CUT).cast("int")
    return found.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = page_text.extract_main_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: 4-word shingles, at most 4 different bits."""
    found = near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to binary shards and report what the files hold.

    ``start`` counts the ids of all documents before, ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit numbers.
    """
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path)
    found = token_files.read_token_files(spark, path, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")
    return found.withColumnRenamed("key", "doc_id")


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its words that repeat 20-word windows of earlier text."""
    found = repeated_words.remove_repeated_words(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that occur more than once."""
    found = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by cosines of at least 0.9; the smallest id of each is kept."""
    found = vector_copies.vector_links(read_table(spark, tables_dir, "embeddings"), cosine=0.9)
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by its likeness to the benchmark texts, and draw a twentieth of those with 20 words."""
    found = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange half of the documents for filling in the middle, and restore them again.

    Both texts are reported as digests.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = fill_in_middle.fill_in_middle(docs)
    original = fill_in_middle.restored(F.col("rearranged"), F.col("form"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("rearranged", 256).alias("output_sha256"),
        F.sha2(original, 256).alias("restored_sha256"),
    )
