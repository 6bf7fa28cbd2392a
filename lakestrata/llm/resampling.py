"""Importance resampling: draw the documents that read most like a target corpus.

Every run of one to three words falls into one of many buckets.  A bucket gains
the logarithm of how much more frequent it is in the target than in the
documents; a document's weight is the sum over its runs, looked up in one array
of gains.  Random noise on the weights makes the highest scores a random draw
in which likelier documents come more often.

The draw does not sort all documents.  A threshold on the stored scores is
found by bisection with exact counts, then one on the ids of tied documents;
only the rows beyond both are range-partitioned and ranked.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.batches import bytes_of, slices, stored

RUN_WORDS = 3
SHORT_WORD = 64
CUTS_PER_COUNT = 15
LAST_ID = 2**63 - 1

# Letters a to z, digits and all bytes of other alphabets are kept, A to Z lowered; the rest divides words.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in bytes(range(256)).lower())


@cache
def _shift_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a checksum becomes when up to ``SHORT_WORD`` more bytes follow.

    The checksum of joined strings is a linear function of the first one's,
    exclusive-or'd with the second one's: tables hold the function for each
    length and each byte of a checksum.  Also the part of the space before a
    word of each length.
    """
    shifts = np.zeros((SHORT_WORD + 1, 4, 256), np.uint32)
    spaces = np.zeros(SHORT_WORD, np.uint32)
    for length in range(SHORT_WORD + 1):
        zeros = bytes(length)
        plain = zlib.crc32(zeros)
        shifts[length] = [[zlib.crc32(zeros, value << 8 * place) ^ plain for value in range(256)] for place in range(4)]
        if length < SHORT_WORD:
            spaces[length] = zlib.crc32(zeros, zlib.crc32(b" ")) ^ plain
    return shifts, spaces


def run_checksums(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all runs of one to three words, joined by a space.

    Returns a row of checksums for each word (of the runs of one, two and three
    words that end in it), which of them exist, and the number of words of each text.
    """
    split = [text.translate(_WORD_BYTES).split() for text in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    words = [word for own in split for word in own]
    sums = np.zeros((len(words), RUN_WORDS), np.uint32)
    sums[:, 0] = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    place = np.arange(len(words)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    exists = place[:, None] >= np.arange(RUN_WORDS)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    shifts, spaces = _shift_tables()
    long = np.flatnonzero(lengths >= SHORT_WORD)
    short = np.minimum(lengths, SHORT_WORD - 1)[1:]
    for run in range(1, RUN_WORDS):
        before = sums[:-1, run - 1]
        moved = sums[1:, 0] ^ spaces[short]
        for byte in range(4):
            moved ^= shifts[short + 1, byte, before >> np.uint32(8 * byte) & np.uint32(255)]
        sums[1:, run] = moved
        for i in long[long > 0].tolist():
            sums[i, run] = zlib.crc32(b" " + words[i], int(sums[i - 1, run - 1]))
    return sums, exists, n_words


def bucket_counts(docs: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def counted(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            sums, exists, _ = run_checksums(bytes_of(batch))
            totals += np.bincount(sums[exists] % np.uint32(buckets), minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["bucket", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row a bucket
        found[bucket] = n
    return found


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the source, rounded down."""
    all_target, all_source, n = int(target.sum()), int(source.sum()), len(source)
    ratios = [(t + 1) * (all_source + n) / ((s + 1) * (all_target + n)) for t, s in zip(target.tolist(), source.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def noise(seed: int, key) -> int:
    """Standard Gumbel noise in thousandths, from the SHA-256 of ``seed:key``."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, buckets: int = 10_000
) -> DataFrame:
    """Id, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight with noise) of every row.

    ``target`` has its texts in ``text``.  Null and empty texts weigh 0.
    """
    gains = bucket_gains(bucket_counts(target, "text", buckets), bucket_counts(docs, text_col, buckets))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scored(batches):
        for batch in slices(batches):
            sums, exists, n_words = run_checksums(bytes_of(batch))
            weights = np.where(exists, gains[sums % np.uint32(buckets)], 0).sum(axis=1)
            ends = np.cumsum(n_words)
            total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[ends], prepend=0)
            weight = total(weights)
            noises = np.array([noise(seed, key) for key in batch.column("id").to_pylist()], np.int64)
            columns = [n_words, total(exists.sum(axis=1)), weight, weight + noises]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, columns)], ["id", "n_words", "n_features", "weight", "score"]
            )

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, n_features long, weight long, score long"
    return rows.mapInArrow(scored, schema).withColumnRenamed("id", id_col)


def least_reaching(rows: DataFrame, value: Column, wanted: int) -> int:
    """The smallest number that at least ``wanted`` rows do not exceed in ``value``.

    Bisection over the range of values; each job counts exactly at several
    cuts at once, which does the work of four halvings.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = max(1, (high - low) // (CUTS_PER_COUNT + 1))
        cuts = [cut for cut in range(low, high, step)][: CUTS_PER_COUNT + 1]
        counts = rows.agg(*(F.count_if(value <= cut) for cut in cuts)).first()
        enough = [cut for cut, count in zip(cuts, counts) if count >= wanted]
        short = [cut for cut, count in zip(cuts, counts) if count < wanted]
        low, high = (short[-1] + 1 if short else low), (enough[0] if enough else high)
    return low


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    buckets: int = 10_000,
) -> DataFrame:
    """The scores of :func:`score_documents` and the ``rank`` of each drawn row, from 1.

    Drawn are ``percent`` of 100 of the rows with at least ``min_words`` words,
    those of the highest scores; ties go to the smaller id, rows without an id
    come last.  Ids are whole numbers.  Rows not drawn have no rank.  With
    nothing to draw from, no row has one.
    """
    scored = stored(score_documents(docs, target, id_col, text_col, seed, buckets), "scores")
    fit = scored.where(F.col("n_words") >= min_words)
    wanted = percent * fit.count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    below, key = -F.col("score"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    cut = least_reaching(fit, below, wanted)
    tied = fit.where(below == cut)
    last = least_reaching(tied, key, wanted - fit.where(below < cut).count())
    chosen = (F.col("n_words") >= min_words) & ((below < cut) | (below == cut) & (key <= last))

    # A row's number within its range, in order; ranges are in order themselves.
    dealt = scored.where(chosen).repartitionByRange(below, key).sortWithinPartitions(below, key)
    dealt = stored(dealt.withColumn("at", F.monotonically_increasing_id()), "drawn")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dealt.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))  # one row a range
    rank = F.col("before") + place + 1
    # Rows that repeat the last drawn id may exceed the number wanted.
    ranked = dealt.join(starts, part == F.col("part")).select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(scored.where(~chosen), allowMissingColumns=True)
