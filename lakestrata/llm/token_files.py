"""Token ids in binary shards with a minimal perfect hash index.

Documents are stored in ascending order of their key.  A shard holds the raw
ids of consecutive documents as one little-endian payload, and an index that
maps a key to its place without storing the keys in a search structure: a
minimal perfect hash gives each key a slot, a stored fingerprint tells foreign
keys apart, and the slot's offset leads into the payload.

Shards are rows of a Parquet folder, so that Spark's committer makes the
output of lost or repeated tasks safe and any store that Spark writes to works:

| column | content |
| --- | --- |
| shard, part | order of the shards; a large shard has several parts |
| first_key, last_key | range of keys, for pruning |
| n_docs, n_tokens | counts |
| width | bytes of an id in the payload, 2 or 4 |
| keys | int64 keys in order |
| ends | int64 end of each document in the payload, in ids |
| levels, bits | the perfect hash: bits of each level, and the bit arrays |
| prints, slots | uint32 fingerprint and document number of each slot |
| payload | the ids |
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.llm.batches import slices, texts_of
from lakestrata.llm.bpe import BytePairCodec, byte_letters, vocabulary_path

NO_KEY = np.iinfo(np.int64).min
DOCS_PER_SHARD = 2_000
PART_TOKENS = 4_000_000
SCHEMA = (
    "shard long, part int, first_key long, last_key long, n_docs long, n_tokens long, width int, "
    "keys binary, ends binary, levels array<int>, bits binary, prints binary, slots binary, payload binary"
)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well mixed 64-bit hashes of int64 keys."""
    x = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash: different keys get the slots 0 to n - 1.

    Each level is a bit array; a key that falls on a bit alone owns it, the
    others try the next level.  A key's slot is the rank of its bit.
    """

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.starts = np.concatenate(([0], np.cumsum(levels))).astype(np.int64)
        self.ranks = np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, arrays = [], []
        while len(keys):
            size = 2 * len(keys)
            at = mixed(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(size)
            arrays.append(alone)
            keys = keys[~alone[at]]
        return cls(levels, np.concatenate(arrays) if arrays else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that are not in the set."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.levels):
            at = (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + self.starts[level]
            own = self.bits[at]
            found[open_[own]] = self.ranks[at[own]]
            open_ = open_[~own]
        return found


def pack(shard: int, part: int, keys: np.ndarray, lengths: np.ndarray, ids: bytes, width: int) -> dict:
    """One row of the files from documents in key order."""
    different, first = np.unique(keys, return_index=True)
    index = PerfectHash.build(different)
    slots = index.slots(different)
    prints, documents = np.zeros(len(slots), "<u4"), np.zeros(len(slots), "<u4")
    prints[slots] = mixed(different, 99) >> np.uint64(32)
    documents[slots] = first
    return {
        "shard": shard, "part": part, "first_key": int(keys[0]), "last_key": int(keys[-1]),
        "n_docs": len(keys), "n_tokens": int(lengths.sum()), "width": width,
        "keys": keys.astype("<i8").tobytes(), "ends": np.cumsum(lengths).astype("<i8").tobytes(),
        "levels": index.levels, "bits": np.packbits(index.bits).tobytes(),
        "prints": prints.tobytes(), "slots": documents.tobytes(), "payload": ids,
    }


class Shard:
    """Keyed access to one row of the files."""

    def __init__(self, row: dict):
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.prints, self.documents = np.frombuffer(row["prints"], "<u4"), np.frombuffer(row["slots"], "<u4")
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["levels"])).astype(bool)
        self.index = PerfectHash(row["levels"], bits)
        self.payload = np.frombuffer(row["payload"], f"<u{row['width']}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The document number of each key, -1 if the shard does not hold it."""
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == mixed(keys[known], 99) >> np.uint64(32)
        return np.where(known, self.documents.astype(np.int64)[slots] if len(self.documents) else -1, -1)

    def ids(self, document: int) -> np.ndarray:
        """The ids of a document, by its number in the shard."""
        return self.payload[self.ends[document - 1] if document else 0 : self.ends[document]]


class LibraryCodec(BytePairCodec):
    """Splits texts and keeps encoded words as its base does; the tokenizers library merges new words."""

    def __init__(self, path: str):
        super().__init__(path)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path).model
        letters = sorted(byte_letters().items(), key=lambda pair: pair[1])
        self.letters = np.array([ord(letter) for letter, _ in letters], "<u4")

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        tokenize = self.model.tokenize
        letters = self.letters[np.frombuffer(b"".join(words), np.uint8)].tobytes().decode("utf-32-le")
        ids, cuts, start = array("i"), [0], 0
        for end in accumulate(map(len, words)):
            ids.extend([token.id for token in tokenize(letters[start:end])])
            cuts.append(4 * len(ids))
            start = end
        flat = ids.tobytes()
        return [flat[start:end] for start, end in zip(cuts, cuts[1:])]


@cache
def library_codec(path: str) -> LibraryCodec:
    """The codec of a vocabulary file, kept for all tasks of a Python process."""
    return LibraryCodec(path)


def write_token_files(
    docs: DataFrame, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> None:
    """Encode every whole text, append ``end_id`` and write the shards to a new folder.

    Keys are whole numbers.  A null text is empty; rows that repeat a key are
    all stored, next to each other, and keyed access finds the first; rows
    without a key come first, under the smallest long.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_KEY))).alias("key"), F.col(text_col).alias("text"))
    # Shards are ranges of keys of about equal row counts, found from the keys alone.
    n_shards = max(1, -(-rows.count() // DOCS_PER_SHARD))
    cuts = [i / n_shards for i in range(1, n_shards)]
    accuracy = F.lit(max(10_000, 20 * n_shards))
    bounds = np.array((cuts and rows.select(F.percentile_approx("key", cuts, accuracy)).first()[0]) or [], np.int64)

    def encoded(batches) -> Iterator[pa.RecordBatch]:
        codec = library_codec(vocabulary_path(folder))
        kind = "<u2" if max(codec.size, end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], kind).tobytes()
        for batch in slices(batches):
            ids = [found.astype(kind).tobytes() + end for found in codec.encode(texts_of(batch))]
            shards = np.searchsorted(bounds, batch.column("key").to_numpy(), side="left")
            width = np.full(len(ids), int(kind[-1]), np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards.astype(np.int64)), batch.column("key"), pa.array(width), pa.array(ids, pa.binary())],
                ["shard", "key", "width", "ids"],
            )

    def packed(batches) -> Iterator[pa.RecordBatch]:
        schema = None
        shard, part, width, keys, ids, tokens = None, 0, 0, [], [], 0

        def row() -> pa.RecordBatch:
            lengths = np.array([len(x) // width for x in ids], np.int64)
            return pa.RecordBatch.from_pylist([pack(shard, part, np.array(keys, np.int64), lengths, b"".join(ids), width)], schema)

        schema = pa.schema(
            [("shard", pa.int64()), ("part", pa.int32())]
            + [(name, pa.int64()) for name in ("first_key", "last_key", "n_docs", "n_tokens")]
            + [("width", pa.int32()), ("keys", pa.binary()), ("ends", pa.binary()), ("levels", pa.list_(pa.int32()))]
            + [(name, pa.binary()) for name in ("bits", "prints", "slots", "payload")]
        )
        for batch in slices(batches, "ids"):
            for own, key, own_width, found in zip(*(batch.column(name).to_pylist() for name in ("shard", "key", "width", "ids"))):
                if keys and (own != shard or tokens > PART_TOKENS and key != keys[-1]):
                    yield row()
                    part = part + 1 if own == shard else 0
                    keys, ids, tokens = [], [], 0
                shard, width = own, own_width
                keys.append(key)
                ids.append(found)
                tokens += len(found) // width
        if keys:
            yield row()

    dealt = rows.mapInArrow(encoded, "shard long, key long, width int, ids binary").repartition("shard")
    dealt.sortWithinPartitions("shard", "key").mapInArrow(packed, SCHEMA).write.parquet(path)


def shard_starts(files: DataFrame) -> DataFrame:
    """``shard``, ``part`` and ``before``, the number of ids in all earlier shards.

    Sums run within blocks of shards, and over the totals of the blocks.
    """
    sizes = files.select("shard", "part", "n_tokens", F.floor(F.col("shard") / 1000).alias("block"))
    blocks = sizes.groupBy("block").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("block").orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return sizes.withColumn("before", before).join(blocks, "block").select("shard", "part", (F.col("before") + F.col("earlier")).alias("before"))


def read_token_files(spark: SparkSession, path: str, describe, schema: str) -> DataFrame:
    """Read all documents back through the index, in key order within a shard.

    ``describe`` turns the ids of a document into a tuple for the columns of
    ``schema``; they follow ``key``, ``start`` and ``n_tokens``.
    """
    files = spark.read.parquet(path)

    def opened(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                # A key's repeats follow its first row.
                numbers = shard.find(shard.keys)
                repeats = np.arange(len(numbers)) - np.searchsorted(shard.keys, shard.keys)
                numbers = numbers + repeats
                lengths = np.diff(shard.ends, prepend=0)[numbers]
                more = list(zip(*(describe(shard.ids(number)) for number in numbers)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(numbers), row["shard"])),
                        pa.array(np.full(len(numbers), row["part"], np.int32)),
                        pa.array(shard.keys),
                        pa.array(shard.ends[numbers] - lengths),
                        pa.array(lengths),
                        *map(pa.array, more),
                    ],
                    names,
                )

    wanted = f"shard long, part int, key long, at long, n_tokens long, {schema}"
    names = [column.strip().split(" ")[0] for column in wanted.split(",")]
    rows = files.mapInArrow(opened, wanted).join(shard_starts(files), ["shard", "part"])
    return rows.select("key", (F.col("before") + F.col("at")).alias("start"), "n_tokens", *names[5:])


def find_tokens(spark: SparkSession, path: str, keys: list[int]) -> dict[int, list[int]]:
    """The ids of a few documents; only shards whose key range holds one of them are read."""
    if not keys:
        return {}
    near = F.lit(False)
    for key in keys:
        near |= F.lit(key).between(F.col("first_key"), F.col("last_key"))
    found: dict[int, list[int]] = {}
    for row in spark.read.parquet(path).where(near).toLocalIterator():
        shard = Shard(row.asDict())
        for key, number in zip(keys, shard.find(np.array(keys, np.int64)).tolist()):
            if number >= 0 and shard.keys[number] == key:
                found.setdefault(key, shard.ids(number).tolist())
    return found
