"""Near copies by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within ``2 r`` bits share a variant within ``r`` bits of each.
So every different fingerprint takes all its variants within half the radius,
and fingerprints that meet in a variant are linked.

A fingerprint has 2,081 variants within two bits; they are not shuffled one by
one.  Variants are dealt by a folded value of a few bits, and a fingerprint is
sent once to each folded value that its variants have.  The task of a folded
value forms the variants that fall there, sorts them and links what meets.
Close fingerprints differ in their folded values as well, so a large group of
near copies spreads over many tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import bytes_of, slices, stored
from lakestrata.operators.graph import component_labels

SEED = 42
BITS = 64
VARIANTS_AT_ONCE = 3_000_000
NO_ID = 1 << 62


def fingerprints(texts: list[bytes], shingle: int = 4) -> np.ndarray:
    """SimHash of each UTF-8 text over its shingles of lower-cased words, repeats included.

    A text of fewer words is one shingle; without words the fingerprint is 0.
    """
    hashed = xxhash.xxh64_intdigest
    hashes: list[int] = []
    counts = []
    for text in texts:
        words = text.lower().split()
        flat = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts, ends = (ends - sizes)[: max(1, len(words) - shingle + 1)].tolist(), ends[shingle - 1 :].tolist()
        if words and not ends:
            ends = [len(flat)]
        hashes += [hashed(flat[start:end], SEED) for start, end in zip(starts, ends)]
        counts.append(len(ends))
    found = np.zeros(len(texts), np.uint64)
    sizes = np.array(counts, np.int64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        firsts = (np.cumsum(sizes) - sizes)[filled]
        ones = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
        majority = 2 * ones > sizes[filled][:, None]
        found[filled] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return found


def fingerprint_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Id and ``fingerprint`` (the 64 bits as a long) of every row; null counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def signed(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            found = fingerprints(bytes_of(batch), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(signed, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def folded_errors(width: int, radius: int) -> dict[int, np.ndarray]:
    """All patterns of at most ``radius`` changed bits, by their folded value."""
    patterns = defaultdict(list)
    for changed in range(radius + 1):
        for places in combinations(range(BITS), changed):
            pattern = folded = 0
            for place in places:
                pattern |= 1 << place
                folded ^= 1 << place % width
            patterns[folded].append(pattern)
    return {folded: np.array(found, np.uint64) for folded, found in patterns.items()}


def _folded(fingerprint: Column, width: int) -> Column:
    """The exclusive or of a fingerprint's slices of ``width`` bits."""
    slices_of = [F.shiftrightunsigned(fingerprint, at) for at in range(0, BITS, width)]
    mixed = slices_of[0]
    for part in slices_of[1:]:
        mixed = mixed.bitwiseXOR(part)
    return mixed.bitwiseAND(F.lit((1 << width) - 1))


def _fold(values: np.ndarray, width: int) -> np.ndarray:
    mixed = np.zeros_like(values)
    for at in range(0, BITS, width):
        mixed ^= values >> np.uint64(at)
    return mixed & np.uint64((1 << width) - 1)


def roots_of(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' components."""
    roots = np.arange(n)
    while True:
        a, b = roots[left], roots[right]
        if (a == b).all():
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]


def meeting(values: np.ndarray, folded: int, width: int, errors: dict[int, np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (as positions) of different fingerprints that meet in a variant with this folded value.

    Of the fingerprints that share a variant, neighbours in order are paired,
    not all with all; each pair is verified by its bit distance.
    """
    kinds = _fold(values, width) ^ np.uint64(folded)
    members = [(np.flatnonzero(kinds == np.uint64(kind)), patterns) for kind, patterns in errors.items()]
    total = sum(len(own) * len(patterns) for own, patterns in members)
    passes = -(-total // VARIANTS_AT_ONCE)
    lefts, rights = [], []
    for turn in range(passes):
        variants, owners = [], []
        for own, patterns in members:
            formed = values[own][:, None] ^ patterns[None, :]
            owner = np.broadcast_to(own[:, None], formed.shape)
            if passes > 1:  # each pass takes the variants of one remainder, so that memory stays bounded
                now = (formed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(passes) == np.uint64(turn)
                variants.append(formed[now])
                owners.append(owner[now])
            else:
                variants.append(formed.ravel())
                owners.append(owner.ravel())
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant)
        variant, owner = variant[order], owner[order]
        same = variant[1:] == variant[:-1]
        lefts.append(owner[:-1][same])
        rights.append(owner[1:][same])
    if not lefts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left, right = np.concatenate(lefts), np.concatenate(rights)
    close = np.bitwise_count(values[left] ^ values[right]) <= 2 * radius
    return left[close], right[close]


def near_links(different: DataFrame, n: int, distance: int = 4) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints within ``distance`` bits.

    ``different`` has each ``fingerprint`` once, with a ``node`` id; ``n`` is
    about its number of rows and sets into how many parts variants are dealt.
    """
    radius = distance // 2 + distance % 2
    n_variants = sum(math.comb(BITS, changed) for changed in range(radius + 1))
    width = min(24, max(6, math.ceil(math.log2(max(1, n * n_variants / VARIANTS_AT_ONCE)))))
    errors = folded_errors(width, radius)
    places = F.explode(F.array(*[F.lit(folded) for folded in sorted(errors)]))
    dealt = different.select("fingerprint", "node", places.alias("change")).select(
        "fingerprint", "node", _folded(F.col("fingerprint"), width).bitwiseXOR(F.col("change")).cast("long").alias("folded")
    )

    def linked(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        nodes = table.column("node").to_numpy()
        left, right = meeting(values, table.column("folded")[0].as_py(), width, errors, radius)
        if distance % 2:
            close = np.bitwise_count(values[left] ^ values[right]) <= distance
            left, right = left[close], right[close]
        roots = roots_of(len(values), left, right)
        moved = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"u": pa.array(nodes[moved]), "v": pa.array(nodes[roots[moved]])})

    return dealt.groupBy("folded").applyInArrow(linked, "u long, v long").distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of every row.

    Rows with equal fingerprints, or fingerprints at most ``distance`` bits
    apart, are linked; ``component_id`` is the smallest id that links reach.
    Ids are whole numbers below 2**62; rows without an id link others but never
    name a component; it is null if it has no other rows.
    """
    rows = stored(fingerprint_table(docs, id_col, text_col, shingle), "fingerprints")
    # Fingerprints that only rows without an id have get numbers beyond all ids.
    least = rows.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("least"))
    node = F.coalesce("least", F.monotonically_increasing_id() + NO_ID)
    different = stored(least.select("fingerprint", node.alias("node")), "different-fingerprints")
    labels = component_labels(near_links(different, different.count(), distance))
    component = F.coalesce("component", "node")
    components = different.join(labels, "node", "left").select("fingerprint", F.when(component < NO_ID, component).alias("component_id"))
    # Dealt out anew, so that a fingerprint shared by very many rows can be split over tasks.
    return rows.join(components.repartition(F.rand(7)), "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """The row with the smallest id of each group of near copies, with all columns of ``docs``.

    Rows without an id are kept.
    """
    groups = near_copy_groups(docs, id_col, text_col, shingle, distance)
    others = groups.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("_other_id")).distinct()
    return docs.join(others, docs[id_col] == others["_other_id"], "left_anti")
