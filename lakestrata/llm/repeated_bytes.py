"""Repeated byte strings by merging Burrows-Wheeler transforms of text pieces.

A string of 200 bytes counts as repeated if it also starts anywhere else.
Every such string holds a chosen piece of 100 bytes (the one of smallest hash
in it), so strings that are equal have equal anchors.  Texts are cut into
pieces whose strings share an anchor, only pieces with a repeated anchor move,
and pieces with equal anchors meet in one task.

Where a shared passage ends, each document has a different piece at the same
anchor.  Pieces of an anchor that occurs very often are therefore spread over
tasks by their own content, where equal ones meet; of each different one, the
single strings then go to tasks by the content of the string.

At all other anchors the different pieces are divided into shards.  Each shard
is sorted once and keeps its Burrows-Wheeler transform; two transforms are
merged by refining their interleaving, two bytes in each round, without sorting
the suffixes again.  The rounds also show which suffixes still share all bytes
so far: after 200 bytes these are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import bytes_of, slices
from lakestrata.llm.repeated_words import anchor_rows, grouped, lists_of
from lakestrata.llm.running_hash import CODES, RunningHash

SLICE = 1 << 20
SHARD = 256 << 10
CROWD = 256  # an anchor that occurs more often has its pieces spread over tasks


class TextBytes:
    """Several texts in one byte array, with the chosen anchor of every window."""

    def __init__(self, texts: list[bytes]):
        self.flat = b"".join(texts)
        self.data = np.frombuffer(self.flat, np.uint8)
        self.counts = np.array([len(text) for text in texts], np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = RunningHash(CODES[self.data])

    def choices(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of every window inside a text, its anchor's position and hash."""
        total, length = len(self.data), window // 2
        if total < window:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = self.hashes.of(np.arange(total - length + 1), np.arange(length, total + 1))
        # The place within a block in the low bits makes the leftmost of equal anchors the smallest.
        width = window - length + 1
        bits = np.uint64(width.bit_length())
        packed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64) % np.uint64(width)
        blocks = np.full((-(-len(packed) // width) + 1, width), np.iinfo(np.uint64).max)
        blocks.ravel()[: len(packed)] = packed
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = np.flatnonzero((self.firsts + self.counts)[self.text[: total - window + 1]] - window >= np.arange(total - window + 1))
        # A window ends in its first block or in the next one; the choice depends on its bytes alone.
        left, right, last = behind[starts], ahead[starts + width - 1], starts + width - 1
        first = left >> bits <= right >> bits
        place = (np.where(first, left, right) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        at = np.where(first, starts, last) // width * width + place
        return starts, at, hashes[at].view(np.int64)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Position and hash of each chosen anchor."""
        _, at, hashes = self.choices(window)
        at, first = np.unique(at, return_index=True)
        return at, hashes[first]


@dataclass
class Transform:
    """The sorted rotations of some pieces: where each begins, and the two bytes before it."""

    places: np.ndarray
    before: np.ndarray


def transform(pieces: list[bytes], first: int, window: int) -> Transform:
    """Sort the rotations of pieces by at least ``window`` bytes; places count from ``first``."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    sizes = np.repeat(sizes, sizes)
    place = np.arange(len(data)) - starts

    def shifted(by: int) -> np.ndarray:
        return starts + (place + by) % sizes

    ranks = np.zeros(len(data), np.uint64)
    following = shifted(1)
    letters, at = data.astype(np.uint64), np.arange(len(data))
    for _ in range(8):
        ranks = ranks << np.uint64(8) | letters[at]
        at = following[at]
    depth = 8
    while True:
        order = np.argsort(ranks)
        ordered = ranks[order]
        dense = np.empty(len(data), np.uint64)
        dense[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        if depth >= window:
            break
        ranks = dense << np.uint64(32) | dense[shifted(depth)]
        depth *= 2
    before = data[shifted(-2)].astype(np.uint16) << 8 | data[shifted(-1)]
    return Transform(order + first, before[order])


def merge(left: Transform, right: Transform, window: int) -> tuple[Transform, np.ndarray]:
    """Interleave two transforms; also number the groups that share their first ``window`` bytes."""
    total = len(left.places) + len(right.places)
    source = np.zeros(total, bool)
    source[len(left.places) :] = True
    group = np.zeros(total, np.int32)
    before = np.empty(total, np.uint16)
    for _ in range(window // 2):
        before[~source], before[source] = left.before, right.before
        order = np.argsort(before, kind="stable")
        source, ordered, old = source[order], before[order], group[order]
        np.cumsum((ordered[1:] != ordered[:-1]) | (old[1:] != old[:-1]), out=group[1:])
    places = np.empty(total, np.int64)
    places[~source], places[source] = left.places, right.places
    before[~source], before[source] = left.before, right.before
    return Transform(places, before), group


def repeated_starts(pieces: list[bytes], window: int) -> np.ndarray:
    """For every byte of different pieces: does a window begin there that also begins elsewhere?"""
    shards: list[list[bytes]] = [[], []]
    half = max(SHARD, sum(map(len, pieces)) // 2)
    size = 0
    for piece in pieces:
        if size >= half * (len(shards) - 1):
            shards.append([])
        shards[-1].append(piece)
        size += len(piece)
    merged, first, group = None, 0, None
    for shard in filter(None, shards):
        one = transform(shard, first, window)
        first += len(one.places)
        merged, group = (one, None) if merged is None else merge(merged, one, window)
    if group is None:  # a single shard is merged with nothing, to number its groups
        merged, group = merge(merged, Transform(merged.places[:0], merged.before[:0]), window)
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    inside = np.arange(first) + window <= np.repeat(np.cumsum(sizes), sizes)
    begins = inside[merged.places]  # rotations that wrap around are no strings of the text
    again = np.zeros(first, bool)
    again[merged.places] = begins & (np.bincount(group[begins], minlength=int(group[-1]) + 1)[group] > 1)
    return again


def counted_runs(batches: Iterator[pa.RecordBatch], keys: list[str], more: str, limit: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches sorted by ``keys``, with the number of occurrences of each row's keys.

    A row is one occurrence and has others in its list ``more``.  Numbers above
    ``limit`` are not exact, so only runs up to the limit wait for their end.
    """
    waiting, passed = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        columns = [batch.column(key).to_numpy() for key in keys]
        new = np.ones(batch.num_rows, bool)
        new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        heads = np.flatnonzero(new)
        totals = np.add.reduceat(1 + np.array(batch.column(more).value_lengths(), np.int64), heads)
        if passed == [column[0] for column in columns]:
            totals[0] = limit + 1
        over = totals[-1] > limit
        passed = [column[-1] for column in columns] if over else None
        ready = batch.num_rows if over else int(heads[-1])
        counts = np.repeat(totals, np.diff(heads, append=batch.num_rows))
        if ready:
            yield batch.slice(0, ready), counts[:ready]
        waiting = None if over else batch.slice(ready)
    if waiting is not None:
        yield waiting, counts[ready:]


def _repeated_anchors(rows: DataFrame) -> DataFrame:
    """``doc``, its ``anchors`` that occur again anywhere, and the ``crowded`` ones of them."""
    limit = CROWD

    def repeated(batches) -> Iterator[pa.RecordBatch]:
        for batch, counts in counted_runs(batches, ["anchor"], "more", limit):
            again = counts > 1
            batch, crowded = batch.filter(pa.array(again)), counts[again] > limit
            anchors, more = batch.column("anchor").to_numpy(), batch.column("more")
            sizes = np.array(more.value_lengths(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((batch.column("doc").to_numpy(), more.flatten().to_numpy()))),
                    pa.array(np.concatenate((anchors, np.repeat(anchors, sizes)))),
                    pa.array(np.concatenate((crowded, np.repeat(crowded, sizes)))),
                ],
                ["doc", "anchor", "crowded"],
            )

    met = rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated, "doc long, anchor long, crowded boolean")
    crowded = F.collect_list(F.when(F.col("crowded"), F.col("anchor")))
    return met.groupBy("doc").agg(F.collect_list("anchor").alias("anchors"), crowded.alias("crowded"))


def _piece_rows(docs: DataFrame, window: int) -> DataFrame:
    """Pieces whose windows share a repeated anchor: one row for each different one of a batch.

    ``part`` is a hash of the piece if its anchor is crowded, else 0.
    """

    def listed(lists: pa.ListArray, anchors: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Is the anchor in the list of its text?"""
        known_text = np.repeat(np.arange(len(lists)), np.array(lists.value_lengths().fill_null(0)))
        spread = np.int64(0x5851F42D4C957F2D)
        return np.isin(anchors + text * spread, lists.flatten().to_numpy() + known_text * spread)

    def found(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            texts = TextBytes(bytes_of(batch))
            starts, at, anchors = texts.choices(window)
            again = listed(batch.column("anchors"), anchors, texts.text[starts])
            starts, at, anchors = starts[again], at[again], anchors[again]
            new = np.concatenate((np.ones(min(1, len(at)), bool), (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
            heads = np.flatnonzero(new)
            begins, ends = starts[heads], starts[np.append(heads[1:], len(at))[: len(heads)] - 1] + window
            ids = batch.column("doc").to_numpy()[texts.text[begins]]
            places = begins - texts.firsts[texts.text[begins]]
            hashes = texts.hashes.of(begins, ends).view(np.int64) + (ends - begins)
            parts = np.where(listed(batch.column("crowded"), anchors[heads], texts.text[begins]), hashes | 1, 0)
            order, firsts, sizes = grouped(hashes)
            others = np.ones(len(order), bool)
            others[firsts] = False
            one, rest = order[firsts], order[others]
            pieces = [texts.flat[a:b] for a, b in zip(begins[one].tolist(), ends[one].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[heads][one]),
                    pa.array(parts[one]),
                    pa.array(pieces, pa.binary()),
                    pa.array(ids[one]),
                    pa.array(places[one]),
                    lists_of(ids[rest], sizes - 1),
                    lists_of(places[rest], sizes - 1),
                ],
                ["anchor", "part", "piece", "doc", "place", "docs", "places"],
            )

    return docs.mapInArrow(found, "anchor long, part long, piece binary, doc long, place long, docs array<long>, places array<long>")


def _spans(pieces: dict[bytes, list[tuple[int, int]]], window: int) -> Iterator[tuple[int, int, int]]:
    """Document, start and end of the repeated stretches of pieces with their occurrences."""
    again = repeated_starts(list(pieces), window)
    first = 0
    for piece, found in pieces.items():
        flags = again[first : first + len(piece) - window + 1]
        first += len(piece)
        if len(set(found)) > 1:
            stretches = [(0, len(piece))]
        elif flags.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
            stretches = [(a, b - 1 + window) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        else:
            continue
        yield from ((doc, place + a, place + b) for doc, place in found for a, b in stretches)


STRETCHES = "window long, other long, known boolean, doc long, place long, size long, docs array<long>, places array<long>"


def _known_stretches(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """Stretches that are known to be repeated; document and place spread them over tasks."""
    doc, start, end = (np.array(column, np.int64) for column in (zip(*spans) if spans else ((), (), ())))
    none = lists_of(np.zeros(0, np.int64), np.zeros(len(doc), np.int64))
    columns = [doc, start, np.ones(len(doc), bool), doc, start, end - start]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), none, none], [part.split()[0] for part in STRETCHES.split(", ")])


def _single_windows(pieces: list[tuple[bytes, int, int]], window: int) -> pa.RecordBatch:
    """All windows of pieces with document and place: one row for each different one, under two hashes."""
    texts = TextBytes([piece for piece, _, _ in pieces])
    total = len(texts.data)
    at = np.flatnonzero(np.arange(total) + window <= (texts.firsts + texts.counts)[texts.text])
    hashes = texts.hashes.of(at, at + window).view(np.int64)
    others = RunningHash(CODES[texts.data[::-1]]).of(total - at - window, total - at).view(np.int64)
    docs, places = (np.array(column, np.int64)[texts.text[at]] for column in list(zip(*pieces))[1:])
    places += at - texts.firsts[texts.text[at]]
    order = np.lexsort((others, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(others[order]) != 0)
    one, rest, sizes = order[new], order[~new], np.diff(np.flatnonzero(new), append=len(order)) - 1
    columns = [hashes[one], others[one], np.zeros(len(one), bool), docs[one], places[one], np.full(len(one), window)]
    lists = [lists_of(docs[rest], sizes), lists_of(places[rest], sizes)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), *lists], [part.split()[0] for part in STRETCHES.split(", ")])


def _repeated_spans(rows: DataFrame, window: int) -> DataFrame:
    """``doc`` and its repeated stretches, as lists of starts and ends."""

    def compared(batches) -> Iterator[pa.RecordBatch]:
        key, group, waiting, size, spans = None, {}, {}, 0, []
        firsts: dict[bytes, tuple[int, int] | None] = {}  # crowded pieces of the running part; None: known as repeated
        single, single_size = [], 0

        def close() -> None:
            """A group of one piece needs no comparison; others wait until they fill two shards."""
            nonlocal size
            if len(group) == 1:
                for piece, found in group.items():
                    if len(set(found)) > 1:
                        spans.extend((doc, place, place + len(piece)) for doc, place in found)
            elif group:
                waiting.update(group)
                size += sum(map(len, group))

        for batch in slices(batches, "piece"):
            for anchor, part, piece, doc, place, docs, places in zip(*(column.to_pylist() for column in batch.columns)):
                if (anchor, part) != key:
                    close()
                    key, group, firsts = (anchor, part), {}, {}
                    if size >= 2 * SHARD:
                        spans.extend(_spans(waiting, window))
                        waiting, size = {}, 0
                found = [(doc, place), *zip(docs, places)]
                if not part:
                    group.setdefault(piece, []).extend(found)
                    continue
                if piece not in firsts:
                    firsts[piece] = found[0]
                    single.append((piece, doc, place))
                    single_size += len(piece)
                    if single_size >= SLICE:
                        yield _single_windows(single, window)
                        single, single_size = [], 0
                first = firsts[piece]
                if first is not None and any(other != first for other in found):
                    found.append(first)
                    first = firsts[piece] = None
                if first is None:
                    spans.extend((doc, place, place + len(piece)) for doc, place in found)
            yield _known_stretches(spans)
            spans = []
        close()
        if waiting:
            spans.extend(_spans(waiting, window))
        yield _known_stretches(spans)
        if single:
            yield _single_windows(single, window)

    def repeated(batches) -> Iterator[pa.RecordBatch]:
        for batch, counts in counted_runs(batches, ["window", "other"], "docs", 1):
            batch = batch.filter(pa.array((counts > 1) | batch.column("known").to_numpy(zero_copy_only=False)))
            more = np.array(batch.column("docs").value_lengths(), np.int64)
            size = batch.column("size").to_numpy()
            docs = np.concatenate((batch.column("doc").to_numpy(), batch.column("docs").flatten().to_numpy()))
            starts = np.concatenate((batch.column("place").to_numpy(), batch.column("places").flatten().to_numpy()))
            ends = starts + np.concatenate((size, np.repeat(size, more)))
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(starts), pa.array(ends)], ["doc", "start", "end"])

    by_content = ["anchor", "part"]
    stretches = rows.repartition(*by_content).sortWithinPartitions(*by_content).mapInArrow(compared, STRETCHES)
    met = stretches.repartition("window", "other").sortWithinPartitions("window", "other").mapInArrow(repeated, "doc long, start long, end long")
    return met.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts anywhere else.

    Strings lie inside one text, may overlap and are judged on the input.
    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept`` (the other bytes, which may
    cut through a character).  Ids are whole numbers; rows that repeat an id
    count as one document, and so do rows without an id.
    """
    if window < 16 or window % 2:
        raise ValueError("a window has an even number of at least 16 bytes")
    smallest = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), smallest).alias("doc"), F.col(text_col).alias("text"))
    anchors = _repeated_anchors(anchor_rows(rows, window, TextBytes, SLICE))
    spans = _repeated_spans(_piece_rows(rows.join(anchors, "doc"), window), window)

    def kept(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results = []
            for text, starts, ends in zip(bytes_of(batch), batch.column("starts"), batch.column("ends")):
                parts, at, removed, n_spans, last = [], 0, 0, 0, -1
                for start, end in sorted(zip(starts.as_py() or (), ends.as_py() or ())):
                    end = min(end, len(text))
                    n_spans += start > last
                    last = max(last, end)
                    if start > at:
                        parts.append(text[at:start])
                    removed += max(0, end - max(start, at))
                    at = max(at, end)
                parts.append(text[at:])
                results.append((len(text), removed, n_spans, b"".join(parts)))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*results), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    found = rows.join(spans, "doc", "left").mapInArrow(kept, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.select(F.nullif("doc", smallest).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
