"""Repeated word passages by difference-cover anchors.

A window is 20 consecutive words.  Shorter anchors of 8 words are hashed only
at word positions whose remainder modulo 13 is 0, 1, 3 or 9.  These remainders
are a difference cover: for any two positions there is one common shift below
13 that takes both into the cover, so two equal windows always share an equal
anchor at the same offset.  Only around anchors that occur more than once are
windows formed, from the anchor outwards, and compared by all their words.

Words are compared by 64-bit hashes, and windows by a hash of those.

What a task finds more than once in its own batch of texts leaves it as one
row, so a passage that very many documents share does not gather in one task
row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import bytes_of, slices
from lakestrata.llm.running_hash import CODES, RunningHash

PERIOD = 13
COVER = np.isin(np.arange(PERIOD), (0, 1, 3, 9))
SLICE = 2 << 20
LONG_WORD = 256  # bytes; a running hash is safe up to here


class Words:
    """The words of several texts in one byte array, one space between words."""

    def __init__(self, texts: list[bytes]):
        lines = [b" ".join(text.split()) for text in texts]
        self.data = np.frombuffer(b" ".join(filter(None, lines)), np.uint8)
        self.counts = np.array([line.count(b" ") + 1 if line else 0 for line in lines], np.int64)
        self.ends = np.append(np.flatnonzero(self.data == ord(" ")), len(self.data)) if len(self.data) else np.zeros(0, np.int64)
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if len(self.ends) else self.ends
        self.firsts = np.cumsum(self.counts) - self.counts
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.place = np.arange(len(self.text)) - self.firsts[self.text]
        self.left = self.counts[self.text] - self.place  # words from here to the end of the text
        words = RunningHash(CODES[self.data]).of(self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD).tolist():
            words[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes())
        self.hashes = RunningHash(words)

    def hash(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of ``length`` words from each position, as int64."""
        return self.hashes.of(at, at + length).view(np.int64)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors of texts that hold a window."""
        length = window - PERIOD + 1
        at = np.flatnonzero(COVER[self.place % PERIOD] & (self.left >= length) & (self.counts[self.text] >= window))
        return at, self.hash(at, length)


def lists_of(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values))


def grouped(keys: np.ndarray, *orders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key, then by ``orders``: the order, and the first row and size of each group."""
    order = np.lexsort((*reversed(orders), keys))
    ordered = keys[order]
    heads = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1])))
    return order, heads, np.diff(heads, append=len(keys))


def anchor_rows(docs: DataFrame, window: int, layout: type = Words, limit: int = SLICE) -> DataFrame:
    """One row for each different anchor of a batch, with all its documents.

    ``layout`` lays out the texts of a batch and chooses their anchors.
    """

    def found(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=limit):
            texts = layout(bytes_of(batch))
            at, anchors = texts.anchors(window)
            ids = batch.column("doc").to_numpy()[texts.text[at]]
            order, heads, sizes = grouped(anchors)
            others = np.ones(len(order), bool)
            others[heads] = False
            columns = [pa.array(anchors[order[heads]]), pa.array(ids[order[heads]]), lists_of(ids[order[others]], sizes - 1)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "more"])

    return docs.mapInArrow(found, "anchor long, doc long, more array<long>")


def in_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches sorted by ``key``, with flags: equal to the row before, and to the row after.

    The last row of a batch waits for the next one, so runs may be of any length.
    """
    waiting, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        keys = batch.column(key).to_numpy()
        same = keys[1:] == keys[:-1]
        if len(keys) > 1:
            yield batch.slice(0, len(keys) - 1), np.concatenate(([keys[0] == before], same[:-1])), same
            before = keys[-2]
        waiting = batch.slice(len(keys) - 1)
    if waiting is not None:
        yield waiting, np.array([waiting.column(key)[0].as_py() == before]), np.array([False])


def repeated_anchors(rows: DataFrame) -> DataFrame:
    """``doc`` and its ``anchors`` that occur again anywhere."""

    def repeated(batches) -> Iterator[pa.RecordBatch]:
        for batch, before, after in in_runs(batches, "anchor"):
            sizes = np.diff(batch.column("more").offsets.to_numpy())
            again = pa.array(before | after | (sizes > 0))
            batch = batch.filter(again)
            anchors, more = batch.column("anchor").to_numpy(), batch.column("more")
            sizes = np.array(more.value_lengths())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((batch.column("doc").to_numpy(), more.flatten().to_numpy()))),
                    pa.array(np.concatenate((anchors, np.repeat(anchors, sizes)))),
                ],
                ["doc", "anchor"],
            )

    met = rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated, "doc long, anchor long")
    return met.groupBy("doc").agg(F.collect_list("anchor").alias("anchors"))


def _window_rows(docs: DataFrame, window: int) -> DataFrame:
    """Windows around repeated anchors: one row for each different one of a batch, the first in document order."""

    def found(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            words = Words(bytes_of(batch))
            at, anchors = words.anchors(window)
            known = batch.column("anchors")
            known_text = np.repeat(np.arange(batch.num_rows), np.array(known.value_lengths().fill_null(0)))
            spread = np.int64(0x5851F42D4C957F2D)
            again = np.isin(anchors + words.text[at] * spread, known.flatten().to_numpy() + known_text * spread)
            hits = at[again]
            # A window holds the anchor at any of its first 13 words.
            edges = np.zeros(len(words.text) + 1, np.int64)
            np.add.at(edges, np.maximum(hits - PERIOD + 1, words.firsts[words.text[hits]]), 1)
            np.add.at(edges, hits + 1, -1)
            starts = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (words.left >= window))
            ids, places = batch.column("doc").to_numpy()[words.text[starts]], words.place[starts]
            windows = words.hash(starts, window)
            order, heads, sizes = grouped(windows, ids, places)
            others = np.ones(len(order), bool)
            others[heads] = False
            first, rest = order[heads], order[others]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(windows[first]),
                    pa.array(ids[first]),
                    pa.array(places[first].astype(np.int32)),
                    lists_of(ids[rest], sizes - 1),
                    lists_of(places[rest].astype(np.int32), sizes - 1),
                ],
                ["window", "doc", "place", "docs", "places"],
            )

    return docs.mapInArrow(found, "window long, doc long, place int, docs array<long>, places array<int>")


def _later_windows(rows: DataFrame) -> DataFrame:
    """``doc`` and the ``places`` of its windows that also start earlier."""

    def later(batches) -> Iterator[pa.RecordBatch]:
        first = np.zeros(2, np.int64)  # document and place of the running window's first occurrence
        for batch, before, _ in in_runs(batches, "window"):
            ids, places = batch.column("doc").to_numpy(), batch.column("place").to_numpy().astype(np.int64)
            heads = np.where(before, -1, np.arange(len(ids)))
            head = np.maximum.accumulate(heads)
            first_id = np.where(head < 0, first[0], ids[head])
            first_place = np.where(head < 0, first[1], places[head])
            first = np.array([first_id[-1], first_place[-1]])
            more, more_places = batch.column("docs"), batch.column("places")
            sizes = np.array(more.value_lengths())
            all_ids = np.concatenate((ids, more.flatten().to_numpy()))
            all_places = np.concatenate((places, more_places.flatten().to_numpy()))
            # Rows that repeat an id are one document: the first occurrence may come more than once.
            moved = (all_ids != np.concatenate((first_id, np.repeat(first_id, sizes)))) | (
                all_places != np.concatenate((first_place, np.repeat(first_place, sizes)))
            )
            yield pa.RecordBatch.from_arrays([pa.array(all_ids[moved]), pa.array(all_places[moved].astype(np.int32))], ["doc", "place"])

    met = rows.repartition("window").sortWithinPartitions("window", "doc", "place")
    return met.mapInArrow(later, "doc long, place int").groupBy("doc").agg(F.collect_list("place").alias("places"))


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Drop each word covered by a window of words that also starts earlier.

    Earlier means a smaller id, or the same id and an earlier word.  Windows
    are judged on the input.  Returns one row per input row: the id,
    ``n_words``, ``n_removed``, ``text`` (the kept words, one space between
    them).  Ids are whole numbers; rows that repeat an id count as one
    document, and rows without an id as one before all others.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    smallest = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), smallest).alias("doc"), F.col(text_col).alias("text"))
    anchors = repeated_anchors(anchor_rows(rows, window))
    removed = _later_windows(_window_rows(rows.join(anchors, "doc"), window))

    def kept(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, texts = [], [], []
            starts = batch.column("places")
            for i, text in enumerate(bytes_of(batch)):
                words = text.split()
                n_words.append(len(words))
                if starts[i].is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = starts[i].values.to_numpy()
                    at = at[at + window <= len(words)]
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc", "n_words", "n_removed", "text"],
            )

    found = rows.join(removed, "doc", "left").mapInArrow(kept, "doc long, n_words long, n_removed long, text string")
    return found.select(F.nullif("doc", smallest).alias(id_col), "n_words", "n_removed", "text")
