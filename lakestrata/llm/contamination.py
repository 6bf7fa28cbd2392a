"""Benchmark passages in documents, by Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern (a
shorter item is one pattern).  Patterns of one length share a searcher: it
looks at the last two words of the current position, and a shift table says
how far no pattern can end; only where the shift is zero, the patterns ending
in these two words are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import bytes_of, slices, without_clashes

# ASCII letters in lower case, digits and all bytes of non-ASCII characters
# are word bytes; everything else separates words.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if re.match(r"[0-9A-Za-z]", chr(b)) or b >= 0x80 else 0x20 for b in range(0x80)
) + bytes(range(0x80, 0x100))


def words_of(text: bytes) -> list[bytes]:
    """The compared words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class Searcher:
    """Wu-Manber search for word sequences of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set], length: int):
        self.patterns, self.length = patterns, length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shifts: dict = {}
        self.buckets: dict = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, length + 1):
                key = self._key(pattern, end)
                self.shifts[key] = min(self.shifts.get(key, self.farthest), length - end)
            self.buckets[self._key(pattern, length)].append(pattern)

    def _key(self, words, end: int):
        return words[end - 1] if self.block == 1 else (words[end - 2], words[end - 1])

    def search(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and pattern of every occurrence, in order of the starts."""
        shifts, farthest, length, two = self.shifts, self.farthest, self.length, self.block == 2
        end, n = length, len(words)
        while end <= n:
            key = (words[end - 2], words[end - 1]) if two else words[end - 1]
            shift = shifts.get(key, farthest)
            if shift:
                end += shift
                continue
            found = tuple(words[end - length : end])
            for pattern in self.buckets[key]:
                if pattern == found:
                    yield end - length, pattern
            end += 1


def searchers(items: list[tuple[str, str]], window: int) -> list[Searcher]:
    """One searcher for each pattern length of (item id, text) pairs."""
    by_length: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of((text or "").encode())
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start : start + length])].add(item)
    return [Searcher(dict(patterns), length) for length, patterns in sorted(by_length.items())]


def occurrences(words: list[bytes], tables: list[Searcher]) -> tuple[list[tuple[int, int]], set]:
    """Word ranges that repeat a pattern, and the items that occur."""
    spans, items = [], set()
    for table in tables:
        for start, pattern in table.search(words):
            if spans and spans[-1][0] <= start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], start + table.length))
            else:
                spans.append((start, start + table.length))
            items |= table.patterns[pattern]
    return spans, items


def covered(spans: list[tuple[int, int]]) -> int:
    """Number of words in the union of ranges."""
    total, reached = 0, 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of at most ``block_bytes`` of text (or one item)."""
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    block, size = [], 0
    for row in rows.where("item IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        if block and size + len(row["text"]) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row["item"], row["text"]))
        size += len(row["text"])
    yield block


def _search_block(rows: DataFrame, text_col: str, items: list[tuple[str, str]], window: int) -> DataFrame:
    """Add the occurrences of one block of items to the working columns of ``rows``."""
    names, schema = rows.columns, rows.schema

    def searched(batches):
        tables = searchers(items, window)
        for batch in slices(batches, text_col):
            n_words, n_hit, all_spans, all_items = [], [], [], []
            before = zip(batch.column("_spans").to_pylist(), batch.column("_items").to_pylist())
            for text, (flat, found) in zip(bytes_of(batch, text_col), before):
                words = words_of(text)
                spans, new_items = occurrences(words, tables)
                spans += zip(flat[::2], flat[1::2])
                n_words.append(len(words))
                n_hit.append(covered(spans))
                all_spans.append([edge for span in spans for edge in span])
                all_items.append(sorted(new_items.union(found)))
            results = {
                "_n_words": pa.array(n_words, pa.int64()),
                "_n_hit": pa.array(n_hit, pa.int64()),
                "_spans": pa.array(all_spans, pa.list_(pa.int32())),
                "_items": pa.array(all_items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([results.get(n, batch.column(n)) for n in names], names)

    return rows.mapInArrow(searched, schema)


def _searched(
    docs: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str, window: int, block_bytes: int
) -> DataFrame:
    rows = docs.select(
        "*",
        F.lit(0).cast("long").alias("_n_words"),
        F.lit(0).cast("long").alias("_n_hit"),
        F.array().cast("array<int>").alias("_spans"),
        F.array().cast("array<string>").alias("_items"),
    )
    for block in _blocks(benchmark, item_col, item_text_col, block_bytes):
        rows = _search_block(rows, text_col, block, window)
    return rows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Words of each document that repeat a benchmark window.

    Returns one row per input row: id, ``n_words``, ``n_hit`` and ``items``
    (ids of the items that occur, sorted as strings).  Texts without words
    have zeros and no items; items without an id, a text or words match
    nothing, and rows that repeat an item count once.  The search tables go to
    every task, so they are built for at most ``block_bytes`` of benchmark
    text at a time; a larger benchmark is searched block after block in the
    same pass over the documents.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = _searched(rows, "_text", benchmark, item_col, item_text_col, window, block_bytes)
    return found.select(
        F.col("_id").alias(id_col), F.col("_n_words").alias("n_words"), F.col("_n_hit").alias("n_hit"), F.col("_items").alias("items")
    )


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of a document's words repeats benchmark windows."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Documents that are not contaminated, with all their columns and without a shuffle."""
    working = ("_n_words", "_n_hit", "_spans", "_items")

    def cleaned(rows: DataFrame) -> DataFrame:
        found = _searched(rows, text_col, benchmark, item_col, item_text_col, window, block_bytes)
        return found.where(~is_contaminated(F.col("_n_words"), F.col("_n_hit"))).drop(*working)

    return without_clashes(docs, working, cleaned)
