"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other scripts and
digits used as letters become plain letters, everything else a space.  The
lexicon is learned from labelled texts: word beginnings and whole words that
occur far more often in toxic texts, weighted by their log-odds.  Two-word
phrases in which a lexicon word is harmless are exceptions.  A text's weight
is normalised by its length, and the scale is set so that the best cut of the
labelled texts lies at a score of 0.3.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import slices, stored, texts_of

# Letters of other scripts that look like Latin ones, and digits and signs
# that stand for letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕһԁԛԝкмнтвг", "aeopcyxijshdqwkmhtbr")) | dict(zip("αοερνικτυχ", "aoepviktux"))
DIGIT_LETTERS = dict(zip("0134578@$", "oieastbas"))
PREFIX_LENGTHS = range(4, 8)
CUT = 0.3


@cache
def folding_table() -> np.ndarray:
    """The folded code point of every code point."""
    table = np.full(0x110000, ord(" "), np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalnum() or char in DIGIT_LETTERS:
            low = char.lower()
            low = LOOK_ALIKES.get(low, low)
            low = DIGIT_LETTERS.get(low, low)
            table[code] = ord(low) if len(low) == 1 else code
    for code in range(0xFF01, 0xFF5F):  # full-width forms of ASCII
        table[code] = table[code - 0xFEE0]
    return table


def folded(texts: list[str]) -> list[str]:
    """Folded texts, with single spaces around and between words."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    flat = folding_table()[codes].tobytes().decode("utf-32-le", "surrogatepass")
    ends = np.cumsum([len(text) for text in texts]).tolist()
    return [f" {' '.join(flat[start:end].split())} " for start, end in zip([0, *ends], ends)]


def features_of(text: str) -> set[str]:
    """Whole words (with both spaces) and word beginnings (with the first) of a folded text."""
    words = set(text.split())
    found = {f" {word} " for word in words if len(word) > 2}
    for length in PREFIX_LENGTHS:
        found.update(f" {word[:length]}" for word in words if len(word) >= length)
    return found


def phrases_of(text: str, automaton) -> set[str]:
    """Two-word phrases around the lexicon words of a folded text."""
    found = set()
    for end, (entry, _) in automaton.iter(text):
        start = end + 1 - len(entry)
        stop = text.index(" ", start + 1)
        before = text.rfind(" ", 0, start) if start else -1
        after = text.find(" ", stop + 1)
        found.update([text[before : stop + 1]] if before >= 0 else [])
        found.update([text[start : after + 1]] if after >= 0 else [])
    return found


class Lexicon:
    """Weighted entries and harmless phrases, matched in one pass over a folded text."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = (), scale: float = 1.0):
        self.weights, self.exceptions, self.scale = weights, exceptions, scale

    @property
    def automaton(self):
        if "_automaton" not in self.__dict__:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._automaton.add_word(entry, (entry, weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (phrase, 0.0))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "scale": self.scale}

    def weight(self, text: str) -> float:
        """Weight of a folded text for its length; words inside an exception phrase do not count."""
        if not len(self.automaton):
            return 0.0
        words: dict[int, tuple[int, float]] = {}  # the heaviest entry that begins at a place
        harmless = []
        for end, (entry, weight) in self.automaton.iter(text):
            start = end + 1 - len(entry)
            if not weight:
                harmless.append((start, end))
            elif weight > words.get(start, (0, 0.0))[1]:
                words[start] = end, weight
        # Of the phrases that begin at a place or before, one reaches farthest.
        harmless.sort()
        begins, reach = [start for start, _ in harmless], list(accumulate((end for _, end in harmless), max))
        inside = lambda start, end: (k := bisect_right(begins, start)) and end <= reach[k - 1]
        total = sum(w for start, (end, w) in words.items() if not inside(start, end))
        return total / math.log2(8 + text.count(" ")) if total else 0.0

    def score(self, text: str) -> float:
        """0 to 1; texts at the learned cut score 0.3."""
        weight = self.weight(text)
        return weight / (weight + self.scale * (1 - CUT) / CUT) if weight else 0.0


def _counts(rows: DataFrame, extract) -> DataFrame:
    """In how many toxic and other texts each extracted string occurs."""

    def counted(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            toxic, other = Counter(), Counter()
            for text, label in zip(folded(texts_of(batch)), batch.column("toxic").to_pylist()):
                (toxic if label else other).update(extract(text))
            names = list(toxic | other)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()), pa.array([other[n] for n in names], pa.int64())],
                ["entry", "toxic", "other"],
            )

    found = rows.mapInArrow(counted, "entry string, toxic long, other long")
    return found.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 20_000,
    least_evidence: float = 18.0,
    least_weight: float = 3.5,
) -> Lexicon:
    """Learn a lexicon from documents and ``labels`` (their id, and ``toxic``: 1 or 0).

    About ``max_rows`` labels, chosen by a hash of the id, are used; so few ids
    are broadcast, and the sampled texts are stored once.  ``least_evidence``
    is the least log-likelihood ratio of an entry, ``least_weight`` its least
    log-odds.  Without toxic or without other texts the lexicon is empty and
    every score is 0.
    """
    labels = labels.select(F.col(id_col).alias("id"), "toxic").where("id IS NOT NULL AND toxic IS NOT NULL")
    spread = 1_000_000
    share = math.ceil(spread * min(1.0, max_rows / max(labels.count(), 1)))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(spread)) < share).limit(2 * max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    rows = stored(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_other:
        return Lexicon({})
    part = n_toxic / (n_toxic + n_other)
    toxic, other = F.col("toxic"), F.col("other")
    both = toxic + other
    evidence = 2 * (
        toxic * F.log(toxic / (both * part))
        + F.when(other > 0, other * F.log(other / (both * (1 - part)))).otherwise(0.0)
    )
    odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((other + 0.5) / (n_other + 1))
    found = (
        _counts(rows, features_of)
        .where((toxic > 0) & (toxic / both > part))
        .select("entry", odds.alias("weight"), evidence.alias("evidence"))
        .where((F.col("evidence") >= least_evidence) & (F.col("weight") >= least_weight))
        .collect()
    )
    weights: dict[str, float] = {}
    # A longer entry is kept only if it weighs more than the beginning it shares with a kept one.
    for row in sorted(found, key=lambda r: (-round(r["weight"], 1), len(r["entry"]), r["entry"])):
        if not any(row["entry"][:length] in weights for length in range(2, len(row["entry"]))):
            weights[row["entry"]] = row["weight"]
    lexicon = Lexicon(weights)
    if not weights:
        return lexicon
    harmless = (
        _counts(rows, lambda text: phrases_of(text, lexicon.automaton))
        .where((other >= 3) & (toxic == 0))
        .collect()
    )
    lexicon = Lexicon(weights, tuple(row["entry"] for row in harmless))
    return Lexicon(weights, lexicon.exceptions, _best_cut(rows, lexicon))


def _best_cut(rows: DataFrame, lexicon: Lexicon) -> float:
    """The text weight that best divides toxic from other labelled texts."""

    def weighed(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            weights = [round(lexicon.weight(text), 2) for text in folded(texts_of(batch))]
            yield pa.RecordBatch.from_arrays([pa.array(weights, pa.float64()), batch.column("toxic").cast(pa.int64())], ["weight", "toxic"])

    groups = rows.mapInArrow(weighed, "weight double, toxic long").groupBy("weight")
    found = sorted(groups.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect(), reverse=True)
    positives = sum(row["toxic"] for row in found)
    best, cut, hits, marked = -1.0, 1.0, 0, 0
    for row in found:
        if row["weight"] <= 0:
            break
        hits, marked = hits + row["toxic"], marked + row["n"]
        f1 = 2 * hits / (marked + positives)
        if f1 >= best:
            best, cut = f1, row["weight"]
    return cut


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1) of every row; null and empty texts score 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scored(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [lexicon.score(text) for text in folded(texts_of(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
