"""Fill-in-middle documents: a text is cut twice and its middle moves to the end.

A model trained on such documents learns to fill a gap from both sides.  Cuts
fall between tokens only: a word with the white space before it, or the white
space at the end of a text.

The characters of a batch lie one after the other in one array of classes,
held in a wavelet matrix.  It counts any class before any place in a few
lookups; added up, the classes that end a token give the number of token ends
before a place.  The place of a cut is then found by bisection on these counts,
for all texts of the batch at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import slices, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of characters: inside a word, white space, last of a word, last white space of a text that ends in it.
INNER, SPACE, WORD_END, TAIL_END = range(4)
CLASS_BITS = 2


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence.

    Each level holds the running count of ones of one bit, from the highest to
    the lowest; between levels, symbols with a zero move before those with a one.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            one = (symbols >> bit & 1).astype(bool)
            ones = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(one, out=ones[1:])
            self.levels.append((bit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate((symbols[~one], symbols[one]))

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of the places ``ends``."""
        start, ends = 0, np.asarray(ends)
        for bit, ones, zeros in self.levels:
            if symbol >> bit & 1:
                start, ends = zeros + ones[start], zeros + ones[ends]
            else:
                start, ends = start - ones[start], ends - ones[ends]
        return ends - start


def classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The class of every character of the joined texts, and where each text begins and the last ends."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    space = (points == 0x20) | (points >= 0x09) & (points <= 0x0D)
    found = np.where(space, SPACE, INNER).astype(np.uint8)
    before_space = np.append(space[1:], True)
    lasts = bounds[1:][np.diff(bounds) > 0] - 1
    before_space[lasts] = True
    found[~space & before_space] = WORD_END
    found[lasts[space[lasts]]] = TAIL_END
    return found, bounds


class TokenEnds:
    """Numbers of tokens of texts, and the places after any number of them."""

    def __init__(self, texts: list[str]):
        symbols, self.bounds = classes(texts)
        self.matrix = WaveletMatrix(symbols, CLASS_BITS)
        self.before = self.count(self.bounds)
        self.totals = np.diff(self.before)

    def count(self, places: np.ndarray) -> np.ndarray:
        """Token ends before each place of the joined texts."""
        return self.matrix.rank(WORD_END, places) + self.matrix.rank(TAIL_END, places)

    def after(self, tokens: np.ndarray) -> np.ndarray:
        """The number of characters that the first ``tokens`` tokens of each text have."""
        low, high = self.bounds[:-1].copy(), self.bounds[1:].copy()
        wanted = self.before[:-1] + tokens
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.count(middle) >= wanted
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low - self.bounds[:-1]


def draws(seed: int, keys: list) -> np.ndarray:
    """Four whole numbers of 32 bits for each key, from the SHA-256 of ``seed:key``."""
    hashed = b"".join(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16] for key in keys)
    return np.frombuffer(hashed, ">u4").astype(np.int64).reshape(-1, 4)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Add the rearranged text of every row, with all columns of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` (unchanged).  About ``percent`` of 100 texts are
    rearranged, ``suffix_first`` of 100 of them as ``spm``; both choices and
    the cuts follow from ``seed`` and the id alone, so a rerun gives the same.
    ``n_units`` counts the tokens, ``prefix_chars`` and ``middle_chars`` the
    characters of the parts (null if plain), ``rearranged`` is the new text.

    Texts that are null, empty or hold a marker stay plain; null becomes empty.
    Rows without an id are treated as if they had the same, empty one.  Input
    columns with the names of added ones are replaced.
    """
    added = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "rearranged": "string"}
    rows = docs.drop(*(name for name in added if name not in (id_col, text_col)))
    names = rows.columns
    schema = rows.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema

    def rearranged(batches):
        for batch in slices(batches, text_col):
            texts = texts_of(batch, text_col)
            ends = TokenEnds(texts)
            numbers = draws(seed, batch.column(id_col).to_pylist())
            units = numbers[:, :2] % (ends.totals + 1)[:, None]
            first, second = ends.after(units.min(axis=1)), ends.after(units.max(axis=1))
            forms, outputs = [], []
            for text, a, b, (_, _, chance, order) in zip(texts, first.tolist(), second.tolist(), numbers.tolist()):
                if not text or chance % 100 >= percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    outputs.append(text)
                elif order % 100 < suffix_first:
                    forms.append("spm")
                    outputs.append(SUFFIX + text[b:] + PREFIX + text[:a] + MIDDLE + text[a:b])
                else:
                    forms.append("psm")
                    outputs.append(PREFIX + text[:a] + SUFFIX + text[b:] + MIDDLE + text[a:b])
            plain = np.array([form == "plain" for form in forms], bool)
            new = [ends.totals, forms, np.ma.array(first, mask=plain), np.ma.array(second - first, mask=plain), outputs]
            new = [pa.array(x.data, mask=x.mask) if isinstance(x, np.ma.MaskedArray) else pa.array(x) for x in new]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*names, *added])

    return rows.mapInArrow(rearranged, schema)


def restored(rearranged: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = lambda one, two: F.lit(f"(?s)^{one}(.*?){two}(.*?){MIDDLE}(.*)$")
    return (
        F.when(form == "psm", F.regexp_replace(rearranged, parts(PREFIX, SUFFIX), F.lit("$1$3$2")))
        .when(form == "spm", F.regexp_replace(rearranged, parts(SUFFIX, PREFIX), F.lit("$2$3$1")))
        .otherwise(rearranged)
    )
