"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a sample of labelled text.
A new text is cut into phrases, each the longest match with that sample; the
language that needs the fewest phrases, normalised by the size of its sample,
wins.  The automaton is completed to a dense table, so many stretches of many
texts advance together by one array lookup per letter.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import keep_rows, slices, texts_of

UNDETERMINED = "und"
STRETCH = 256
MAX_LETTERS = 120
FOREIGN_BITS = 10  # a letter; texts of a learned language need 3 to 6, a foreign script about 15


@cache
def letter_table() -> np.ndarray:
    """The lower-case form of every letter; all other code points become a space."""
    table = np.full(0x110000, ord(" "), np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    return table


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, white space and other signs as one space, and the end of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_table()[codes]
    space = letters == ord(" ")
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    ends = np.cumsum([len(text) for text in texts])
    return letters[keep], np.concatenate(([0], np.cumsum(keep)))[ends]


def symbols_of(letters: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One or two symbols for each letter, and how many symbols precede each letter and the end."""
    first, second = numbers[0, letters].astype(np.int32), numbers[1, letters]
    pairs = second > 0
    before = np.concatenate(([0], np.cumsum(1 + pairs)))
    symbols = np.repeat(first, 1 + pairs)
    symbols[before[1:][pairs] - 1] = second[pairs]
    return symbols, before


class SuffixAutomaton:
    """All substrings of a sequence of letter numbers, as a table of moves.

    ``moves[state * letters + letter]`` is twice the (scaled) next state, plus
    one if no longer match exists and a new phrase begins with the letter.
    """

    def __init__(self, sequence: list[int], letters: int):
        moves: list[dict[int, int]] = [{}]
        links, lengths, last = [-1], [0], 0
        for letter in sequence:
            new = len(moves)
            moves.append({})
            lengths.append(lengths[last] + 1)
            links.append(0)
            state = last
            while state >= 0 and letter not in moves[state]:
                moves[state][letter] = new
                state = links[state]
            if state >= 0:
                target = moves[state][letter]
                if lengths[state] + 1 == lengths[target]:
                    links[new] = target
                else:
                    copy = len(moves)
                    moves.append(dict(moves[target]))
                    lengths.append(lengths[state] + 1)
                    links.append(links[target])
                    while state >= 0 and moves[state].get(letter) == target:
                        moves[state][letter] = copy
                        state = links[state]
                    links[target] = links[new] = copy
            last = new
        # A letter that the sample lacks is a phrase of its own and leads back to the start.
        start = np.ones(letters, np.int32)
        for letter, state in moves[0].items():
            start[letter] = 2 * state * letters + 1
        table = np.tile(start, (len(moves), 1))
        for state, row in enumerate(moves):
            for letter, target in row.items():
                table[state, letter] = 2 * target * letters
        self.moves = table.ravel()


class LanguageModel:
    """Automata of a few languages over a common set of letters."""

    def __init__(self, samples: dict[str, str]):
        self.samples = {lang: text for lang, text in sorted(samples.items()) if text.strip()}
        self._built = None

    def __getstate__(self):
        return {"samples": self.samples, "_built": None}

    def _build(self):
        counts: dict[int, int] = defaultdict(int)
        sequences = {}
        for lang, text in self.samples.items():
            sequences[lang] = letters_of([text])[0]
            for code, n in zip(*np.unique(sequences[lang], return_counts=True)):
                counts[int(code)] += int(n)
        codes = sorted(counts, key=lambda code: (-counts[code], code))
        common, rare = codes[:MAX_LETTERS], codes[MAX_LETTERS:]
        # A rare letter is a pair of symbols, so that the tables of moves stay narrow.
        side = math.isqrt(max(0, len(rare) - 1)) + 1 if rare else 0
        numbers = np.zeros((2, 0x110000), np.int16)  # 0: a letter that no sample has, or no second symbol
        numbers[0, common] = np.arange(1, len(common) + 1)
        if rare:
            numbers[0, rare] = len(common) + 1 + np.arange(len(rare)) // side
            numbers[1, rare] = len(common) + 1 + side + np.arange(len(rare)) % side
        sequences = [symbols_of(letters, numbers)[0] for letters in sequences.values()]
        automata = [SuffixAutomaton(seq.tolist(), len(common) + 1 + 2 * side) for seq in sequences]
        bits = np.array([math.log2(max(2, len(seq))) for seq in sequences])
        self._built = numbers, automata, bits

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text in each language, times the bits of a phrase, and its letters."""
        if self._built is None:
            self._build()
        numbers, automata, bits = self._built
        letters, ends = letters_of(texts)
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
        n_letters = np.add.reduceat(np.append(letters != ord(" "), False), starts) * (ends > starts)
        symbols, before = symbols_of(letters, numbers)
        starts, ends = before[starts], before[ends]
        sizes = ends - starts
        pieces = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(texts)), pieces)
        order = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = starts[text] + order * STRETCH
        left = np.minimum(STRETCH, ends[text] - at)
        by_size = np.argsort(-left, kind="stable")  # long stretches first: the active ones stay a prefix
        at, left, text = at[by_size], left[by_size], text[by_size]
        active = len(left) - np.searchsorted(left[::-1], np.arange(STRETCH), side="right")
        costs = np.zeros((len(texts), len(automata)))
        for k, automaton in enumerate(automata):
            state, count = np.zeros(len(at), np.int32), np.ones(len(at), np.int32)
            for step in range(int(left[0]) if len(left) else 0):
                n = active[step]
                move = automaton.moves[state[:n] + symbols[at[:n] + step]]
                count[:n] += move & 1
                state[:n] = move >> 1
            costs[:, k] = np.bincount(text, count, len(texts)) * bits[k]
        return costs, n_letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text."""
        names = [*self.samples]
        if not texts or not names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        costs, n_letters = self.phrases(texts)
        best = costs.argmin(axis=1)
        # The share of the best language if each saved bit per eight letters doubles its odds.
        saved = (costs - costs.min(axis=1, keepdims=True)) * 8 / np.maximum(n_letters, 8)[:, None]
        scores = np.where(n_letters > 0, 1 / np.exp2(-saved).sum(axis=1), 0.0)
        return [names[k] if n else UNDETERMINED for k, n in zip(best, n_letters)], scores


    def knows(self, texts: list[str]) -> np.ndarray:
        """Which texts are in one of the languages, at least in part.

        A text in a foreign script, or of random letters, needs about a phrase
        for every letter, several times what the languages themselves need.  A
        text of very few letters is given the benefit of the doubt.
        """
        if not texts or not self.samples:
            return np.zeros(len(texts), bool)
        costs, n_letters = self.phrases(texts)
        return (n_letters > 0) & (costs.min(axis=1) <= FOREIGN_BITS * (n_letters + 3))


def learn_languages(labelled: DataFrame, sample_rows: int = 200, sample_letters: int = 40_000) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; rows where one is null are left out.

    Of each language about ``sample_rows`` different texts are read, chosen by a
    hash of the text, and ``sample_letters`` letters of them make its automaton.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    # The hash takes or leaves all copies of a text together, so copies do not count.
    different = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    counts = {row["lang"]: row["texts"] for row in different.collect()}
    if not counts:
        return LanguageModel({})
    spread = 1_000_000
    chosen = F.lit(False)
    for lang, count in counts.items():
        share = math.ceil(spread * min(1.0, sample_rows / count))
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(spread)) < share)
    # Equal lengths from every chosen text, so that no single text fills the sample, from anywhere in it.
    each = max(200, 2 * sample_letters // sample_rows)
    first = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.lit(1), F.length("text") - each + 1)) + 1
    sampled = rows.where(chosen).select("lang", F.substring("text", first.cast("int"), F.lit(each)).alias("text")).distinct()
    joined = sampled.groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    samples = {row["lang"]: row["text"][: 2 * sample_letters] for row in joined.collect()}
    shortest = min(len(text) for text in samples.values())
    return LanguageModel({lang: text[: max(shortest, sample_letters)] for lang, text in samples.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score`` of every row; a text without letters is ``und`` with score 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def identified(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, scores = model.predict(texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identified, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Rows whose text is in a learned language, with all their columns and without a shuffle.

    Texts without letters, in a foreign script or of random letters go.  With
    no language learned, all do.
    """
    return keep_rows(docs, text_col, model.knows)
