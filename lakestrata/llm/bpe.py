"""Byte-pair encoding with batched merge rounds, and decoding.

The new words of a batch lie one after the other in one flat symbol array.
Each round finds the rank of every adjacent pair by binary search over the
sorted pair keys and merges, in all words at once, the pair of lowest rank in
each word.  A pair's rank is looked up again only where a neighbour changed.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import slices, texts_of

# Contractions, then words, numbers and other runs with their leading space,
# then white space; the published split pattern of byte-level vocabularies.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.json"
NO_RANK = np.iinfo(np.int32).max
MARKS = frozenset('.,;:!?')
CACHE_BYTES = 128 << 20
ENTRY_BYTES = 250  # of Python objects, besides their content


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class PartCache(dict):
    """Encoded parts of texts (int32 ids as bytes), filled for many new parts at once.

    A text is cut before every space that a non-space follows.  No token
    crosses such a cut, so parts can be encoded apart and reused.  A key is a
    part without the space that it begins with.  The first part of a text has
    none; its key has a space before a non-space, as no other part.
    """

    CUT = regex.compile(r" (?=\S)")
    ODD = regex.compile(r" (?:\s|$)")
    FIRST = " \0"

    def __init__(self, merge_words, encode_parts, is_word=str.isalpha):
        super().__init__()
        self.merge_words, self.encode_parts, self.is_word, self.held = merge_words, encode_parts, is_word, 0

    def key(self, part: str) -> str:
        """The key of a part that is written out whole."""
        return part[1:] if part.startswith(" ") else self.FIRST + part

    def keep(self, keys: list[str], ids: list[bytes]) -> None:
        """Add encoded parts, and their size to what is held."""
        before = len(self)
        self.update(zip(keys, ids))
        self.held += ENTRY_BYTES * (len(self) - before) + 4 * sum(map(len, keys)) + sum(map(len, ids))

    def parts(self, text: str) -> list[str]:
        """The parts of a text, without the space that each but the first begins with."""
        return self.CUT.split(text) if self.ODD.search(text) else text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        split = [self.parts(text) for text in texts]
        for parts in split:
            parts[0] = self.FIRST + parts[0]
        new = set().union(*split).difference(self)
        # Most new parts are one word of letters. The others may hold such words, so they come after.
        words = list(filter(self.is_word, new))
        self.keep(words, self.merge_words([b" " + word.encode() for word in words]))
        others = list(new.difference(words))
        ids = self.encode_parts([p[2:] if p.startswith(self.FIRST) else " " + p for p in others])
        self.keep(others, ids)
        return [np.frombuffer(b"".join(map(self.__getitem__, parts)), np.int32) for parts in split]


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        vocab, merges = content["model"]["vocab"], content["model"]["merges"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special = special
        self.tokens = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        self.size = len(self.tokens)
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        # A special token of letters could be part of a word.
        is_word = str.isalpha if not any(token.strip().isalpha() for token in special) else lambda part: False
        self.cache = PartCache(self.merge_words, self._encode_parts, is_word)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each non-empty word, as the bytes of int32 numbers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ranks = np.full(len(symbols), NO_RANK, np.int32)  # of the pair that begins at each symbol
        changed = np.flatnonzero(word[:-1] == word[1:])
        done_words, done_symbols = [], []
        while len(symbols):
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.minimum.reduceat(ranks, starts)
            lowest_here = np.repeat(lowest, np.diff(starts, append=len(word)))
            stay = lowest_here != NO_RANK
            if not stay.all():
                done_words.append(word[~stay])
                done_symbols.append(symbols[~stay].astype(np.int32))
                symbols, word, ranks, lowest_here = symbols[stay], word[stay], ranks[stay], lowest_here[stay]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest_here)
            # Of equal pairs that overlap, as in "aaa", every second one is merged.
            first = np.diff(at, prepend=-2) != 1
            if not first.all():
                run_start = at[first][np.cumsum(first) - 1]
                at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            # The pairs at a merged symbol and at the one before it have new ranks.
            touched = np.zeros(len(symbols), bool)
            touched[at] = True
            symbols, word, ranks, touched = symbols[stay], word[stay], ranks[stay], touched[stay]
            touched[:-1] |= touched[1:]
            ranks[touched] = NO_RANK
            touched[:-1] &= word[:-1] == word[1:]
            touched[-1] = False
            changed = np.flatnonzero(touched)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        flat = symbols[np.argsort(word, kind="stable")].tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def _split(self, part: str) -> list[str]:
        """The words of a part; the pattern is slow, and most parts are letters with at most a mark behind them."""
        letters = part.removeprefix(" ")
        if letters.isalpha():
            return [part]
        if letters[-1:] in MARKS and letters[:-1].isalpha():
            return [part[:-1], part[-1]]
        return self.words.findall(part)

    def _words(self, part: str) -> list:
        """The words of a part, with the ids of special tokens between them."""
        pieces: list = []
        for piece in self.specials.split(part):
            pieces += [self.special[piece]] if piece in self.special else self.words.findall(piece)
        return pieces

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encode parts by their words; a word that the cache holds, as a part or from one, is not merged again."""
        split = list(map(self._split, parts))
        if self.specials and self.specials.search("\n".join(parts)):
            split = [self._words(part) if self.specials.search(part) else words for part, words in zip(parts, split)]
        ids: dict = {i: np.int32(i).tobytes() for i in self.special.values()}
        words = list(set(chain.from_iterable(split)).difference(ids))
        keys = list(map(self.cache.key, words))
        ids.update(zip(words, map(self.cache.get, keys)))
        new = [(word, key) for word, key in zip(words, keys) if ids[word] is None]
        if new:
            words, keys = map(list, zip(*new))
            merged = self.merge_words([word.encode() for word in words])
            ids.update(zip(words, merged))
            self.cache.keep(keys, merged)
        find = ids.__getitem__
        return [find(pieces[0]) if len(pieces) == 1 else b"".join(map(find, pieces)) for pieces in split]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the strings of special tokens become their ids."""
        return self.cache.encode(texts)

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, read once per Python process."""
    if path not in _codecs:
        _codecs[path] = BytePairCodec(path)
    return _codecs[path]


def encode(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", folder: str | None = None) -> DataFrame:
    """Add the token ids of each whole text; null and empty texts have none.

    The vocabulary file must lie in ``folder`` (default: TOKENIZER_DIR) on
    every machine.  A column named ``ids_col`` is replaced.
    """
    rows = docs.drop(ids_col)
    names = rows.columns
    # The driver names the columns only; tasks find the file by their own environment.
    schema = rows.withColumn(ids_col, F.array().cast("array<int>")).schema

    def encoded(batches):
        own = codec(vocabulary_path(folder))
        for batch in slices(batches, text_col):
            ids = own.encode(texts_of(batch, text_col))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*names, ids_col])

    return rows.mapInArrow(encoded, schema)


def decode(docs: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded", folder: str | None = None) -> DataFrame:
    """Add the text of each row's token ids; null ids give an empty text."""
    rows = docs.drop(text_col)
    names = rows.columns
    schema = rows.withColumn(text_col, F.lit("")).schema

    def decoded(batches):
        own = codec(vocabulary_path(folder))
        for batch in batches:
            texts = [own.decode(ids or []) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, text_col])

    return rows.mapInArrow(decoded, schema)
