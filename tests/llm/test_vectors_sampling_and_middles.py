"""Near embeddings, importance resampling and fill-in-middle texts against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lakestrata.llm import fill_in_middle, resampling, vector_copies

VECTOR_SCHEMA = "vec_id long, embedding array<float>, row long, cell string"


def made_up_vectors() -> list[tuple]:
    """Tight and loose groups, copies, scaled copies, single vectors and unusable ones."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(40, 12))
    found = [list(map(float, centers[i % 40] + rng.normal(size=12) * (i % 5) / 12)) for i in range(600)]
    found += [found[0]] * 150 + [[3.0 * x for x in found[1]], [0.0] * 12, None, [], [1.0, None] + [0.0] * 10]
    found += [[float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0], [2.0, 4.0], [1e30] * 12, [1e-30] * 12]
    keys = rng.permutation(len(found)).tolist()
    return [(key, vector, 1, "x") for key, vector in zip(keys, found)] + [(5, found[3], 1, "x"), (None, found[3], 1, "x")]


def plain_links(rows: list[tuple], cosine: float) -> list[tuple]:
    """Id, number of links and component of every row, each vector compared with each other one."""
    def unit(vector):
        if not vector or any(x is None or not math.isfinite(x) for x in vector) or not any(vector):
            return None
        single = np.array(vector, np.float32).astype(float)
        single = single / np.abs(single).max()
        return single / np.linalg.norm(single)

    units = [unit(row[1]) for row in rows]
    near = [
        [j for j, other in enumerate(units) if i != j and own is not None and other is not None and len(own) == len(other) and own @ other >= cosine]
        for i, own in enumerate(units)
    ]
    component: dict[int, int | None] = {}
    for i in range(len(rows)):
        if i not in component:
            reached, waiting = {i}, [i]
            while waiting:
                new = set(near[waiting.pop()]) - reached
                reached |= new
                waiting += new
            least = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
            component |= dict.fromkeys(reached, least)
    return [(row[0], len(near[i]), component[i]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("block_rows", [100, 100_000])
@pytest.mark.parametrize("cosine", [0.9, 0.5])
def test_vector_links_equal_a_comparison_of_all_pairs(spark, block_rows, cosine):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).repartition(4)
    found = vector_copies.vector_links(df, cosine=cosine, block_rows=block_rows).collect()
    assert Counter(map(tuple, found)) == Counter(plain_links(rows, cosine))


def test_one_vector_of_each_group_stays_with_all_columns(spark):
    rows = [(1, [1.0, 0.0], 7, "a"), (2, [1.0, 0.1], 7, "b"), (3, [0.0, 1.0], 7, "c"), (4, None, 7, "d")]
    kept = vector_copies.drop_near_vectors(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert kept.columns == ["vec_id", "embedding", "row", "cell"]
    assert sorted(row.vec_id for row in kept.collect()) == [1, 3, 4]


def test_no_vectors(spark):
    assert vector_copies.vector_links(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
    only = spark.createDataFrame([(1, None, 1, "x")], VECTOR_SCHEMA)
    assert [tuple(row) for row in vector_copies.vector_links(only).collect()] == [(1, 0, 1)]


@pytest.mark.parametrize("size", [2, 64])
def test_trees_of_any_shape_find_all_pairs(size):
    rng = np.random.default_rng(size)
    vectors = np.repeat(rng.normal(size=(30, size)), 40, axis=0) + rng.normal(size=(1200, size)) * rng.choice([0, 0.001, 0.1], (1200, 1))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    for cosine in (0.3, 0.9, 0.9999):
        a, _ = vector_copies.Tree.plant(vectors[:700])
        b, _ = vector_copies.Tree.plant(vectors[700:])
        links = vector_copies.Links(700, 500, False)
        vector_copies.traverse(a, b, cosine, links)
        close = a.vectors @ b.vectors.T >= cosine
        counts, _ = links.result()
        assert counts.tolist() == [*close.sum(axis=1), *close.sum(axis=0)]


# -- importance resampling --------------------------------------------------------------


DOC_SCHEMA = "doc_id long, text string, at long, rank string"


def made_up_docs() -> list[tuple]:
    rng = random.Random(8)
    words = ["alpha", "Beta", "gamma9", "délta", "epsilon" * 20, "z", "中文字" * 30, "q7"]
    texts = [None, "", " -- ", "one", *("".join(w + rng.choice([" ", ", ", "\n"]) for w in rng.choices(words, k=rng.randint(0, 60))) for _ in range(300))]
    texts += texts[10:40]
    return [(key, text, 1, "x") for key, text in enumerate(texts)] + [(None, texts[20], 1, "x"), (12, texts[12], 1, "x")]


def plain_resample(docs: list[tuple], target: list[str], percent: int) -> list[tuple]:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        words = pattern.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    source = [features(row[1]) for row in docs]
    s = Counter(b for _, own in source for b in own)
    t = Counter(b for text in target for b in features(text)[1])
    n_s, n_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
    rows = []
    for (key, *_), (n_words, own) in zip(docs, source):
        drawn = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        rows.append((key, n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    fit = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[4], row[0] is None, row[0]))
    ranked = [(*row, rank) for rank, row in enumerate(fit[: percent * len(fit) // 100], 1)]
    return ranked + [(*row, None) for row in (Counter(rows) - Counter(row[:5] for row in ranked)).elements()]


@pytest.mark.parametrize("percent", [0, 5, 60, 100])
def test_resampling_equals_a_sort_of_all_scores(spark, percent):
    docs, target = made_up_docs(), ["alpha beta Gamma9 alpha", "z z z", None]
    df = spark.createDataFrame(docs, DOC_SCHEMA).repartition(5)
    found = resampling.resample(df, spark.createDataFrame([(text,) for text in target], "text string"), percent=percent)
    assert Counter(map(tuple, found.collect())) == Counter(plain_resample(docs, target, percent))


def test_tied_scores_are_drawn_by_id(spark):
    rows = spark.createDataFrame([(value,) for value in [5, -7, 5, 5, 10**15, 0]], "v long")
    for wanted, cut in ((1, -7), (2, 0), (3, 5), (5, 5), (6, 10**15)):
        assert resampling.least_reaching(rows, rows["v"], wanted) == cut


def test_resampling_without_documents(spark):
    none = spark.createDataFrame([], DOC_SCHEMA)
    found = resampling.resample(none, none)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert found.collect() == []


# -- fill in the middle --------------------------------------------------------------------


def plain_middle(key, text: str) -> tuple:
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digits = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_cuts_between_tokens_and_is_undone(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "\n\t", "a", " a ", "a<P>b c", "x < <S", "ends\x1f\x85"]
    texts += ["".join(rng.choices("ab<PSM> \n\té😀　", k=rng.randint(0, 60))) for _ in range(300)] + ["long word " * 30_000]
    rows = [(key, text, "x", 1) for key, text in enumerate(texts)] + [(None, "no id here", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, place long").repartition(3)
    found = fill_in_middle.fill_in_middle(docs)
    found = found.withColumn("back", fill_in_middle.restored(found["rearranged"], found["form"]))
    assert found.columns[:3] == ["doc_id", "text", "place"]
    result = found.drop("place").collect()
    assert len(result) == len(rows)
    assert {row.form for row in result} == {"plain", "psm", "spm"}
    for row in result:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.rearranged) == plain_middle(row.doc_id, row.text or "")
        assert row.back == (row.text or "")


def test_fill_in_middle_without_documents(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_ranks_in_a_wavelet_matrix():
    symbols = np.random.default_rng(1).integers(0, 4, 500).astype(np.uint8)
    matrix = fill_in_middle.WaveletMatrix(symbols, 2)
    for symbol in range(4):
        expected = np.concatenate(([0], np.cumsum(symbols == symbol)))
        assert matrix.rank(symbol, np.arange(501)).tolist() == expected.tolist()
