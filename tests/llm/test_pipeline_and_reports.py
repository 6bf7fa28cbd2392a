"""The corpus pipeline stage by stage, and what the reports derive from the operators.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakestrata.llm import bpe, reports

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row_key string, _items string, _n_words long"
WORDS = {
    "en": "the of and house baker hill road was worth way for all long river stone that with from this they were have".split(),
    "de": "der die das und ist haus bäcker hügel straße war wert weg für alle lang fluss stein mit von dies sie haben".split(),
}
FOREIGN = "昨日は友達と一緒に公園を散歩しました。天気がとても良かったです。みんなで写真を撮りました。"


def _rows() -> tuple[list[tuple], str]:
    rng = random.Random(11)
    text = lambda lang, n: " ".join(rng.choices(WORDS[lang], k=n))
    passage = text("en", 30)
    texts = [(text(lang, rng.randint(60, 120)), lang) for lang in ("en", "de") for _ in range(60)]
    base = texts[0][0]
    texts += [(base.replace(" ", "  "), "en"), (f"\n{base}", None)]  # 120, 121: exact copies of 0
    texts += [(base + " end", "en")]  # 122: nearly the same
    texts += [(passage, "en"), (f"{text('en', 500)} {passage}", "en"), (f"{text('en', 900)} {passage}", "en")]  # 123 to 125
    texts += [(None, "en"), ("", None), (" 12 ", "de"), (FOREIGN, None)]  # 126 to 129
    return [(i, value, lang, "web", 1, "k", "i", 7) for i, (value, lang) in enumerate(texts)], passage


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, passage = _rows()
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{path}/documents.parquet")
    items = [(1, passage), (2, None), (3, "never seen " * 10), (None, passage)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(df) -> set:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    everything = _ids(docs)
    expected = {
        "language identification": {126, 127, 128, 129},
        "exact copies": {0, 121, 127},  # the longest original stays; of the texts without content, the first
        "benchmark passages": {123, 124},  # of 125, less than a twentieth repeats the passage
    }
    for name, gone in expected.items():
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns
        assert everything - _ids(kept) == gone, name
        assert {row._items for row in kept.collect()} == {"i"}
    near = _ids(stages["near copies"](spark, docs, folder))
    assert {120, 121, 122} & near == set() and 0 in near


def test_whole_run_ends_in_token_ids_of_the_kept_texts(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    assert len({row.doc_id for row in found}) == len(found) >= 110
    for row in found:
        assert row.token_ids == tokenizer.encode(row.text, add_special_tokens=False).ids


def test_whole_run_without_documents(spark, scratch_dir):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []


def test_digests_of_the_reports(spark, folder):
    rows, passage = _rows()
    texts = {row[0]: row[1] or "" for row in rows}
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    sha = lambda data: hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
    ids = {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts.items()}
    for row in reports.token_round_trip(spark, folder).collect():
        assert row[1:] == (len(ids[row.doc_id]), sha(",".join(map(str, ids[row.doc_id]))), sha(texts[row.doc_id]))
    start = 0
    for row in reports.token_file_contents(spark, folder).orderBy("doc_id").collect():
        own = [*ids[row.doc_id], 2]
        assert row[1:] == (start, len(own), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own)))
        start += len(own)
    squeezed = {i: re.sub(r"\s", "", text) for i, text in texts.items()}
    sizes = Counter(squeezed.values())
    for row in reports.exact_copy_groups(spark, folder).collect():
        assert (row.group_size, row.text_sha256) == (sizes[squeezed[row.doc_id]], sha(squeezed[row.doc_id]))
        assert row.kept == (row.keep_id == row.doc_id)
    found = {row.doc_id: row for row in reports.benchmark_contamination(spark, folder).collect()}
    assert [(found[i].n_hit, found[i].n_items, found[i].contaminated) for i in (123, 124, 125, 126)] == [
        (30, 1, True), (30, 1, True), (30, 1, False), (0, 0, False)
    ]
    assert found[123].items_sha256 == sha("1") and found[126].items_sha256 == sha("")
    for report in (reports.repeated_word_passages, reports.repeated_byte_strings):
        found = {row.doc_id: row for row in report(spark, folder).collect()}
        assert found[126].kept_sha256 == found[127].kept_sha256 == sha("")
        assert found[129].n_removed == 0 and found[129].kept_sha256 == sha(FOREIGN)
        assert found[121].n_removed > 0


def test_held_out_rows_follow_the_checksum_of_their_id(spark, folder):
    found = reports.document_languages(spark, folder).collect()
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
    right = [row.lang_pred == ("en" if row.doc_id < 60 else "de") for row in found if row.doc_id < 120]
    assert all(right)
    assert {row.doc_id: row.lang_pred for row in found}[126] == "und"
