"""Ranked search: words that many queries share, and an index that reads its texts once."""

from __future__ import annotations

import os

from lakestrata.operators import text_search

COLOURS = ["red", "blue", "green", "grey", "pink", "black", "white", "brown", "amber", "ivory", "olive", "coral"]


def _texts(spark):
    # Made-up texts: each has a colour in some repeats, and most have words that all queries share.
    rows = [(f"{n:03d}", " ".join([COLOURS[n % 11]] * (n % 3) + ["the"] * (n % 4) + ["New"] * (n % 5) + ["x"] * (n % 7))) for n in range(200)]
    return spark.createDataFrame([*rows, ("null", None), ("none", "")], "id string, text string")


def test_queries_with_shared_words_find_what_each_finds_alone(spark, scratch_dir):
    index = os.path.join(scratch_dir, "index")
    text_search.write_index(_texts(spark), index)
    # The last colour is in no text; the last query has nothing but shared words.
    queries = [f"{colour} the new" for colour in COLOURS] + ["new the"]
    asked = spark.createDataFrame([(query,) for query in queries], "query string")
    together = sorted(map(tuple, text_search.search(spark, index, asked).collect()))
    assert len(together) == 10 * len(queries)
    for query in (queries[0], queries[7], queries[11], queries[12]):
        alone = text_search.search(spark, index, asked.where(asked["query"] == query)).collect()
        assert sorted(map(tuple, alone)) == [row for row in together if row[0] == query]


def test_index_reads_each_text_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = _texts(spark)
    text_search.write_index(texts.mapInArrow(counted, texts.schema), os.path.join(scratch_dir, "index"))
    assert read.value == texts.count()
