"""Ranked full-text search over a stored word index, for many queries at once.

The index has a row for each text and each different word in it, sorted by word
so that a search reads only the parts that hold its words.  Texts are ranked by
the BM25 formula: rare words count more, repeats less each time, and long texts
are held to more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.session import checkpoint

WORD = r"([\p{L}\p{Nd}\p{M}]+)"
FEW_WORDS = 1_000
OWN_QUERIES = 8


def words_of(text) -> Column:
    """Lower-cased words: the longest runs of letters, digits and combining marks."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 1)


def _counted(words: str) -> Column:
    """Each different word of a sorted, non-empty array and how often it occurs, as ``word`` and ``n``."""
    last = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: ~F.get(words, i - 1).eqNullSafe(F.get(words, i)))
    runs = F.transform(last, lambda i: F.struct(F.get(words, i - 1).alias("word"), i.alias("last")))
    before = F.concat(F.array(F.lit(0)), last)
    return F.zip_with(runs, before, lambda run, start: F.when(run.isNotNull(), F.struct(run["word"].alias("word"), (run["last"] - start).alias("n"))))


def write_index(texts: DataFrame, path: str, id_col: str = "id", text_col: str = "text") -> None:
    """Store the word index of all non-null texts in a new folder.

    ``postings`` has ``word``, ``id``, ``n`` (how often) and ``n_words`` (of the
    text); ``totals`` the numbers of texts and words.  ``texts`` holds the sorted
    words of each text, so that the texts are found and split only once.
    """
    split = texts.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.sort_array(words_of(text_col)).alias("words"))
    split.write.parquet(f"{path}/texts")
    split = texts.sparkSession.read.schema(split.schema).parquet(f"{path}/texts").withColumn("n_words", F.size("words"))
    split.agg(F.count("*").alias("n_texts"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words")).write.parquet(f"{path}/totals")
    each = split.where("n_words > 0").select("id", "n_words", F.explode(_counted("words")).alias("of")).where("of IS NOT NULL")
    postings = each.select("of.word", "id", "n_words", "of.n")
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{path}/postings")


def _top(scores: DataFrame, key: str, top: int) -> DataFrame:
    """The ``top`` best rows of each ``key``, with their ``rank``."""
    best = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return scores.withColumn("score", F.round("score", 6)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def search(spark: SparkSession, path: str, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best texts of each different text in ``query``: ``rank``, ``id`` and ``score``.

    A text needs at least one of the query's words; their order, case and
    repeats don't matter.  Ties go to the smaller id.

    Words in more than ``OWN_QUERIES`` queries are scored once for each
    different set of them, not for each query.  A text with none of a query's
    other words can only be among its best if it is among the best of that set.
    """
    postings = spark.read.parquet(f"{path}/postings")
    n_texts, n_words = spark.read.parquet(f"{path}/totals").first()
    asked = checkpoint(queries.select("query").distinct().select("query", F.explode(F.array_distinct(words_of("query"))).alias("word")))
    few = [row[0] for row in asked.select("word").distinct().limit(FEW_WORDS + 1).collect()]
    if len(few) <= FEW_WORDS:  # the scan can skip files by a list of words; a join alone finds the same rows
        postings = postings.where(F.col("word").isin(few))
    spread = postings.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n_with"))
    rarity = F.log(1 + (F.lit(n_texts) - F.col("n_with") + 0.5) / (F.col("n_with") + 0.5))
    use = asked.groupBy("word").agg((F.count("*") > OWN_QUERIES).alias("common"))
    weighed = checkpoint(asked.join(use, "word").join(spread, "word").select("query", "word", "common", rarity.alias("rarity")))
    mean = n_words / n_texts if n_words else 1.0
    share = F.col("n") * 2.2 / (F.col("n") + 0.3 + 0.9 * F.col("n_words") / F.lit(mean))

    def scores(words: DataFrame, key: str) -> DataFrame:
        return postings.join(words, "word").groupBy(key, "id").agg(F.sum(F.col("rarity") * share).alias("score"))

    own = scores(weighed.where("NOT common"), "query")
    if weighed.where("common").isEmpty():
        return _top(own, "query", top).select("query", "rank", "id", "score")
    sets = weighed.where("common").groupBy("query").agg(F.array_join(F.sort_array(F.collect_list("word")), " ").alias("words"))
    members = weighed.where("common").join(sets, "query").select("words", "word", "rarity").distinct()
    shared = checkpoint(scores(members, "words"))
    more = shared.withColumnRenamed("score", "more")
    whole = own.join(sets, "query", "left").join(more, ["words", "id"], "left")
    whole = whole.select("query", "id", (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
    either = _top(whole, "query", top).select("query", "id", "score").unionByName(
        sets.join(_top(shared, "words", top), "words").select("query", "id", "score")
    )
    return _top(either.groupBy("query", "id").agg(F.max("score").alias("score")), "query", top).select("query", "rank", "id", "score")
