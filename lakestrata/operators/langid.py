"""Post language identification with Spark ML.

Posts whose language is known train a multinomial naive Bayes model over
hashed character trigrams of the lower-cased text; the model then fills in
posts whose language is missing or undetermined (``und``).  Feature
extraction and scoring are Spark ML transformers, so both run distributed
over whole texts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_LANGS = ("und",)
HASH_FEATURES = 1 << 18


def with_chars(posts: DataFrame) -> DataFrame:
    """Add ``chars``: the lower-cased text, padded with spaces, as single characters."""
    text = F.concat(F.lit(" "), F.lower(F.coalesce(F.col("text"), F.lit(""))), F.lit(" "))
    return posts.withColumn("chars", F.split(text, ""))


def known_language(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("lang").isNotNull() & ~F.col("lang").isin(*UNKNOWN_LANGS))


def fit_language_model(train: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Fit trigram naive Bayes on posts with a known ``lang``."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="lang", outputCol="label", handleInvalid="keep"),
            NGram(n=3, inputCol="chars", outputCol="grams"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_FEATURES),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(with_chars(known_language(train)))


def predict_language(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``predicted_lang`` and its posterior ``confidence``."""
    labels = model.stages[0].labels
    scored = model.transform(with_chars(posts).drop("label"))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels).transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability"))).drop(
        "chars", "grams", "features", "rawPrediction", "probability", "prediction"
    )


def fill_languages(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Posts with ``lang`` filled in where missing or undetermined.

    Columns: id, lang_given, lang, filled (true where predicted), confidence.
    """
    missing = posts.where(F.col("lang").isNull() | F.col("lang").isin(*UNKNOWN_LANGS))
    known = known_language(posts)
    predicted = predict_language(model, missing).select(
        "id",
        F.col("lang").alias("lang_given"),
        F.col("predicted_lang").alias("lang"),
        F.lit(True).alias("filled"),
        "confidence",
    )
    kept = known.select(
        "id",
        F.col("lang").alias("lang_given"),
        "lang",
        F.lit(False).alias("filled"),
        F.lit(None).cast("double").alias("confidence"),
    )
    return kept.unionByName(predicted)
