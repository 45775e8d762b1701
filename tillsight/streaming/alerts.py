"""Negative sentiment alerts for posts, using a model that is trained once and persisted."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import collect_bounded, create_local_df, run_concurrently
from tillsight.functions.sql import literal
from tillsight.operators.classifiers import LinearClassifier
from tillsight.operators.feedback import NEGATIVE
from tillsight.operators.text import clean_documents
from tillsight.operators.tfidf import Vectorizer
from tillsight.plans.sentiment import NAIVE_BAYES, SentimentModels
from tillsight.storage import is_write_complete, stage, write_whole

_PARAMETERS_SCHEMA = (
    "stop_words array<string>, terms array<string>, idf array<double>, "
    "labels array<string>, weights array<double>, intercepts array<double>"
)
_LEXICON_SCHEMA = "form string, lemma string"


@dataclass(frozen=True)
class AlertModel:
    """All artifacts needed to classify raw text consistently across stream restarts."""

    stop_words: Collection[str]
    lexicon: DataFrame
    vectorizer: Vectorizer
    classifier: LinearClassifier

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        key: str,
        text: str,
        label: str,
        stop_words: Collection[str],
        lexicon: DataFrame,
    ) -> "AlertModel":
        """Fit Naive Bayes on raw labelled texts."""
        documents = stage(clean_documents(train_df, key, text, stop_words, lexicon))
        models = SentimentModels.fit(documents, label, [NAIVE_BAYES])
        return cls(
            stop_words, lexicon, models.vectorizer, models.classifiers[NAIVE_BAYES]
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a fully written model."""
        return all(
            is_write_complete(spark, f"{model_dir}/{name}")
            for name in ("parameters", "lexicon")
        )

    def save(self, model_dir: str) -> None:
        """Save the model as two Parquet tables."""
        spark = self.lexicon.sparkSession
        row = (
            sorted(self.stop_words),
            self.vectorizer.terms,
            self.vectorizer.idf,
            self.classifier.labels,
            self.classifier.weights.ravel(),
            self.classifier.intercepts,
        )
        params_df = create_local_df(spark, [row], _PARAMETERS_SCHEMA)
        run_concurrently(
            spark,
            partial(write_whole, params_df, f"{model_dir}/parameters"),
            partial(write_whole, self.lexicon, f"{model_dir}/lexicon"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "AlertModel":
        """Load a model written by ``save``."""
        params_df = spark.read.schema(_PARAMETERS_SCHEMA).parquet(
            f"{model_dir}/parameters"
        )
        (params,) = collect_bounded(params_df, 1, "models in one folder").to_pylist()
        vectorizer = Vectorizer(params["terms"], np.array(params["idf"]))
        weights = np.reshape(params["weights"], (-1, vectorizer.width))
        return cls(
            params["stop_words"],
            spark.read.schema(_LEXICON_SCHEMA).parquet(f"{model_dir}/lexicon"),
            vectorizer,
            LinearClassifier(params["labels"], weights, np.array(params["intercepts"])),
        )

    def alerts(self, posts: DataFrame, key: str, text: str) -> DataFrame:
        """Return posts classified as negative, with ``negative_probability`` replacing the text.

        Scoring is stateless, so each micro-batch of a stream can be processed independently.
        """
        documents = clean_documents(posts, key, text, self.stop_words, self.lexicon)
        # Stage batch input: cleaning and scoring in the same task would hold two Python workers.
        documents = documents if posts.isStreaming else stage(documents)
        scored_df = self.classifier.predict(
            self.vectorizer.transform(documents, "clean_text")
        )
        negative_df = scored_df.filter(
            f"predicted = {literal(NEGATIVE)}"
        ).withColumnRenamed("probability", "negative_probability")
        return negative_df.drop("clean_text", "features", "predicted")
