"""Sentiment classification: clean labelled texts, fit two models and compare them."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import require_columns, run_concurrently, stack_expr
from tillsight.functions.sql import literal, quoted
from tillsight.operators import metrics, text
from tillsight.operators.classifiers import (
    MAX_MODEL_BYTES,
    Classifier,
    fit_logistic_regression,
    fit_naive_bayes,
    validate_model_size,
)
from tillsight.operators.columns import normalize_column_name
from tillsight.operators.ranking import first_rows
from tillsight.operators.split import stratified_split
from tillsight.operators.tfidf import MAX_TERMS, Vectorizer
from tillsight.sources.csv_output import Tables, run_and_write_analyses, write_report
from tillsight.sources.inputs import Input, Location, has_extension, open_input
from tillsight.sources.labelled_lines import read_labelled_lines
from tillsight.sources.stop_words import english_stop_words
from tillsight.storage import checkpoint, stage

NAIVE_BAYES = "Naive Bayes"
LOGISTIC_REGRESSION = "Logistic Regression"

_TRAINERS = {NAIVE_BAYES: fit_naive_bayes, LOGISTIC_REGRESSION: fit_logistic_regression}


@dataclass(frozen=True)
class SentimentModels:
    """Named classifiers that share a vocabulary, for documents with a ``clean_text`` column."""

    vectorizer: Vectorizer
    classifiers: dict[str, Classifier]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_column: str,
        model_names: Sequence[str] = tuple(_TRAINERS),
        max_model_bytes: int = MAX_MODEL_BYTES,
    ) -> "SentimentModels":
        """Fit the vectorizer and classifiers.

        ``train_df`` is scanned several times, so materialize it first.
        """
        vectorizer, class_sizes = run_concurrently(
            train_df.sparkSession,
            lambda: Vectorizer.fit(train_df, "clean_text"),
            lambda: text.class_sizes(train_df, label_column),
        )
        vectors = vectorizer.transform(train_df, "clean_text")
        examples = checkpoint(vectors.selectExpr(quoted(label_column), "features"))
        fit_kwargs = {
            "width": vectorizer.width,
            "sizes": class_sizes,
            "max_model_bytes": max_model_bytes,
        }
        fit_tasks = (
            partial(_TRAINERS[name], examples, label_column, **fit_kwargs)
            for name in model_names
        )
        classifiers = run_concurrently(train_df.sparkSession, *fit_tasks)
        return cls(vectorizer, dict(zip(model_names, classifiers, strict=True)))

    def predict(
        self, documents: DataFrame, model: str, watched: str | None = None
    ) -> DataFrame:
        """Add the given model's ``predicted`` class and its ``probability``.

        If ``watched`` names a class, also add the probability of that class.
        """
        vectors = self.vectorizer.transform(documents, "clean_text")
        return self.classifiers[model].predict(vectors, watched).drop("features")

    def evaluate(self, test_df: DataFrame, key: str, label_column: str) -> "Evaluation":
        """Evaluate every model on held-out documents, identified and ordered by ``key``."""
        documents = test_df.selectExpr(
            quoted(key), "clean_text", f"{quoted(label_column)} AS actual"
        )
        scored_df = self.vectorizer.transform(documents, "clean_text")
        for name, classifier in self.classifiers.items():
            scored_df = classifier.guess(scored_df, name)
        return Evaluation(
            stage(scored_df.drop("features")), key, list(self.classifiers)
        )


@dataclass(frozen=True)
class Evaluation:
    """Test documents with their ``actual`` class and a column of predictions for each model."""

    tested: DataFrame
    key: str
    models: list[str]

    @cached_property
    def comparison(self) -> DataFrame:
        """Ranked scores for the models with at least one prediction."""
        return checkpoint(
            metrics.rank_models(metrics.model_scores(self.predictions(self.models)))
        )

    @cached_property
    def best_model(self) -> str | None:
        """The name of the model with the highest macro F1, or None if there are no predictions."""
        best_row = self.comparison.filter("model_rank = 1").first()
        return None if best_row is None else best_row.model

    def predictions(self, model_names: Sequence[str]) -> DataFrame:
        """Unpivot the non-null predictions to one row per document and model."""
        prediction_exprs = [(literal(name), quoted(name)) for name in model_names]
        unpivoted_df = self.tested.selectExpr(
            "*", stack_expr(prediction_exprs, model="string", predicted="string")
        )
        return unpivoted_df.filter("predicted IS NOT NULL").selectExpr(
            "model", quoted(self.key), "clean_text", "actual", "predicted"
        )

    def error_examples(self) -> DataFrame:
        """Return the first few test documents misclassified by the best model."""
        predictions = self.predictions([self.best_model] if self.best_model else [])
        errors = metrics.misclassified_examples(predictions, self.key)
        return errors.selectExpr("example_no", *map(quoted, predictions.columns))


def read_labelled_text(
    spark: SparkSession,
    source: Location,
    text_column: str | None = None,
    label_column: str | None = None,
    *,
    order: str | None = None,
    limit: int | None = None,
) -> Input:
    """Read documents as ``document_id``, ``text`` and normalised ``label``, dropping incomplete rows.

    ``.txt`` files are parsed as labelled lines; other inputs require ``text_column`` and
    ``label_column``. ``limit`` keeps only the first documents, which is useful for trial runs.
    """
    if isinstance(source, str) and has_extension(spark, source, "txt"):
        source = read_labelled_lines(spark, source)
        order = "line_id"
        text_column = "review_text"
        label_column = "sentiment"
    input_table = open_input(spark, source, order)
    require_columns(input_table.data, [text_column, label_column])
    input_table = input_table.ordered()
    documents = text.labelled_documents(
        input_table.rows, text_column, label_column
    ).selectExpr(
        f"{quoted(input_table.order)} AS document_id",
        f"string({quoted(text_column)}) AS text",
        "label",
    )
    if limit:
        documents = first_rows(documents, "document_id", limit)
    return Input(documents, "document_id", input_table.notes)


def classify_sentiment(
    spark: SparkSession,
    source: Location,
    output_dir: str,
    *,
    text_column: str | None = None,
    label_column: str | None = None,
    order: str | None = None,
    limit: int | None = None,
    stop_words: Collection[str] | None = None,
    lexicon: DataFrame | None = None,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> Tables:
    """Fit and evaluate both models on an 80/20 train/test split, and write the reports.

    Stop words default to English; lemmatization is skipped if no lexicon is given.
    Returns the written tables plus ``documents``, with each document's split and predictions.
    If logistic regression would exceed ``max_model_bytes``, the job fails before any cleaning.
    """
    input_table = read_labelled_text(
        spark, source, text_column, label_column, order=order, limit=limit
    )
    stop_words = english_stop_words() if stop_words is None else stop_words
    key = input_table.order
    labels, cleaned_df = run_concurrently(
        spark,
        lambda: text.distinct_labels(input_table.rows, "label"),
        lambda: text.clean_documents(
            input_table.rows, key, "text", stop_words, lexicon
        ),
    )
    validate_model_size(len(labels), MAX_TERMS, max_model_bytes)
    documents = stage(cleaned_df)

    def train_and_evaluate() -> Tables:
        split_df = stratified_split(documents, key, "label")
        train_df = split_df.filter("NOT is_test")
        models = SentimentModels.fit(train_df, "label", max_model_bytes=max_model_bytes)
        evaluation = models.evaluate(split_df.filter("is_test"), key, "label")
        report_tasks = (
            partial(_build_model_reports, evaluation, model, labels)
            for model in _TRAINERS
        )
        written_tables = run_and_write_analyses(
            spark,
            output_dir,
            partial(_build_comparison_tables, evaluation),
            *report_tasks,
        )
        return written_tables | {"documents": _join_predictions(split_df, evaluation)}

    def profile_documents() -> Tables:
        tables = {
            "class_distribution": text.label_distribution(documents, "label"),
            "top_words": text.label_top_words(documents, "label", "clean_text"),
        }
        return write_report(spark, tables | input_table.notes, output_dir)

    evaluation_tables, profile_tables = run_concurrently(
        spark, train_and_evaluate, profile_documents
    )
    return profile_tables | evaluation_tables


def _build_comparison_tables(evaluation: Evaluation) -> Tables:
    return {
        "model_comparison": evaluation.comparison,
        "error_examples": evaluation.error_examples(),
    }


def _build_model_reports(
    evaluation: Evaluation, model: str, labels: Sequence[str]
) -> Tables:
    predictions = evaluation.predictions([model])
    prefix = normalize_column_name(model)
    return {
        f"{prefix}_report": metrics.classification_report(predictions),
        f"{prefix}_confusion": metrics.confusion_matrix(predictions, labels),
    }


def _join_predictions(split_df: DataFrame, evaluation: Evaluation) -> DataFrame:
    """Return one row per document, with both models' predictions for those in the test set."""
    key = quoted(evaluation.key)
    test_df = evaluation.tested.selectExpr(
        key,
        "actual",
        "true AS is_test",
        f"{quoted(NAIVE_BAYES)} AS nb_predicted",
        f"{quoted(LOGISTIC_REGRESSION)} AS lr_predicted",
    )
    train_df = split_df.filter("NOT is_test").selectExpr(
        key, "label AS actual", "is_test"
    )
    return test_df.unionByName(train_df, allowMissingColumns=True).selectExpr(
        "*", f"string({literal(evaluation.best_model)}) AS best_model"
    )
