"""Multinomial Naive Bayes and logistic regression over sparse ``features``.

Both are linear in the features, so they share a model representation and scoring logic.
"""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.frames import aggregate, create_local_df, with_columns
from tillsight.functions.sql import literal, quoted
from tillsight.operators.text import class_sizes
from tillsight.operators.tfidf import feature_entries
from tillsight.storage import checkpoint, stage

logger = logging.getLogger(__name__)

SMOOTHING = 1.0
INVERSE_PENALTY = 1.0
MAX_ITERATIONS = 1_000
# Memory limit for the weights that one process holds at a time.
MAX_MODEL_BYTES = 128 * 2**20

_TOLERANCE = 1e-6
# (Minimum sum of squares per term, maximum margin of the synthetic row that provides it.)
# The multinomial loss overflows near a margin of 700, so its row weights cannot be negligible.
_BINARY_FLOOR = (16.0, math.inf)
_MULTINOMIAL_FLOOR = (0.5, 300.0)
# Above this, real feature values would be lost to rounding error in MLlib's running variance.
_MAX_FLOOR_VALUE = 1e6
# Maximum change that a synthetic row may cause in a coefficient.
_MAX_FLOOR_PULL = 0.002
# Every iteration is a job, so tasks with fewer documents than this would be mostly overhead.
_DOCUMENTS_PER_TASK = 100_000
# Scores closer than this differ only by rounding and count as a tie.
_TIE_TOLERANCE = 1e-12
# Running prediction: the best class, its score, the softmax denominator relative to that score,
# and the score of the ``watched`` class.
_PREDICTION_TYPE = (
    "struct<predicted: string, score: double, odds: double, watched: double>"
)
_NULL_PREDICTION = f"cast(NULL AS {_PREDICTION_TYPE})"
_ARROW_PREDICTION_TYPE = pa.struct(
    {
        "predicted": pa.string(),
        "score": pa.float64(),
        "odds": pa.float64(),
        "watched": pa.float64(),
    }
)


class Classifier(ABC):
    """A fitted model. ``labels`` is in code point order, or empty if fitting was not possible."""

    labels: list[str]

    def judge(self, df: DataFrame, watched: str | None = None) -> DataFrame:
        """Add the most likely class as ``predicted``, along with its ``probability``.

        Ties resolve to the first label. Both columns are null if the model has no classes. If
        ``watched`` names a class, its probability is added as ``watched_probability``.
        """
        output_exprs = {
            "predicted": "_verdict.predicted",
            "probability": "1 / _verdict.odds",
        }
        if watched is not None:
            output_exprs["watched_probability"] = (
                "exp(_verdict.watched - _verdict.score) / _verdict.odds"
            )
        if self.labels:
            scored_df = self.challenge(df.drop("_verdict"), watched)
        else:
            scored_df = with_columns(df, {"_verdict": _NULL_PREDICTION})
        return with_columns(scored_df, output_exprs).drop("_verdict")

    def predict(self, df: DataFrame, watched: str | None = None) -> DataFrame:
        """Score rows like ``judge``, but return no rows if the model has no classes."""
        return self.judge(df if self.labels else df.filter("false"), watched)

    def guess(self, df: DataFrame, name: str) -> DataFrame:
        """Add only the predicted class as column ``name``, for output that will be materialized."""
        return self.judge(df).withColumnRenamed("predicted", name).drop("probability")

    @abstractmethod
    def challenge(self, df: DataFrame, watched: str | None) -> DataFrame:
        """Score this model's classes into ``_verdict``, merging with any existing prediction."""


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """A linear model with a weight vector and intercept per class. Supports streaming input."""

    labels: list[str]
    weights: np.ndarray
    intercepts: np.ndarray

    def guess(self, df: DataFrame, name: str) -> DataFrame:
        # Keep the UDF deterministic so that Spark sends the features to Python once for all models.
        prediction = self._scorer(df, None)("features", F.expr(_NULL_PREDICTION))
        return df.withColumn(name, prediction["predicted"])

    def challenge(self, df: DataFrame, watched: str | None) -> DataFrame:
        # Prevent pushdown of later filters on the prediction, which would score every row twice.
        score_udf = self._scorer(df, watched).asNondeterministic()
        # If features are the only input, Spark scores them in the Python worker that computes them.
        previous_columns = ["_verdict"] if "_verdict" in df.columns else []
        return df.withColumn("_verdict", score_udf("features", *previous_columns))

    def _scorer(self, df: DataFrame, watched: str | None) -> Callable[..., Column]:
        sc = df.sparkSession.sparkContext
        broadcast_model = sc.broadcast((self.labels, self.weights, self.intercepts))

        @F.arrow_udf(_PREDICTION_TYPE)
        def score_batch(features: pa.Array, *previous_columns: pa.Array) -> pa.Array:
            previous = (
                previous_columns[0]
                if previous_columns
                else pa.nulls(len(features), _ARROW_PREDICTION_TYPE)
            )
            return _update_best_classes(
                features, previous, *broadcast_model.value, watched
            )

        return score_batch


@dataclass(frozen=True)
class StoredNaiveBayes(Classifier):
    """Naive Bayes backed by a table of summed weights, loaded one block of classes at a time."""

    labels: list[str]
    log_priors: np.ndarray
    totals: DataFrame
    width: int
    smoothing: float
    block_classes: int

    def block(self, start: int) -> LinearClassifier:
        """Load up to ``block_classes`` classes, beginning at index ``start``, as a linear model."""
        class_slice = slice(start, start + self.block_classes)
        totals = self.totals.filter(
            f"label >= {class_slice.start} AND label < {class_slice.stop}"
        ).toArrow()
        label, position, total = map(
            np.asarray, totals.select(["label", "position", "total"])
        )
        counts = np.full(
            (len(self.labels[class_slice]), self.width), float(self.smoothing)
        )
        counts[label - start, position] += total
        likelihoods = counts / counts.sum(axis=1, keepdims=True)
        return LinearClassifier(
            self.labels[class_slice], np.log(likelihoods), self.log_priors[class_slice]
        )

    def challenge(self, df: DataFrame, watched: str | None) -> DataFrame:
        for start in range(0, len(self.labels), self.block_classes):
            df = checkpoint(self.block(start).challenge(df, watched))
        return df


def fit_naive_bayes(
    train: DataFrame,
    label: str,
    width: int,
    smoothing: float = SMOOTHING,
    sizes: Mapping[str, int] | None = None,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> Classifier:
    """Fit Naive Bayes on feature vectors of length ``width`` with a single grouped sum.

    Likelihoods are smoothed but priors are not, whereas MLlib's ``NaiveBayes`` smooths both. A
    model larger than ``max_model_bytes`` is kept as a table. Pass precomputed ``class_sizes`` as
    ``sizes`` to avoid a scan.
    """
    sizes = class_sizes(train, label) if sizes is None else sizes
    labels = list(sizes)
    doc_counts = np.array(list(sizes.values()), dtype=float)
    totals = aggregate(
        feature_entries(_index_labels(train, label, labels), "label"),
        ["label", "position"],
        "sum(weight) AS total",
    )
    block_classes = max(1, max_model_bytes // (8 * width))
    fits_in_memory = len(labels) <= block_classes
    log_priors = np.log(doc_counts / doc_counts.sum())
    totals = totals if fits_in_memory else stage(totals)
    model = StoredNaiveBayes(
        labels, log_priors, totals, width, smoothing, block_classes
    )
    return model.block(0) if fits_in_memory else model


def validate_model_size(num_classes: int, width: int, max_model_bytes: int) -> None:
    """Raise if the logistic regression weights, which the solver holds at once, are too large."""
    if 8 * num_classes * width > max_model_bytes:
        raise ValueError(
            f"Logistic regression on {num_classes:,} classes needs {8 * num_classes * width:,} bytes of "
            "weights. Merge stray labels, or raise --max-model-bytes and the application's memory."
        )


def fit_logistic_regression(
    train: DataFrame,
    label: str,
    width: int,
    inverse_penalty: float = INVERSE_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
    sizes: Mapping[str, int] | None = None,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LinearClassifier:
    """Fit L2-regularised logistic regression.

    Minimises ``inverse_penalty`` times the summed log loss plus half the sum of squared weights.
    Intercepts are not penalised. The model is binary for two classes, multinomial for more, and
    empty for fewer. Pass precomputed ``class_sizes`` as ``sizes`` to avoid a scan.
    """
    sizes = class_sizes(train, label) if sizes is None else sizes
    labels = list(sizes)
    num_documents = sum(sizes.values())
    validate_model_size(len(labels), width, max_model_bytes)
    if len(labels) < 2:
        return LinearClassifier([], np.zeros((0, width)), np.zeros(0))
    is_binary = len(labels) == 2
    estimator = LogisticRegression(
        regParam=1 / (inverse_penalty * num_documents),
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
        weightCol="weight",
    )
    examples = _index_labels(train, label, labels).selectExpr("*", "1D AS weight")
    # Checkpoint these few rows: MLlib plans its input twice and would re-aggregate all features.
    floor_rows = checkpoint(
        _build_variance_floor_rows(examples, width, inverse_penalty, is_binary)
    )
    num_partitions = math.ceil(num_documents / _DOCUMENTS_PER_TASK)
    model = estimator.fit(examples.union(floor_rows).coalesce(num_partitions))
    if model.summary.totalIterations >= max_iterations:
        logger.warning(
            "Logistic regression did not converge in %d iterations.", max_iterations
        )
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    if is_binary:
        weights = np.vstack([np.zeros(width), weights])
        intercepts = np.append(0.0, intercepts)
    return LinearClassifier(labels, weights, intercepts)


def _index_labels(train: DataFrame, label: str, labels: list[str]) -> DataFrame:
    """Return ``label`` and ``features``, with each class encoded as its index in ``labels``."""
    label_lookup = create_local_df(
        train.sparkSession, enumerate(labels), "label int, name string"
    )
    examples = train.selectExpr(f"{quoted(label)} AS name", "features")
    return examples.join(F.broadcast(label_lookup), "name").select("label", "features")


def _build_variance_floor_rows(
    examples: DataFrame, width: int, inverse_penalty: float, is_binary: bool
) -> DataFrame:
    """Build a low-weight synthetic row per rare term to raise its variance with negligible loss.

    MLlib always scales features by their standard deviation when solving. This inflates the penalty
    on rare terms, so a fit that needs thirty iterations takes several hundred. A term's coefficient
    is at most ``inverse_penalty`` times the sum of its values, which bounds the row's margin.
    """
    min_sum_squares, max_margin = _BINARY_FLOOR if is_binary else _MULTINOMIAL_FLOOR
    term_stats = aggregate(
        feature_entries(examples, "label"),
        ["position"],
        f"least({literal(max_margin / inverse_penalty)} / sum(weight), {_MAX_FLOOR_VALUE}D) AS value",
        f"{literal(min_sum_squares)} - sum(weight * weight) AS shortfall",
    )
    gradient_bound = (
        f"least(shortfall / value, {literal(_MAX_FLOOR_PULL / inverse_penalty)})"
    )
    vector_fields = f"0 AS type, {width} AS size, array(position) AS indices, array(value) AS values"
    row_expr = f"struct(0 AS label, struct({vector_fields}) AS features, {gradient_bound} / value AS weight)"
    # Parsing JSON is the only way to build a sparse vector in Spark SQL.
    parsed = F.from_json(F.expr(f"to_json({row_expr})"), examples.schema)
    return (
        term_stats.filter("shortfall > 0")
        .select(parsed.alias("row"))
        .select("row.*")
        .coalesce(1)
    )


def _update_best_classes(
    features: pa.Array,
    previous: pa.Array,
    labels: list[str],
    weights: np.ndarray,
    intercepts: np.ndarray,
    watched: str | None,
) -> pa.Array:
    """Update predictions one class at a time, so memory use is independent of the class count."""
    indices = features.field("indices")
    row_indices = pc.list_parent_indices(indices).to_numpy()
    positions = indices.flatten().to_numpy()
    values = features.field("values").flatten().to_numpy()
    previous_labels, *numeric_fields = previous.flatten()
    best_score, odds, watched_score = (
        field.fill_null(initial).to_numpy()
        for field, initial in zip(
            numeric_fields, (-math.inf, 0.0, -math.inf), strict=True
        )
    )
    best_index = np.full(len(features), -1)
    for class_index, label in enumerate(labels):
        score = np.bincount(
            row_indices, weights[class_index, positions] * values, len(features)
        )
        score = score + intercepts[class_index]
        margin = np.where(
            np.abs(score - best_score) > _TIE_TOLERANCE, score - best_score, 0
        )
        odds = odds * np.exp(-margin.clip(min=0)) + np.exp(margin.clip(max=0))
        best_score = np.where(margin > 0, score, best_score)
        best_index = np.where(margin > 0, class_index, best_index)
        watched_score = score if label == watched else watched_score
    predicted = pa.array(labels, previous_labels.type).take(
        pa.array(best_index, mask=best_index < 0)
    )
    fields = [pc.coalesce(predicted, previous_labels), best_score, odds, watched_score]
    return pa.StructArray.from_arrays(fields, fields=list(previous.type))
