"""Classification metrics for a DataFrame with ``actual`` and ``predicted`` columns.

Metrics cover every class that appears in either column. Division by zero yields 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.frames import aggregate, create_local_df, sort_small, stack_expr
from tillsight.functions.sql import literals, quoted
from tillsight.operators.ranking import top_rows

ERROR_EXAMPLES = 5

_CELLS_PER_TASK = 100_000
_SCORES = ("precision", "recall", "f1")


def confusion_matrix(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count rows for every (actual, predicted) pair of ``labels``, including zero counts."""
    grid_df = create_local_df(
        predictions.sparkSession, zip(labels), "actual string"
    ).selectExpr(
        "actual",
        f"explode(cast(array({literals(labels)}) AS ARRAY<STRING>)) AS predicted",
    )
    counts_df = aggregate(predictions, ["actual", "predicted"], "count(*) AS documents")
    matrix_df = grid_df.join(counts_df, ["actual", "predicted"], "left").fillna(0)
    if len(labels) ** 2 > _CELLS_PER_TASK:
        return matrix_df.orderBy("actual", "predicted")
    return sort_small(matrix_df, "actual", "predicted")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages."""
    report_rows = [
        ("'class'", "name", "1L"),
        ("'average'", "'macro avg'", "1L"),
        ("'average'", "'weighted avg'", "support"),
    ]
    contributions_df = _class_scores(predictions, by=[]).selectExpr(
        stack_expr(report_rows, row_kind="string", label="string", weight="long"),
        *_SCORES,
        "support",
    )
    report_df = aggregate(
        contributions_df,
        ["row_kind", "label"],
        *(f"sum(weight * {score}) / sum(weight) AS {score}" for score in _SCORES),
        "sum(support) AS support",
    )
    return sort_small(report_df, "row_kind = 'average'", "label")


def model_scores(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and macro precision, recall and F1, grouped by the ``model`` column."""
    return aggregate(
        _class_scores(predictions, by=["model"]),
        ["model"],
        "sum(correct) / sum(support) AS accuracy",
        *(f"avg({score}) AS macro_{score}" for score in _SCORES),
    )


def rank_models(scores: DataFrame) -> DataFrame:
    """Rank the small ``model_scores`` output by descending macro F1, breaking ties by name."""
    rank_expr = "row_number() OVER (ORDER BY round(macro_f1, 14) DESC, model)"
    return scores.selectExpr("*", f"{rank_expr} AS model_rank")


def misclassified_examples(
    predictions: DataFrame, order_col: str, n: int = ERROR_EXAMPLES
) -> DataFrame:
    """Return the first ``n`` misclassified rows by ``order_col``, numbered in ``example_no``."""
    return top_rows(
        predictions.filter("actual != predicted"), [quoted(order_col)], n, "example_no"
    )


def _class_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class metrics, counting each row under both its actual and predicted class."""
    count_rows = [
        ("actual", "1", "0", "int(actual = predicted)"),
        ("predicted", "0", "1", "0"),
    ]
    counts_expr = stack_expr(
        count_rows, name="string", support="int", guesses="int", correct="int"
    )
    counts_df = aggregate(
        predictions.selectExpr(*by, counts_expr),
        [*by, "name"],
        "sum(support) AS support",
        "sum(guesses) AS guesses",
        "sum(correct) AS correct",
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(correct, guesses), 0) AS precision",
        "coalesce(try_divide(correct, support), 0) AS recall",
        "2 * correct / (support + guesses) AS f1",
    )
