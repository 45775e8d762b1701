"""Test features, classifiers and metrics against exact single-node reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    executed_plans,
    rows,
    run_sql,
    read_csv_output,
)
from tillsight.operators import classifiers, metrics, tfidf
from tillsight.operators.classifiers import fit_logistic_regression
from tillsight.plans.sentiment import (
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    SentimentModels,
    classify_sentiment,
)
from tillsight.queries import sentiment, text_sql
from tillsight.queries.rules_sql import strip
from tillsight.storage import checkpoint

REVIEWS_SQL = f"""
    SELECT line_id AS id, review_text AS text, sentiment AS label, file_name
    FROM ({text_sql.PARSED_REVIEWS})"""
POSTS_SQL = f"""
    SELECT post_id AS id, post_text AS text, lower({strip("sentiment")}) AS label
    FROM feedback_posts WHERE post_text IS NOT NULL"""


def cleaned(documents_sql: str, tables: str) -> pd.DataFrame:
    sql = f"WITH {text_sql.build_text_cleaning_ctes(documents_sql)} SELECT * FROM cleaned ORDER BY id"
    return run_sql(sql, tables).df().set_index("id")


def compute_reference_probabilities(
    model, train: pd.DataFrame, test: pd.DataFrame
) -> pd.DataFrame:
    """Return the reference model's class probabilities for each test document."""
    x_train, x_test = brute_force.tfidf(list(train.clean_text), list(test.clean_text))
    probabilities = model(x_train, list(train.label), x_test)
    return pd.DataFrame(probabilities, test.index, sorted(set(train.label)))


def get_predicted_class_probabilities(
    reference: pd.DataFrame, predicted: pd.Series
) -> pd.Series:
    return pd.Series(
        {key: reference.at[key, label] for key, label in predicted.items()}
    )


def macro_f1(actual: pd.Series, predicted: pd.Series) -> float:
    class_masks = [
        (actual == label, predicted == label) for label in {*actual, *predicted}
    ]
    return np.mean([2 * (a & p).sum() / (a.sum() + p.sum()) for a, p in class_masks])


@pytest.fixture(scope="module")
def documents(table):
    return lambda *pairs: table(
        "id bigint, label string, clean_text string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )


@pytest.fixture(scope="module")
def review_trial(medium_tables):
    """Return the test reviews and both models' reference probabilities for them."""
    reviews = cleaned(REVIEWS_SQL, medium_tables)
    train, test = (
        reviews[reviews.file_name == name] for name in ("train.txt", "test.txt")
    )
    return test, {
        NAIVE_BAYES: compute_reference_probabilities(
            brute_force.naive_bayes, train, test
        ),
        LOGISTIC_REGRESSION: compute_reference_probabilities(
            brute_force.logistic_regression, train, test
        ),
    }


def test_tfidf_bigrams_skip_short_tokens_and_weights_are_l2_normalized(documents):
    df = documents(("a", "aa x bb"), ("a", "aa"))
    weights = tfidf.tfidf_weights(
        df, "id", "clean_text", tfidf.Vectorizer.fit(df, "clean_text")
    )
    assert {
        (key, term): weight for key, term, weight in weights.collect()
    } == pytest.approx(
        {
            (0, "aa"): 0.4494364,
            (0, "aa bb"): 0.6316672,
            (0, "bb"): 0.6316672,
            (1, "aa"): 1,
        }
    )


def test_vocabulary_is_truncated_by_frequency_then_term(documents):
    df = documents(("a", "zz zz"), ("a", "bb"), ("a", "aa"), ("a", ""))
    vocabulary = tfidf.tfidf_vocabulary(df, "clean_text", max_terms=2)
    assert_same_rows(
        vocabulary, [("aa", 1, 1, np.log(2.5) + 1), ("zz", 2, 1, np.log(2.5) + 1)]
    )


@pytest.mark.parametrize("model", [NAIVE_BAYES, LOGISTIC_REGRESSION])
def test_predicts_majority_class_with_empty_vocabulary(documents, model):
    df = documents(("a", ""), ("b", "x"), ("b", ""), ("b", ""))
    predictions = SentimentModels.fit(df, "label", [model]).predict(df, model)
    assert column(predictions, "predicted", "id") == ["b"] * 4
    assert column(predictions, "probability", "id") == pytest.approx([0.75] * 4)


def test_prediction_ties_resolve_to_first_sorted_class(documents):
    models = SentimentModels.fit(
        documents(("b", "up"), ("a", "down")), "label", [NAIVE_BAYES]
    )
    predictions = models.predict(
        documents(("?", "up down"), ("?", "other")), NAIVE_BAYES
    )
    assert rows(predictions.select("predicted", "probability")) == [("a", 0.5)] * 2


def test_single_class_input_uses_only_naive_bayes(documents):
    df = documents(("a", "one text"), ("a", "another text"))
    evaluation = SentimentModels.fit(df, "label").evaluate(df, "id", "label")
    assert rows(evaluation.comparison) == [(NAIVE_BAYES, 1, 1, 1, 1, 1)]
    assert rows(evaluation.error_examples()) == []


def test_single_document_goes_to_test_set_without_predictions(
    spark, documents, tmp_path
):
    columns = {"text_column": "clean_text", "label_column": "label"}
    tables = classify_sentiment(
        spark, documents(("a", "text")), str(tmp_path), **columns
    )
    assert rows(tables["documents"].drop("document_id")) == [
        ("a", True, None, None, None)
    ]


def test_metrics_match_hand_computed_values(table):
    predictions = table(
        "actual string, predicted string", zip("aaabc", "aabbb", strict=True)
    )
    assert_same_rows(
        metrics.classification_report(predictions),
        [
            ("class", "a", 1.0, 2 / 3, 0.8, 3),
            ("class", "b", 1 / 3, 1.0, 0.5, 1),
            ("class", "c", 0.0, 0.0, 0.0, 1),
            ("average", "macro avg", 4 / 9, 5 / 9, 13 / 30, 5),
            ("average", "weighted avg", 2 / 3, 0.6, 0.58, 5),
        ],
    )
    cells = rows(metrics.confusion_matrix(predictions, list("abcd")))
    assert [count for *_, count in cells] == [
        2,
        1,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    tied_predictions = predictions.selectExpr(
        "*", "explode(array('second', 'first')) AS model"
    )
    assert_same_rows(
        metrics.rank_models(metrics.model_scores(tied_predictions)),
        [
            ("first", 0.6, 4 / 9, 5 / 9, 13 / 30, 1),
            ("second", 0.6, 4 / 9, 5 / 9, 13 / 30, 2),
        ],
    )


def test_logistic_regression_matches_reference(spark, medium_tables, review_trial):
    test, reference = review_trial
    result = sentiment.logistic_regression_predictions(spark, medium_tables).orderBy(
        "line_id"
    )
    result = result.toPandas()
    assert list(result.line_id) == list(test.index) and list(result.actual) == list(
        test.label
    )
    expected = reference[LOGISTIC_REGRESSION].positive
    np.testing.assert_allclose(result.positive_probability, expected, atol=1e-4)
    assert (
        (result.predicted == "positive") == (result.positive_probability > 0.5)
    ).all()
    assert (result.predicted == result.actual).mean() > 0.8


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_multinomial_logistic_regression_matches_reference(spark, request, tables):
    tables = request.getfixturevalue(tables)
    posts = cleaned(POSTS_SQL, tables)
    has_label = posts.label.notna()
    reference = compute_reference_probabilities(
        brute_force.logistic_regression, posts[has_label], posts[~has_label]
    )
    result = (
        sentiment.predict_unlabelled_posts(spark, tables).orderBy("post_id").toPandas()
    )
    assert list(result.post_id) == list(reference.index)
    predicted_probs = get_predicted_class_probabilities(
        reference, result.set_index("post_id").predicted
    )
    np.testing.assert_allclose(result.probability, predicted_probs, atol=0.003)
    np.testing.assert_allclose(predicted_probs, reference.max(axis=1), atol=0.006)


@pytest.mark.parametrize("classes", ["ab", "abc"])
def test_fit_converges_with_rare_terms_in_one_long_document(documents, caplog, classes):
    pairs = [
        (label, f"{label}{n % 7} word{n % 5}") for n, label in enumerate(classes * 30)
    ]
    pairs.append(("a", " ".join(f"rare{int(n**0.6)}" for n in range(3000))))
    df = documents(*pairs)
    vectorizer = tfidf.Vectorizer.fit(df, "clean_text")
    vectors = vectorizer.transform(df, "clean_text")
    model = fit_logistic_regression(
        vectors, "label", vectorizer.width, max_iterations=80
    )
    assert "did not converge" not in caplog.text
    train = pd.DataFrame(pairs, columns=["label", "clean_text"])
    reference = compute_reference_probabilities(
        brute_force.logistic_regression, train, train
    )
    result = [
        column(model.predict(vectors, label), "watched_probability", "id")
        for label in reference
    ]
    np.testing.assert_allclose(np.transpose(result), reference, atol=0.001)


def test_logistic_regression_matches_reference_with_multiple_tasks(
    documents, monkeypatch
):
    monkeypatch.setattr(classifiers, "_DOCUMENTS_PER_TASK", 20)
    pairs = [
        (label, f"{label}{n % 3} word{n % 7} once{n}")
        for n, label in enumerate("aab" * 40)
    ]
    df = documents(*pairs).repartitionByRange(6, "label", "id")
    vectorizer = tfidf.Vectorizer.fit(df, "clean_text")
    vectors = checkpoint(vectorizer.transform(df, "clean_text"))
    model = fit_logistic_regression(vectors, "label", vectorizer.width)
    train = pd.DataFrame(pairs, columns=["label", "clean_text"])
    reference = compute_reference_probabilities(
        brute_force.logistic_regression, train, train
    )
    result = column(model.predict(vectors, "b"), "watched_probability", "id")
    np.testing.assert_allclose(result, reference.b, atol=1e-4)


def test_blockwise_naive_bayes_matches_in_memory_model_with_many_classes(documents):
    df = documents(
        *((f"c{n:04}", f"word{n} shared{n % 3}") for n in range(2_001)), ("c0900", "")
    )
    in_memory = SentimentModels.fit(df, "label", [NAIVE_BAYES])
    blockwise = SentimentModels.fit(
        df, "label", [NAIVE_BAYES], max_model_bytes=25 * 2**20
    )
    assert isinstance(blockwise.classifiers[NAIVE_BAYES], classifiers.StoredNaiveBayes)
    predictions = blockwise.predict(df, NAIVE_BAYES).withColumnRenamed(
        "label", "actual"
    )
    assert_same_rows(predictions, in_memory.predict(df, NAIVE_BAYES))
    assert metrics.classification_report(predictions).count() == 2_003
    cells = metrics.confusion_matrix(
        predictions, blockwise.classifiers[NAIVE_BAYES].labels
    )
    assert rows(cells.selectExpr("count(*)", "sum(documents)")) == [(2_001**2, 2_002)]


def test_oversized_model_is_rejected_before_text_cleaning(spark, documents, tmp_path):
    options = {
        "text_column": "clean_text",
        "label_column": "label",
        "max_model_bytes": 1_000,
    }
    with executed_plans(spark) as plans, pytest.raises(
        ValueError, match="--max-model-bytes"
    ):
        classify_sentiment(
            spark, documents(("a", "text")), str(tmp_path), order="id", **options
        )
    assert len(plans) == 1


def test_best_model_ranks_first_and_reports_misclassified_examples(
    spark, medium_tables, review_trial, tmp_path
):
    test, reference = review_trial
    scores = {
        name: macro_f1(test.label, probs.idxmax(axis=1))
        for name, probs in reference.items()
    }
    ranking = sorted(scores, key=lambda name: (-scores[name], name))
    comparison = sentiment.model_comparison(spark, medium_tables, str(tmp_path))
    assert dict(comparison.select("model", "macro_f1").collect()) == pytest.approx(
        scores
    )
    assert [
        row["model"] for row in read_csv_output(tmp_path / "model_comparison")
    ] == ranking

    misclassified = test[test.label != reference[ranking[0]].idxmax(axis=1)].head(5)
    examples = sentiment.misclassified_examples(spark, medium_tables, str(tmp_path))
    assert column(examples, "line_id", "example_no") == list(misclassified.index)
    output_rows = read_csv_output(tmp_path / "error_examples")
    assert [row["clean_text"] for row in output_rows] == list(misclassified.clean_text)


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (sentiment.classify_review_lines, REVIEWS_SQL),
        (sentiment.classify_feedback_posts, POSTS_SQL),
    ],
    ids=["reviews", "posts"],
)
def test_pipelines_fit_on_training_set_only(spark, odd_tables, tmp_path, query, source):
    result = query(spark, odd_tables, str(tmp_path)).toPandas()
    result = result.set_index(result.columns[0]).sort_index()
    expected = cleaned(source, odd_tables).dropna(subset="label")
    assert result.actual.to_dict() == expected.label.to_dict()
    test_rows = result[result.is_test]
    assert len(test_rows) == np.ceil(len(result) / 5)
    assert (
        result[~result.is_test][["nb_predicted", "lr_predicted"]].isna().all(axis=None)
    )

    train = expected[~result.is_test]
    test = expected[result.is_test]
    nb_reference = compute_reference_probabilities(brute_force.naive_bayes, train, test)
    assert list(test_rows.nb_predicted) == list(nb_reference.idxmax(axis=1))
    lr_reference = compute_reference_probabilities(
        brute_force.logistic_regression, train, test
    )
    predicted_probs = get_predicted_class_probabilities(
        lr_reference, test_rows.lr_predicted
    )
    np.testing.assert_allclose(predicted_probs, lr_reference.max(axis=1), atol=0.006)

    predictions = {
        LOGISTIC_REGRESSION: test_rows.lr_predicted,
        NAIVE_BAYES: test_rows.nb_predicted,
    }
    scores = {
        name: macro_f1(test_rows.actual, predicted)
        for name, predicted in predictions.items()
    }
    best_model = max(scores, key=scores.get)
    assert set(result.best_model) == {best_model}
    comparison = read_csv_output(tmp_path / "model_comparison")
    assert {
        row["model"]: float(row["macro_f1"]) for row in comparison
    } == pytest.approx(scores)
    error_ids = [
        int(row["document_id"]) for row in read_csv_output(tmp_path / "error_examples")
    ]
    assert error_ids == list(
        test_rows.index[test_rows.actual != predictions[best_model]][:5]
    )


@pytest.mark.parametrize(
    "query",
    [
        sentiment.classify_feedback_posts,
        sentiment.logistic_regression_predictions,
        sentiment.predict_unlabelled_posts,
        sentiment.misclassified_examples,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert rows(query(spark, empty_tables)) == []
