"""Sentiment queries: features, predictions, evaluation metrics and feedback joined with sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import feedback, metrics, tfidf
from tillsight.operators.columns import drop_missing
from tillsight.operators.revenue import revenue_by
from tillsight.operators.text import distinct_labels, normalize_labels
from tillsight.plans.sentiment import (
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    Evaluation,
    SentimentModels,
    classify_sentiment,
)
from tillsight.queries.customers import customer_rfm
from tillsight.queries.text import (
    cleaned,
    read_labelled_posts,
    parse_labelled_lines,
    stop_words,
)
from tillsight.sources.csv_output import write_report
from tillsight.sources.tables import read_table
from tillsight.storage import new_temp_path, stage

# Reviews are pre-split by file. Posts are split by time, so models are tested on later posts.
IS_TRAINING_REVIEW = "file_name = 'train.txt'"
IS_TEST_REVIEW = "file_name = 'test.txt'"
IS_TRAINING_POST = "coalesce(posted_at < TIMESTAMP_NTZ '2025-08-01', false)"


def classify_review_lines(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full review sentiment report and return each review's split and predictions."""
    reviews = parse_labelled_lines(spark, sf_dir)
    return _classify(reviews, "line_id", "review_text", sf_dir, output_dir)


def classify_feedback_posts(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full post sentiment report and return each post's split and predictions."""
    posts = read_table(spark, sf_dir, "feedback_posts")
    return _classify(posts, "post_id", "post_text", sf_dir, output_dir)


def tfidf_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 5,000 most frequent unigrams and bigrams in the training reviews, with IDF."""
    train_reviews = _cleaned_reviews(spark, sf_dir).filter(IS_TRAINING_REVIEW)
    return tfidf.tfidf_vocabulary(train_reviews, "clean_text")


def tfidf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for every review using the training vocabulary."""
    reviews = stage(_cleaned_reviews(spark, sf_dir))
    vectorizer = tfidf.Vectorizer.fit(reviews.filter(IS_TRAINING_REVIEW), "clean_text")
    return tfidf.tfidf_weights(reviews, "line_id", "clean_text", vectorizer)


def naive_bayes_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit Naive Bayes on the training reviews and predict each test review's sentiment."""
    models, test_reviews = _fit_on_reviews(spark, sf_dir, [NAIVE_BAYES])
    return models.predict(test_reviews, NAIVE_BAYES).selectExpr(
        "line_id", "sentiment AS actual", "predicted", "probability"
    )


def logistic_regression_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit logistic regression on the training reviews and predict each test review's sentiment."""
    models, test_reviews = _fit_on_reviews(spark, sf_dir, [LOGISTIC_REGRESSION])
    return models.predict(
        test_reviews, LOGISTIC_REGRESSION, watched=feedback.POSITIVE
    ).selectExpr(
        "line_id",
        "sentiment AS actual",
        "predicted",
        "watched_probability AS positive_probability",
    )


def model_comparison(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return both models' metrics on the test reviews, highest macro F1 first."""
    comparison = _evaluate_on_reviews(spark, sf_dir).comparison
    write_report(
        spark,
        {"model_comparison": comparison},
        output_dir or new_temp_path(spark, "models"),
    )
    return comparison


def misclassified_examples(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the first five test reviews misclassified by the best model."""
    examples = _evaluate_on_reviews(spark, sf_dir).error_examples()
    write_report(
        spark,
        {"error_examples": examples},
        output_dir or new_temp_path(spark, "models"),
    )
    return examples


def predict_unlabelled_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict sentiment for unlabelled posts using logistic regression fitted on labelled posts."""
    posts = drop_missing(read_table(spark, sf_dir, "feedback_posts"), ["post_text"])
    normalized = normalize_labels(posts, "sentiment").selectExpr(
        "post_id", "post_text", "label"
    )
    documents = stage(cleaned(normalized, "post_id", "post_text", sf_dir))
    labelled_posts = documents.filter("label IS NOT NULL")
    models = SentimentModels.fit(labelled_posts, "label", [LOGISTIC_REGRESSION])
    predictions = models.predict(documents.filter("label IS NULL"), LOGISTIC_REGRESSION)
    return predictions.selectExpr("post_id", "predicted", "probability")


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Naive Bayes confusion matrix on posts, using a time-based train/test split."""
    models, posts = _fit_on_earlier_posts(spark, sf_dir)
    labels = (
        distinct_labels(posts, "actual")
        if models.classifiers[NAIVE_BAYES].labels
        else []
    )
    return metrics.confusion_matrix(_predict_later_posts(models, posts), labels)


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report Naive Bayes precision, recall and F1 on posts, using a time-based train/test split."""
    models, posts = _fit_on_earlier_posts(spark, sf_dir)
    return metrics.classification_report(_predict_later_posts(models, posts))


def product_revenue_and_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue and negative feedback per product, to find poorly reviewed best sellers."""
    revenue = revenue_by(
        read_table(spark, sf_dir, "retail_orders"), "product_name", "sales_amount"
    )
    posts = read_labelled_posts(spark, sf_dir)
    return feedback.product_revenue_and_sentiment(revenue, posts, "product_name")


def unhappy_customer_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return RFM metrics for customers whose latest labelled post is negative."""
    posts = read_labelled_posts(spark, sf_dir)
    customers = feedback.unhappy_customers(posts, "customer_id", "posted_at", "post_id")
    return customers.join(customer_rfm(spark, sf_dir), "customer_id").drop(
        "average_purchase_value"
    )


def _classify(
    documents: DataFrame, key: str, text: str, sf_dir: str, output_dir: str | None
) -> DataFrame:
    spark = documents.sparkSession
    tables = classify_sentiment(
        spark,
        documents,
        output_dir or new_temp_path(spark, "sentiment"),
        text_column=text,
        label_column="sentiment",
        order=key,
        stop_words=stop_words(spark, sf_dir),
        lexicon=read_table(spark, sf_dir, "noun_lexicon"),
    )
    return tables["documents"].withColumnRenamed("document_id", key)


def _cleaned_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaned(
        parse_labelled_lines(spark, sf_dir), "line_id", "review_text", sf_dir
    )


def _fit_on_reviews(
    spark: SparkSession, sf_dir: str, model_names: Sequence[str]
) -> tuple[SentimentModels, DataFrame]:
    """Fit the given models on the training reviews; return them and the cleaned test reviews."""
    reviews = stage(_cleaned_reviews(spark, sf_dir))
    models = SentimentModels.fit(
        reviews.filter(IS_TRAINING_REVIEW), "sentiment", model_names
    )
    return models, reviews.filter(IS_TEST_REVIEW)


def _evaluate_on_reviews(spark: SparkSession, sf_dir: str) -> Evaluation:
    models, test_reviews = _fit_on_reviews(
        spark, sf_dir, [NAIVE_BAYES, LOGISTIC_REGRESSION]
    )
    return models.evaluate(test_reviews, "line_id", "sentiment")


def _fit_on_earlier_posts(
    spark: SparkSession, sf_dir: str
) -> tuple[SentimentModels, DataFrame]:
    """Fit Naive Bayes on the training posts; return the model and all cleaned, labelled posts."""
    labelled_posts = read_labelled_posts(spark, sf_dir).selectExpr(
        "post_id", "posted_at", "post_text", "label AS actual"
    )
    posts = stage(cleaned(labelled_posts, "post_id", "post_text", sf_dir))
    return (
        SentimentModels.fit(posts.filter(IS_TRAINING_POST), "actual", [NAIVE_BAYES]),
        posts,
    )


def _predict_later_posts(models: SentimentModels, posts: DataFrame) -> DataFrame:
    return models.predict(posts.filter(f"NOT {IS_TRAINING_POST}"), NAIVE_BAYES)
