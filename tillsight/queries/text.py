"""Text queries that load, clean and aggregate reviews and customer posts."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import repartition_for_parallelism
from tillsight.operators import lemmas, split, text
from tillsight.operators.columns import drop_missing
from tillsight.operators.ranking import first_rows, with_rank
from tillsight.sources import labelled_lines
from tillsight.sources.stop_words import collect_stop_words
from tillsight.sources.tables import read_table
from tillsight.storage import checkpoint

SAMPLE_SIZE = 50_000


def parse_labelled_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid review line into a sentiment and review text."""
    return labelled_lines.parse_labelled_lines(
        read_table(spark, sf_dir, "review_lines")
    )


def first_labelled_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 50,000 reviews, numbered in file order, for a quick trial run."""
    reviews = parse_labelled_lines(spark, sf_dir).drop("file_name")
    numbered = with_rank(
        first_rows(reviews, "line_id", SAMPLE_SIZE), ["line_id"], "record_no"
    )
    return numbered.selectExpr("line_id", "record_no", "sentiment", "review_text")


def load_labelled_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the posts that have both text and a sentiment label, with the label normalised."""
    return read_labelled_posts(spark, sf_dir).selectExpr(
        "post_id", "post_text", "label"
    )


def label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the labelled posts in each sentiment class and rank the classes."""
    return text.label_distribution(read_labelled_posts(spark, sf_dir), "label")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the labelled posts 80/20 into training and test sets, stratified by label."""
    labels = checkpoint(
        read_labelled_posts(spark, sf_dir).selectExpr("post_id", "label")
    )
    return split.stratified_split(labels, "post_id", "label")


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowercase each post and remove URLs and ASCII punctuation."""
    posts = read_table(spark, sf_dir, "feedback_posts").selectExpr(
        "post_id", "post_text"
    )
    posts_with_text = repartition_for_parallelism(
        drop_missing(posts, ["post_text"]), "post_id"
    )
    return text.normalize_text(posts_with_text, "post_text").drop("post_text")


def filter_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenise each post and remove stop words and numbers."""
    posts = normalize_text(spark, sf_dir)
    tokenized = text.filter_tokens(posts, "normalized_text", stop_words(spark, sf_dir))
    return tokenized.drop("normalized_text")


def lemmatize_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each post's tokens with nouns lemmatised."""
    lexicon = read_table(spark, sf_dir, "noun_lexicon")
    posts = lemmas.lemmatize_tokens(
        filter_tokens(spark, sf_dir), "post_id", "tokens", lexicon
    )
    return posts.withColumnRenamed("tokens", "lemmas")


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise, filter and lemmatise each review for modelling."""
    reviews = parse_labelled_lines(spark, sf_dir).drop("file_name")
    return cleaned(reviews, "line_id", "review_text", sf_dir)


def label_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 200 most frequent review words per sentiment, weighted for a word cloud."""
    return text.label_top_words(
        clean_documents(spark, sf_dir), "sentiment", "clean_text"
    )


def read_labelled_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the posts that have text and a sentiment, keeping all columns and adding ``label``."""
    posts = read_table(spark, sf_dir, "feedback_posts")
    return text.labelled_documents(posts, "post_text", "sentiment")


def stop_words(spark: SparkSession, sf_dir: str) -> frozenset[str]:
    """Load the retailer's stop words."""
    return collect_stop_words(read_table(spark, sf_dir, "stop_words"))


def cleaned(documents: DataFrame, key: str, text_column: str, sf_dir: str) -> DataFrame:
    """Clean a text column using the retailer's stop words and noun lexicon."""
    spark = documents.sparkSession
    lexicon = read_table(spark, sf_dir, "noun_lexicon")
    return text.clean_documents(
        documents, key, text_column, stop_words(spark, sf_dir), lexicon
    )
