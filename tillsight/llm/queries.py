"""Corpus queries that run the operators with production settings on the tables in one directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). ``queries_sql`` has DuckDB equivalents of some of the queries.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import repartition_for_parallelism
from tillsight.functions.sql import Sql, literal
from tillsight.llm import exact_dedup, mixing, packing, simhash, top_k
from tillsight.llm.quality import fit_quality
from tillsight.llm.substring_dedup import remove_repeated_passages
from tillsight.llm.suffix_dedup import remove_repeated_bytes
from tillsight.llm.tokens import Tokenizer
from tillsight.llm.toxicity import ToxicityModel, fit_toxicity
from tillsight.llm.training import Classifier
from tillsight.sources.tables import read_with_inferred_schema

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# Predicates for the documents held out from each classifier's training set for evaluation.
_QUALITY_HELD_OUT = "crc32(cast(doc_id AS string)) % 4 <=> 2"
_TOXICITY_HELD_OUT = "crc32(cast(doc_id AS string)) % 3 <=> 1"


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth vector by quantised inner product."""
    vectors = top_k.quantize(
        read_with_inferred_schema(spark, sf_dir, "embeddings"), scale=64
    )
    return top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and score every document."""
    train_labels = read_with_inferred_schema(spark, sf_dir, "labels").filter(
        f"NOT ({_QUALITY_HELD_OUT})"
    )
    model = fit_quality(
        read_with_inferred_schema(spark, sf_dir, "documents"), train_labels
    )
    return _score_documents(model, load_documents(spark, sf_dir), _QUALITY_HELD_OUT)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal statistics."""
    deduped = remove_repeated_bytes(
        load_documents(spark, sf_dir).select("doc_id", "text"), length=200
    )
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalisation."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    return exact_dedup.find_exact_duplicates(docs, build_history_index(docs))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier and score every document."""
    return _score_documents(
        fit_toxicity_model(spark, sf_dir),
        load_documents(spark, sf_dir),
        _TOXICITY_HELD_OUT,
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 tokens and pack them into 65,536-token batches."""
    return packing.pack(load_documents(spark, sf_dir), Tokenizer.load())


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return per-document removal statistics."""
    deduped = remove_repeated_passages(
        load_documents(spark, sf_dir).select("doc_id", "text"), length=50
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(
        load_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, resampled so that large sources do not dominate."""
    return mix_by_temperature(read_with_inferred_schema(spark, sf_dir, "documents"))


def load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the documents, repartitioned to use all cores even if the input is one small file."""
    return repartition_for_parallelism(
        read_with_inferred_schema(spark, sf_dir, "documents"), "doc_id"
    )


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier, excluding the held-out third of the labels."""
    train_labels = read_with_inferred_schema(spark, sf_dir, "labels").filter(
        f"NOT ({_TOXICITY_HELD_OUT})"
    )
    return fit_toxicity(
        read_with_inferred_schema(spark, sf_dir, "documents"), train_labels
    )


def build_history_index(docs: DataFrame) -> DataFrame:
    """Build a digest index for an unindexed corpus, treating ids up to the midpoint as history.

    All rows are then looked up in the index. The smallest id for each text is kept, whether or not
    it is part of the history.
    """
    (midpoint,) = docs.selectExpr("min(doc_id) DIV 2 + max(doc_id) DIV 2").first()
    return exact_dedup.build_index(docs.filter(f"doc_id <= {literal(midpoint)}"))


def mix_by_temperature(docs: DataFrame, with_key: bool = True) -> DataFrame:
    """Resample the corpus at its original size, weighting each source by the square root of its size."""
    sizes = mixing.compute_source_sizes(docs)
    rates = mixing.compute_sampling_rates(
        sizes, mixing.compute_temperature_weights(sizes, exponent=0.5)
    )
    return mixing.mix_sources(docs, rates, with_key=with_key)


def _score_documents(
    model: Classifier, docs: DataFrame, held_out_predicate: Sql
) -> DataFrame:
    scored = model.score(docs.select("doc_id", "text"))
    return scored.selectExpr(
        "doc_id", f"{held_out_predicate} AS held_out", "score", "predicted"
    )
