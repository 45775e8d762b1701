"""TF-IDF features over unigrams and bigrams.

MLlib's ``CountVectorizer`` breaks ties at the vocabulary cutoff arbitrarily and its ``IDF`` lacks the
final ``+ 1``, so both are computed here. Tasks count dictionary-encoded terms per batch and decode
only the distinct ones, which is over twice as fast as exploding every occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import aggregate, collect_bounded, create_local_df
from tillsight.functions.sql import literal, quoted
from tillsight.functions.words import extract_feature_words
from tillsight.operators.ranking import top_rows

MAX_TERMS = 5_000
_MAX_BROADCAST_TERMS = 2_000_000


class _TermCounts(NamedTuple):
    """A batch's distinct ``terms`` and its sparse document-term count matrix in COO format."""

    terms: pa.Array
    document: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray


def tfidf_vocabulary(
    train_df: DataFrame, text: str, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return the most frequent training terms and their smoothed IDF, breaking ties by term."""
    words_df = train_df.selectExpr(f"{extract_feature_words(quoted(text))} AS words")
    counts_df = aggregate(
        words_df.mapInArrow(
            _count_partition_terms,
            "term string, term_count bigint, document_count bigint",
        ),
        ["term"],
        "sum(term_count) AS term_count",
        "sum(document_count) AS document_count",
    )
    return top_rows(
        counts_df, [F.desc("term_count"), "term"], max_terms, "rank"
    ).selectExpr(
        "term",
        "term_count",
        "document_count",
        f"ln({literal(1 + train_df.count())} / (1 + document_count)) + 1 AS idf",
    )


@dataclass(frozen=True)
class Vectorizer:
    """A fitted vocabulary. A term's position in ``terms`` is its index in the feature vectors."""

    terms: list[str]
    idf: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, text: str, max_terms: int = MAX_TERMS
    ) -> "Vectorizer":
        """Fit the vocabulary on the training data only."""
        return cls.from_vocabulary(tfidf_vocabulary(train_df, text, max_terms))

    @classmethod
    def from_vocabulary(cls, vocabulary_df: DataFrame) -> "Vectorizer":
        """Create a vectorizer from a DataFrame with ``term`` and ``idf`` columns."""
        table = collect_bounded(
            vocabulary_df.selectExpr("term", "idf"), _MAX_BROADCAST_TERMS, "terms"
        )
        table = table.sort_by("term")
        return cls(table["term"].to_pylist(), table["idf"].to_numpy())

    @property
    def width(self) -> int:
        """The feature vector size. MLlib requires at least 1, even for an empty vocabulary."""
        return max(len(self.terms), 1)

    def transform(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``features``: a sparse, L2-normalised TF-IDF vector, all zeros if no terms match."""
        terms = pa.array(self.terms, pa.string())
        broadcast_vocabulary = df.sparkSession.sparkContext.broadcast((terms, self.idf))
        num_features = self.width

        @F.arrow_udf(VectorUDT())
        def tfidf(words: pa.Array) -> pa.Array:
            return _build_tfidf_vectors(
                words, *broadcast_vocabulary.value, num_features
            )

        return df.withColumn(
            "features", tfidf(F.expr(extract_feature_words(quoted(text))))
        )


def tfidf_weights(
    df: DataFrame, key: str, text: str, vectorizer: Vectorizer
) -> DataFrame:
    """Return TF-IDF weights in long format, one row per document and vocabulary term it contains."""
    terms_df = create_local_df(
        df.sparkSession, enumerate(vectorizer.terms), "position int, term string"
    )
    entries_df = feature_entries(vectorizer.transform(df, text), key)
    return entries_df.join(F.broadcast(terms_df), "position").selectExpr(
        quoted(key), "term", "weight"
    )


def feature_entries(df: DataFrame, key: str) -> DataFrame:
    """Explode the sparse ``features`` vectors into rows of ``key``, ``position`` and ``weight``."""
    vectors_df = df.select(quoted(key), F.unwrap_udt("features").alias("_vector"))
    return vectors_df.selectExpr(
        quoted(key),
        "inline(arrays_zip(_vector.indices, _vector.values)) AS (position, weight)",
    )


def _count_terms(words: pa.ListArray) -> _TermCounts:
    encoded = words.flatten().dictionary_encode()
    unigrams = encoded.dictionary
    unigram_ids = encoded.indices.to_numpy().astype(np.int64)
    doc_ids = pc.list_parent_indices(words).to_numpy()
    is_same_doc = doc_ids[1:] == doc_ids[:-1]
    bigram_codes = (unigram_ids[:-1] * len(unigrams) + unigram_ids[1:])[is_same_doc]
    unique_bigram_codes, bigram_ids = np.unique(bigram_codes, return_inverse=True)
    first_words, second_words = map(
        unigrams.take, np.divmod(unique_bigram_codes, len(unigrams))
    )
    separator = pa.scalar(" ", unigrams.type)
    terms = pa.concat_arrays(
        [unigrams, pc.binary_join_element_wise(first_words, second_words, separator)]
    )
    flat_indices = np.concatenate(
        [
            doc_ids * len(terms) + unigram_ids,
            doc_ids[1:][is_same_doc] * len(terms) + len(unigrams) + bigram_ids,
        ]
    )
    flat_indices, occurrences = np.unique(flat_indices, return_counts=True)
    return _TermCounts(terms, *np.divmod(flat_indices, len(terms)), occurrences)


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _count_terms(batch["words"])
        yield pa.record_batch(
            {
                "term": counts.terms,
                "term_count": np.bincount(counts.term, counts.occurrences).astype(
                    np.int64
                ),
                "document_count": np.bincount(counts.term),
            }
        )


def _build_tfidf_vectors(
    words: pa.ListArray, terms: pa.Array, idf: np.ndarray, num_features: int
) -> pa.Array:
    """Compute each document's L2-normalised TF-IDF weights in MLlib's sparse vector layout."""
    counts = _count_terms(words)
    feature_indices = (
        pc.index_in(counts.terms, terms).fill_null(-1).to_numpy()[counts.term]
    )
    matched_entries = np.flatnonzero(feature_indices >= 0)
    matched_entries = matched_entries[
        np.argsort(
            counts.document[matched_entries] * num_features
            + feature_indices[matched_entries]
        )
    ]
    doc_ids = counts.document[matched_entries]
    feature_indices = feature_indices[matched_entries]
    weights = counts.occurrences[matched_entries] * idf[feature_indices]
    weights /= np.sqrt(np.bincount(doc_ids, weights**2))[doc_ids]
    offsets = np.searchsorted(doc_ids, np.arange(len(words) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            np.zeros(len(words), np.int8),
            np.full(len(words), num_features, np.int32),
            pa.ListArray.from_arrays(offsets, feature_indices),
            pa.ListArray.from_arrays(offsets, weights),
        ],
        ["type", "size", "indices", "values"],
    )
