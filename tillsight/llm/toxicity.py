"""A toxicity classifier: averaged subword embeddings followed by a linear softmax layer.

Each word is represented as a bag of character n-grams (Bojanowski et al., 2017), so an unseen
misspelling shares most of its embeddings with the original word. A text is represented as the mean
of its word vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm import arrays
from tillsight.llm.texts import Words, iter_block_slices, join
from tillsight.llm.training import THRESHOLD, Classifier, SamplingConfig, sigmoid

_WORD_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_TRAINING_BLOCK_BYTES = 2**18
_CHARACTERS_AT_ONCE = 2**15

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.99


@dataclass(frozen=True)
class Subwords:
    """Hashes each lowercased ``<word>`` and its character n-grams into ``2 ** bits`` buckets.

    Words are delimited by non-alphanumeric ASCII characters.
    """

    shortest: int = 4
    longest: int = 6
    bits: int = 22

    def split(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each subword's word index and bucket, in chunks that stay small for long words."""
        joined = join(words, np.array([0, len(words)]), b"><")[0].as_py()
        joined = f"<{joined.decode(errors='replace').lower()}>" if len(words) else ""
        characters = np.frombuffer(
            (joined + "<" * self.longest).encode("utf-32-le"), np.uint32
        )
        offsets = np.flatnonzero(characters == ord("<"))[: len(words) + 1]
        word_hashes = np.zeros(len(words), np.uint64)
        for start in range(0, offsets[-1], _CHARACTERS_AT_ONCE):
            end = min(start + _CHARACTERS_AT_ONCE, offsets[-1])
            low, high = np.searchsorted(offsets, [start, end], "right")
            word_ids = (
                low
                - 1
                + arrays.get_parent_indices(
                    offsets[low - 1 : high + 1].clip(start, end)
                )
            )
            remaining = offsets[word_ids + 1] - np.arange(start, end)
            code_points = characters[start : end + self.longest].astype(np.uint64)
            hashes = np.zeros(len(remaining), np.uint64)
            for size in range(1, self.longest + 1):
                hashes = (
                    hashes ^ code_points[size - 1 : size - 1 + len(remaining)]
                ) * arrays.GOLDEN_GAMMA
                if size >= self.shortest:
                    valid_starts = np.flatnonzero(remaining >= size)
                    yield word_ids[valid_starts], (
                        hashes[valid_starts] >> 64 - self.bits
                    ).view(np.int64)
            positional_hashes = arrays.mix64(
                code_points[: len(remaining)] ^ remaining.view(np.uint64) << 32
            )
            np.add.at(word_hashes, word_ids, positional_hashes)
        yield np.arange(len(words)), (word_hashes >> 64 - self.bits).view(np.int64)

    def bags(
        self, texts: pa.Array, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors over the selected buckets as (text index, bucket, frequency).

        Frequency is the bucket's count divided by the number of words in the text.
        """
        text_offsets, word_ids, vocabulary = _dictionary_encode_words(texts)
        chunks = [
            (ids << self.bits | hashes)[bucket_mask[hashes]]
            for ids, hashes in self.split(vocabulary)
        ]
        subwords = np.sort(np.concatenate(chunks))
        word_offsets = np.searchsorted(
            subwords, np.arange(len(vocabulary) + 1) << self.bits
        )
        counts = np.diff(word_offsets)[word_ids]
        key_dtype = np.min_scalar_type(len(texts) << self.bits)
        text_ids = np.repeat(
            arrays.get_parent_indices(text_offsets).astype(key_dtype), counts
        )
        buckets = (subwords & 2**self.bits - 1).astype(key_dtype)
        keys = np.sort(
            text_ids << self.bits
            | buckets[arrays.concat_ranges(word_offsets[word_ids], counts)]
        )
        run_offsets = arrays.find_run_offsets(keys)
        keys = keys[run_offsets[:-1]].astype(np.int64)
        text_ids = keys >> self.bits
        bucket_ids = keys & 2**self.bits - 1
        return (
            text_ids,
            bucket_ids,
            np.diff(run_offsets) / np.diff(text_offsets)[text_ids],
        )


@dataclass(frozen=True)
class Training:
    """Hyperparameters for the model size and the optimiser.

    Only the ``max_subwords`` subwords most indicative of toxicity get an embedding; the rest are
    treated as zero vectors.
    """

    dimensions: int = 16
    max_subwords: int = 4_096
    steps: int = 150
    learning_rate: float = 0.3


@dataclass(frozen=True)
class ToxicityModel(Classifier):
    """A fitted model: the selected buckets, their embeddings and a two-class softmax layer."""

    subwords: Subwords
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        # All layers are linear, so embeddings can be projected before they are averaged.
        bucket_logits = np.zeros(2**self.subwords.bits, np.float32)
        bucket_logits[self.buckets] = self.embeddings @ np.diff(self.output)[:, 0]
        text_offsets, word_ids, vocabulary = _dictionary_encode_words(texts)
        word_logits = np.zeros(len(vocabulary))
        for parent_ids, bucket_ids in self.subwords.split(vocabulary):
            np.add.at(word_logits, parent_ids, bucket_logits[bucket_ids].astype(float))
        totals = np.bincount(
            arrays.get_parent_indices(text_offsets), word_logits[word_ids], len(texts)
        )
        return np.diff(self.bias) + totals / np.maximum(np.diff(text_offsets), 1)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(self.probability(text_column) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample: SamplingConfig = SamplingConfig(),
    subwords: Subwords = Subwords(),
    training: Training = Training(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a binary (0/1) text classifier on a bounded ``sample`` of the labelled documents.

    Null labels are ignored and duplicate rows are removed. With no labels, every score is 0.5.
    """
    texts, targets = sample.draw(docs, labels, label_column, id_column, text_column)
    return train(texts, targets, subwords, training, sample.seed)


def train(
    texts: pa.Array,
    targets: np.ndarray,
    subwords: Subwords,
    training: Training,
    seed: int,
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer with Adam, minimising cross-entropy loss.

    Only a few words in a toxic text are toxic. To avoid overfitting to the rest, each embedding's
    learning rate is scaled by its subword's toxicity score.
    """
    bucket_scores = _score_bucket_toxicity(texts, targets, subwords)
    buckets = np.flatnonzero(bucket_scores)
    buckets = buckets[
        np.argsort(-bucket_scores[buckets], kind="stable")[: training.max_subwords]
    ]
    text_ids, feature_ids, frequencies = _build_sparse_vectors(texts, subwords, buckets)

    embeddings = np.zeros((len(buckets), training.dimensions))
    output = np.random.default_rng(seed).normal(size=(training.dimensions, 2))
    bias = np.zeros(2)
    parameters = (embeddings, output, bias)
    lr_scales = (bucket_scores[buckets, None] / bucket_scores.max(), 1, 1)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        subword_logits = embeddings @ np.diff(output)[:, 0]
        log_odds = np.diff(bias) + np.bincount(
            text_ids, subword_logits[feature_ids] * frequencies, len(texts)
        )
        error = (sigmoid(log_odds) - targets) / max(len(texts), 1)
        subword_grads = np.outer(
            np.bincount(feature_ids, error[text_ids] * frequencies, len(buckets)),
            [-1, 1],
        )
        gradients = (
            subword_grads @ output.T,
            embeddings.T @ subword_grads,
            error.sum() * np.r_[-1, 1],
        )
        for param, gradient, first_moment, second_moment, lr_scale in zip(
            parameters, gradients, first_moments, second_moments, lr_scales, strict=True
        ):
            first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-12
            direction = first_moment / (1 - _MOMENTUM_DECAY**step) / denominator
            param -= training.learning_rate * lr_scale * direction
    return ToxicityModel(subwords, buckets, embeddings, output, bias)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's word offsets, each word's dictionary index, and the dictionary."""
    words = Words.of(texts, _WORD_BYTES)
    encoded = words.as_arrow().dictionary_encode()
    return words.bounds, encoded.indices.to_numpy(), encoded.dictionary


def _score_bucket_toxicity(
    texts: pa.Array, targets: np.ndarray, subwords: Subwords
) -> np.ndarray:
    """Score each bucket from 0 to 1 by how exclusively it occurs in toxic texts.

    Buckets seen in both classes are penalised more as the number of toxic texts grows. Benign
    subwords score zero, so padding a text with them cannot outweigh a toxic subword.
    """
    doc_counts = np.zeros((2, 2**subwords.bits), np.int32)
    bucket_mask = np.ones(2**subwords.bits, bool)
    for label in (1, 0):
        class_texts = texts.filter(targets == label)
        for block in iter_block_slices(class_texts, _TRAINING_BLOCK_BYTES):
            np.add.at(
                doc_counts[label],
                subwords.bags(class_texts[block], bucket_mask)[1],
                np.int32(1),
            )
        bucket_mask = doc_counts[1] > 0
    clean_counts, toxic_counts = doc_counts[:, bucket_mask]
    base_rate = targets.sum() / (len(targets) + 2)
    purity = (toxic_counts / (clean_counts + toxic_counts + 2) - base_rate) / (
        1 - base_rate
    )
    scores = np.zeros(len(bucket_mask), np.float32)
    scores[bucket_mask] = purity.clip(0) ** np.log1p(targets.sum())
    return scores


def _build_sparse_vectors(
    texts: pa.Array, subwords: Subwords, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse vectors, with features indexed by position in ``buckets``."""
    bucket_to_feature = np.full(2**subwords.bits, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    bucket_mask = bucket_to_feature >= 0
    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for block in iter_block_slices(texts):
        text_ids, bucket_ids, frequencies = subwords.bags(texts[block], bucket_mask)
        chunks.append(
            (block.start + text_ids, bucket_to_feature[bucket_ids], frequencies)
        )
    return tuple(map(np.concatenate, zip(*chunks, strict=True)))
