"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with follow-the-regularised-leader updates (FTRL-Proximal; McMahan et al., 2013),
whose L1 term leaves most weights at exactly zero.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.arrays import (
    GOLDEN_GAMMA,
    get_parent_indices,
    find_run_offsets,
    mix64,
)
from tillsight.llm.texts import Words, iter_block_slices
from tillsight.llm.training import Classifier, SamplingConfig, sigmoid

_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")


@dataclass(frozen=True)
class WordNgrams:
    """Hashing vectoriser that maps n-grams of up to ``longest`` words to ``2 ** bits`` buckets.

    Each n-gram is counted once by its tokens and once by its word shapes: capitalisation, digits,
    leading and trailing punctuation, and whether a word repeats the previous one. Shape features
    generalise to out-of-vocabulary words.
    """

    longest: int = 2
    bits: int = 20

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors as (text index, bucket, value) arrays. To normalise for text
        length, each value is ``sqrt(bucket count / word count)``."""
        words = Words.of(texts)
        rows = get_parent_indices(words.bounds).astype(
            np.min_scalar_type(len(texts) << self.bits)
        )
        word_hashes = words.codes()
        keys = []
        for codes in (word_hashes, _hash_word_shapes(words, word_hashes, rows)):
            hashes = np.zeros_like(codes)
            for offset in range(min(self.longest, len(codes))):
                hashes = (hashes[: len(codes) - offset] + codes[offset:]) * GOLDEN_GAMMA
                packed = rows[offset:] << self.bits | (hashes >> 64 - self.bits).astype(
                    rows.dtype
                )
                keys.append(packed[rows[offset:] == rows[: len(hashes)]])
        keys = np.sort(np.concatenate([rows[:0], *keys]))
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]].astype(np.int64)
        rows = keys >> self.bits
        buckets = keys & 2**self.bits - 1
        return (
            rows,
            buckets,
            np.sqrt(np.diff(run_offsets) / np.diff(words.bounds)[rows]),
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters: the learning rate ``alpha / (beta + sqrt(sum of squared gradients))``,
    L1 and L2 penalties, and a minimum update count, which small samples reach with more epochs.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.2
    l2: float = 0.01
    min_updates: int = 6_000


@dataclass(frozen=True)
class QualityModel(Classifier):
    """Sparse logistic regression model holding the non-zero weights, their buckets and the bias."""

    features: WordNgrams
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        dense_weights = np.zeros(2**self.features.bits, np.float32)
        dense_weights[self.buckets] = self.weights
        rows, buckets, values = self.features.vectors(texts)
        return self.bias + np.bincount(
            rows, dense_weights[buckets] * values, len(texts)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample: SamplingConfig = SamplingConfig(),
    features: WordNgrams = WordNgrams(),
    ftrl: Ftrl = Ftrl(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a binary (0/1) text classifier on a bounded ``sample`` of the labelled documents.

    Null labels are ignored, and duplicate rows count once. Without labels every score is 0.5.
    """
    texts, targets = sample.draw(docs, labels, label_column, id_column, text_column)
    return train(texts, targets, features, ftrl, sample.seed)


def train(
    texts: pa.Array, targets: np.ndarray, features: WordNgrams, ftrl: Ftrl, seed: int
) -> QualityModel:
    """Train with one FTRL-Proximal update per example, using a seeded shuffle for each epoch."""
    bias_bucket = 2**features.bits
    examples = []
    for block in iter_block_slices(texts):
        rows, cols, data = features.vectors(texts[block])
        splits = np.searchsorted(rows, np.arange(1, block.stop - block.start))
        examples += [
            (
                np.append(buckets, bias_bucket).astype(np.int32),
                np.append(values, 1).astype("f4"),
            )
            for buckets, values in zip(
                np.split(cols, splits), np.split(data, splits), strict=True
            )
        ]
    z, grad_norms = np.zeros((2, bias_bucket + 1))

    def compute_weights(z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        quadratic_term = (ftrl.beta + grad_norms) / ftrl.alpha + ftrl.l2
        return (z.clip(-ftrl.l1, ftrl.l1) - z) / quadratic_term

    rng = np.random.default_rng(seed)
    for _ in range(-(-ftrl.min_updates // len(examples)) if examples else 0):
        for example_idx in rng.permutation(len(examples)):
            buckets, values = examples[example_idx]
            old_z = z.take(buckets)
            old_norms = grad_norms.take(buckets)
            weights = compute_weights(old_z, old_norms)
            gradient = (
                sigmoid((weights * values).sum()) - targets[example_idx]
            ) * values
            grad_norms[buckets] = new_norms = np.sqrt(old_norms**2 + gradient**2)
            z[buckets] = (
                old_z + gradient - (new_norms - old_norms) / ftrl.alpha * weights
            )
    weights = compute_weights(z, grad_norms)
    active_buckets = np.flatnonzero(weights[:bias_bucket])
    return QualityModel(
        features, active_buckets, weights[active_buckets], float(weights[bias_bucket])
    )


def _hash_word_shapes(
    words: Words, word_hashes: np.ndarray, text: np.ndarray
) -> np.ndarray:
    data = words.spelling.data
    offsets = words.spelling.bounds
    shapes = (
        _BYTE_CLASS[data[offsets[:-1]]] << 16 | _BYTE_CLASS[data[offsets[1:] - 1]] << 8
    )
    shapes[1:] |= (word_hashes[1:] == word_hashes[:-1]) & (text[1:] == text[:-1])
    return mix64(~shapes)
