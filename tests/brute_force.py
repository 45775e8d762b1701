"""Single-machine reference implementations used to validate the distributed models."""

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np


def z_scores(features: np.ndarray) -> np.ndarray:
    std = features.std(axis=0)
    return (features - features.mean(axis=0)) / np.where(std > 0, std, 1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over ``n_init`` k-means++ runs, each iterated to convergence."""
    rng = np.random.default_rng(7)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (
                min_distances := squared_distances(points, centroids).min(axis=1)
            ).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_distances / min_distances.sum())
                    ],
                ]
            )
        while True:
            distances = squared_distances(points, centroids)
            means = cluster_means(points, distances.argmin(axis=1))
            if np.array_equal(means, centroids):
                break
            centroids = means
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        products = (self.value * vector[self.column] for vector in dense.T)
        return np.column_stack(
            [np.bincount(self.row, p, self.shape[0]) for p in products]
        )

    def transposed(self) -> "Sparse":
        return Sparse(self.column, self.row, self.value, self.shape[::-1])


def tfidf(train: list[str], test: list[str]) -> tuple[Sparse, Sparse]:
    """Return L2-normalized TF-IDF rows over the training vocabulary, plus a final bias column."""

    def extract_terms(text: str) -> list[str]:
        words = re.findall(r"\w\w+", text)
        return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]

    term_freq = Counter(term for text in train for term in extract_terms(text))
    doc_freq = Counter(term for text in train for term in set(extract_terms(text)))
    vocab = sorted(term_freq, key=lambda term: (-term_freq[term], term))[:5000]
    index = {term: position for position, term in enumerate(vocab)}
    idf = [math.log((1 + len(train)) / (1 + doc_freq[term])) + 1 for term in vocab]

    def vectorize(texts: list[str]) -> Sparse:
        entries = []
        for row, text in enumerate(texts):
            counts = Counter(
                index[term] for term in extract_terms(text) if term in index
            )
            norm = math.hypot(*(count * idf[col] for col, count in counts.items()))
            entries += [
                (row, col, count * idf[col] / norm) for col, count in counts.items()
            ]
            entries.append((row, len(vocab), 1.0))
        return Sparse(
            *map(np.array, zip(*entries, strict=True)), (len(texts), len(vocab) + 1)
        )

    return vectorize(train), vectorize(test)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def one_hot(labels: list[str]) -> np.ndarray:
    return (np.array(labels)[:, None] == np.array(sorted(set(labels)))).astype(float)


def naive_bayes(train: Sparse, labels: list[str], test: Sparse) -> np.ndarray:
    """Return class probabilities for the test rows, with classes in sorted order."""
    totals = train.transposed().times(one_hot(labels))
    smoothed_counts = totals[:-1] + 1
    class_counts = totals[-1]
    parameters = np.vstack(
        [smoothed_counts / smoothed_counts.sum(axis=0), class_counts / len(labels)]
    )
    return softmax(test.times(np.log(parameters)))


def logistic_regression(train: Sparse, labels: list[str], test: Sparse) -> np.ndarray:
    """Fit to convergence with damped Newton-CG and return class probabilities for the test rows."""
    targets = one_hot(labels)
    train_t = train.transposed()
    weights = np.zeros((train.shape[1], targets.shape[1]))
    l2_mask = np.append(np.ones(len(weights) - 1), 0)[:, None]
    trainable_mask = np.array([0.0, 1.0]) if targets.shape[1] == 2 else 1.0

    def gradient(w: np.ndarray) -> np.ndarray:
        return (
            train_t.times(softmax(train.times(w)) - targets) + l2_mask * w
        ) * trainable_mask

    def hessian_vector_product(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
        delta = train.times(direction)
        delta = probs * (delta - (probs * delta).sum(axis=1, keepdims=True))
        return (train_t.times(delta) + l2_mask * direction) * trainable_mask

    while (grad_norm := np.linalg.norm(gradient(weights))) > 1e-6:
        probs = softmax(train.times(weights))
        step = np.zeros_like(weights)
        residual = -gradient(weights)
        direction = residual
        while (residual_sq_norm := (residual**2).sum()) > (0.01 * grad_norm) ** 2:
            hvp = hessian_vector_product(probs, direction)
            alpha = residual_sq_norm / (direction * hvp).sum()
            step = step + alpha * direction
            residual = residual - alpha * hvp
            direction = residual + (residual**2).sum() / residual_sq_norm * direction
        while np.linalg.norm(gradient(weights + step)) > grad_norm:
            step /= 2
        weights = weights + step
    return softmax(test.times(weights))
