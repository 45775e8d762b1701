"""Training data sampling and DataFrame scoring shared by the document classifiers."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.frames import aggregate, require_columns
from tillsight.functions.sql import literal, quoted
from tillsight.llm.documents import select_keyed_text
from tillsight.llm.texts import iter_block_slices
from tillsight.storage import delete_staged, stage

THRESHOLD = 0.7


@dataclass(frozen=True)
class SamplingConfig:
    """Per-label row and byte limits for a binary classifier's training sample.

    Rows are sampled in order of a seeded hash of their ids, so partitioning has no effect. Texts
    are never truncated; those over ``bytes_per_text`` are skipped so they do not use up the budget.
    """

    rows_per_label: int = 2_500
    bytes_per_label: int = 10 * 2**20
    bytes_per_text: int = 2**20
    seed: int = 42

    def draw(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str,
        id_column: str,
        text_column: str,
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the sampled texts and their labels. Null ids and labels other than 0 and 1 are
        dropped, and texts with the same id are deduplicated by keeping the one that sorts first.
        """
        require_columns(labels, [id_column, label_column])
        text_df = select_keyed_text(docs, id_column, text_column)
        label_df = labels.selectExpr(
            f"cast({quoted(id_column)} AS bigint) AS id",
            f"try_cast({quoted(label_column)} AS double) AS label",
        )
        label_df = label_df.join(text_df, "id", "left_semi").distinct()
        label_df = label_df.withColumn(
            "turn", F.expr(f"xxhash64({literal(self.seed)}, id)")
        )
        negatives, positives = (
            label_df.where(f"label = {label}")
            .orderBy("turn")
            .limit(self.rows_per_label)
            for label in (0, 1)
        )
        sampled_df = text_df.join(F.broadcast(negatives.union(positives)), "id")
        sampled_df = aggregate(
            sampled_df, ["turn", "label"], "cast(min(text) AS binary) AS text"
        )
        sampled_df = stage(sampled_df.withColumn("size", F.octet_length("text")))
        eligible_df = sampled_df.where(
            f"size <= {min(self.bytes_per_text, self.bytes_per_label)}"
        )
        sizes = eligible_df.drop("text").toArrow().to_pandas().sort_values("turn")
        within_budget = sizes[
            sizes.groupby("label")["size"].cumsum() <= self.bytes_per_label
        ]
        hash_cutoffs = within_budget.groupby("label")["turn"].max().items()
        predicates = [
            f"label = {label} AND turn <= {literal(int(cutoff))}"
            for label, cutoff in hash_cutoffs
        ]
        sample = eligible_df.where(" OR ".join(["false", *predicates])).toArrow()
        delete_staged(sampled_df)
        sample = sample.sort_by([("turn", "ascending"), ("label", "ascending")])
        return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(
            np.int64
        )


class Classifier(ABC):
    """A fitted, fixed-size model. It is serialized with the tasks, so scoring needs no shuffle."""

    @abstractmethod
    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of label 1 for a block of texts."""

    def probability(self, text_column: str = "text") -> Column:
        """Return the probability of label 1 per full text. Null or empty text uses only the bias."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            log_odds = [
                self.log_odds(texts[block]) for block in iter_block_slices(texts)
            ]
            return pa.array(sigmoid(np.concatenate(log_odds)), pa.float64())

        return probability(F.col(quoted(text_column)).cast("binary"))

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise."""
        scored_df = docs.withColumn("score", self.probability(text_column))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))
