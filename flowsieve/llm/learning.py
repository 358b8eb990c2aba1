"""Shared training utilities for text classifiers: bounded stratified sampling and an Adam optimizer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import valid_text
from flowsieve.workspace import materialize, create_small_dataframe, stage

SEED = 42
CLASSES = (0, 1)
SAMPLE_BYTES = 24 << 20


@dataclass(frozen=True)
class Sample:
    """Sampled ``rows`` (``doc_id``, ``label``, ``text``) and the size of each class before sampling."""

    rows: DataFrame
    class_sizes: Sequence[int]

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int
    ) -> "Sample":
        """Draw a deterministic sample of at most ``rows_per_class`` documents per class (0 and 1).

        Null labels, conflicting labels and labels with no matching document are ignored. Documents are
        deduplicated by ID, keeping the lexicographically smallest text.
        """
        mean_labels_df = (
            labels.where(F.col(label_col).isin(*CLASSES))
            .groupBy("doc_id")
            .agg(F.avg(label_col).alias("label"))
        )
        consistent_df = mean_labels_df.where(F.col("label").isin(*CLASSES)).withColumn(
            "label", F.col("label").cast("int")
        )
        matched_df = materialize(
            consistent_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        class_sizes = matched_df.agg(
            *[F.count_if(F.col("label") == label) for label in CLASSES]
        ).first()

        negative_df, positive_df = (
            matched_df.where(f"label = {label}")
            .orderBy(*_sampling_order())
            .limit(rows_per_class)
            for label in CLASSES
        )
        sampled_df = docs.select("doc_id", "text").join(
            F.broadcast(negative_df.union(positive_df)), "doc_id"
        )
        deduplicated_df = sampled_df.groupBy("doc_id", "label").agg(
            F.min(valid_text()).alias("text")
        )
        return cls(stage(deduplicated_df, "sample"), tuple(class_sizes))

    def fetch(self, df: DataFrame) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Collect sample-derived rows in ID order, with labels and weights that restore the class proportions."""
        table = df.toArrow().sort_by("doc_id")
        labels = table["label"].to_numpy()
        weights = (
            np.array(self.class_sizes)
            / np.bincount(labels, minlength=len(CLASSES)).clip(1)
        )[labels]
        return table, labels, weights * len(labels) / max(weights.sum(), 1)

    def fetch_texts(self, max_bytes: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Collect untruncated texts, labels and weights via ``fetch``, limiting each class to half of ``max_bytes``."""
        remaining_bytes = [max_bytes // len(CLASSES)] * len(CLASSES)
        selected_ids = []
        for doc_id, label, text_bytes in (
            self.rows.select("doc_id", "label", F.octet_length("text"))
            .sort(*_sampling_order())
            .collect()
        ):
            if text_bytes <= remaining_bytes[label]:
                remaining_bytes[label] -= text_bytes
                selected_ids.append([doc_id])
        ids_df = create_small_dataframe(
            self.rows.sparkSession,
            selected_ids,
            self.rows.select("doc_id").schema.toDDL(),
        )
        table, labels, weights = self.fetch(
            self.rows.join(F.broadcast(ids_df), "doc_id")
        )
        return table["text"].combine_chunks(), labels, weights


def _sampling_order() -> list:
    return [F.xxhash64(F.lit(SEED), "doc_id"), "doc_id"]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray, weights: np.ndarray, usual: int) -> float:
    """Return the smoothed log odds of label 1. With no examples, the default label ``usual`` has probability 0.9."""
    pseudocount = 0.9 if usual else 0.1
    return float(
        np.log(
            (weights @ labels + pseudocount)
            / (weights @ (1 - labels) + 1 - pseudocount)
        )
    )


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place using Adam, with a learning rate that decays linearly towards 0."""
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
