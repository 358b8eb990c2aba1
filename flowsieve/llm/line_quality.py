"""Document quality scoring with a linear-chain conditional random field (CRF) that labels lines good or bad.

A line's emission score is linear in its own features and those of the previous and next lines. The CRF
adds a transition score for each pair of adjacent lines with the same label. Document quality is the
length-weighted mean of the lines' marginal probabilities of being good.

Only documents are labelled, so each line inherits its document's label during training. The sampled
documents are concatenated in random order to create label changes, which never occur within a document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowsieve.llm import texts as T
from flowsieve.llm.frames import annotate, share
from flowsieve.llm.learning import (
    SEED,
    Sample,
    minimize_with_adam,
    prior_log_odds,
    sigmoid,
)

SAMPLE_ROWS = 1000
SAMPLE_BYTES = 8 << 20
THRESHOLD = 0.5

MAX_CHAIN_LENGTH = 32
TRAINING_STEPS = 120
LEARNING_RATE = 0.5
WEIGHT_DECAY = 0.1

# Probabilities saturate beyond these log odds. Clipping keeps products of potentials finite.
MAX_LOG_ODDS = 30.0


def extract_line_features(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Return one feature vector per line, scaled to roughly [0, 1]. ``doc_indices`` maps lines to documents."""
    char_counts = T.count_char_classes(lines)
    line_lengths = char_counts.sum(axis=0)
    non_space_counts = line_lengths - char_counts[T.SPACE]
    words, line_indices = T.split_words(lines)
    word_ids = T.factorize(words)
    word_counts = np.bincount(line_indices, minlength=len(lines))
    line_word_ids = T.factorize_pairs(line_indices, word_ids)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, mask, len(lines)) / word_counts

    features = [
        *char_counts[T.LOWER :] / non_space_counts,
        np.log1p(line_lengths) / 8,
        np.log1p(non_space_counts / word_counts) / 4,
        word_fraction(T.is_repeat(line_word_ids)),
        word_fraction(np.diff(line_word_ids, prepend=-1) == 0),
        word_fraction(pc.utf8_length(words).to_numpy() <= 3),
        pc.match_substring_regex(lines, r"^\s*\p{Lu}"),
        pc.match_substring_regex(lines, r"[\pL\pN][.?!。]['\")]?\s*$"),
        T.is_repeat(T.factorize_pairs(doc_indices, T.factorize(lines))),
    ]
    return np.column_stack(features).astype(np.float32)


def _forward_pass(
    emissions: np.ndarray, is_chain_start: np.ndarray, coupling: float
) -> np.ndarray:
    """Return the log odds that each line is good, given its chain up to and including that line.

    Forward messages are prefix products of 2x2 potentials, computed for all chains at once with a
    parallel prefix scan. The stride doubles each step, so a million-line chain takes 20 steps.
    """
    pairwise = np.where(is_chain_start, 1.0, np.exp(coupling))
    unary = np.exp(emissions)
    prefix_products = np.array(
        [[pairwise, unary], [np.ones(len(unary)), pairwise * unary]]
    )
    max_length = np.diff(
        np.flatnonzero(is_chain_start), append=len(is_chain_start)
    ).max(initial=0)
    stride = 1
    while stride < max_length:
        left = prefix_products[:, :, :-stride]
        right = prefix_products[:, :, stride:]
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        prefix_products[:, :, stride:] = product / product.sum(axis=(0, 1))
        stride *= 2
    return np.log(prefix_products[0, 1] / prefix_products[0, 0])


def forward_backward(
    emissions: np.ndarray, is_chain_start: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probabilities of being good and of sharing a label with the previous line in its chain."""
    emissions = emissions.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
    forward = _forward_pass(emissions, is_chain_start, coupling)
    backward = _forward_pass(
        emissions[::-1], np.roll(is_chain_start, -1)[::-1], coupling
    )[::-1]
    prev_forward = np.roll(forward, 1)
    agreement_log_odds = (
        coupling
        + np.logaddexp(0, prev_forward + backward)
        - np.logaddexp(prev_forward, backward)
    )
    return (
        sigmoid(forward + backward - emissions),
        sigmoid(agreement_log_odds) * ~is_chain_start,
    )


def _lag(values: np.ndarray, is_chain_start: np.ndarray) -> np.ndarray:
    return np.roll(values, 1) * ~is_chain_start


def _lead(values: np.ndarray, is_chain_start: np.ndarray) -> np.ndarray:
    return np.roll(values * ~is_chain_start, -1)


@dataclass(frozen=True)
class LineModel:
    """Line quality CRF. ``weights`` has one column each for the features of the current, previous and next line."""

    weights: np.ndarray
    bias: np.ndarray
    coupling: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "LineModel":
        """Fit on a ``Sample`` of at most ``sample_rows`` documents per label and ``sample_bytes`` in total."""
        texts, sample_labels, _ = Sample.draw(
            docs, labels, label_col, sample_rows
        ).fetch_texts(sample_bytes)
        return cls.train(texts, sample_labels)

    @classmethod
    def train(cls, texts: pa.Array, labels: np.ndarray) -> "LineModel":
        """Maximize conditional likelihood on the concatenated texts, split into chains of ``MAX_CHAIN_LENGTH`` lines."""
        permutation = np.random.default_rng(SEED).permutation(len(texts))
        shuffled = texts.take(permutation)
        features = np.vstack(
            [
                extract_line_features(*T.split_lines(block))
                for block in [shuffled[:0], *T.iter_blocks(shuffled)]
            ]
        )
        line_labels = labels[permutation][T.split_lines(shuffled)[1]]
        is_chain_start = np.arange(len(line_labels)) % MAX_CHAIN_LENGTH == 0
        observed_agreements = np.count_nonzero(
            (line_labels == np.roll(line_labels, 1)) & ~is_chain_start
        )

        bias = np.array(prior_log_odds(line_labels, np.ones(len(line_labels)), usual=1))
        model = cls(np.zeros((features.shape[1], 3)), bias, np.array(0.0))

        def compute_gradients() -> list[np.ndarray]:
            marginals, agreement_probs = model.marginals(features, is_chain_start)
            errors = marginals - line_labels
            score_gradients = np.column_stack(
                [errors, _lead(errors, is_chain_start), _lag(errors, is_chain_start)]
            )
            return [
                features.T @ score_gradients + WEIGHT_DECAY * model.weights,
                errors.sum(),
                agreement_probs.sum()
                - observed_agreements
                + WEIGHT_DECAY * model.coupling,
            ]

        minimize_with_adam(
            [model.weights, model.bias, model.coupling],
            compute_gradients,
            TRAINING_STEPS,
            LEARNING_RATE,
        )
        return model

    def marginals(
        self, features: np.ndarray, is_chain_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        current_scores, prev_scores, next_scores = (features @ self.weights).T
        emissions = (
            self.bias
            + current_scores
            + _lag(prev_scores, is_chain_start)
            + _lead(next_scores, is_chain_start)
        )
        return forward_backward(emissions, is_chain_start, float(self.coupling))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's quality score and per-line marginal probabilities."""
        lines, doc_indices = T.split_lines(texts)
        line_scores = self.marginals(
            extract_line_features(lines, doc_indices),
            np.diff(doc_indices, prepend=-1) > 0,
        )[0].round(9)
        lengths = pc.utf8_length(lines).to_numpy()
        quality = np.bincount(
            doc_indices, line_scores * lengths, len(texts)
        ) / np.bincount(doc_indices, lengths, len(texts)).clip(1)
        return quality, pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)), line_scores
        )


def score_quality(
    docs: DataFrame, model: LineModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the quality ``score``, ``predicted`` (1 if ``score >= threshold``, else 0) and ``line_scores``.

    ``line_scores`` holds the probability that each non-blank line is good. A null or blank text has
    no such lines and scores 0. A model fitted without negative examples, or on no data, classifies
    every line as good.
    """
    get_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        scores, line_scores = get_model().score(texts)
        return {
            "score": scores,
            "predicted": (scores >= threshold).astype(np.int32),
            "line_scores": line_scores,
        }

    return annotate(
        docs, score_batch, "score double, predicted int, line_scores array<double>"
    )
