"""Toxicity scoring with a bag-of-subwords model: mean-pooled n-gram embeddings and a linear softmax classifier.

Words are represented by their character n-grams, so an unseen misspelling of an insult still shares
most of its embeddings with the known spelling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.llm.frames import annotate, share
from flowsieve.llm.learning import (
    CLASSES,
    SAMPLE_BYTES,
    SEED,
    Sample,
    minimize_with_adam,
    prior_log_odds,
)
from flowsieve.llm.texts import (
    encode_characters,
    folded_alphanumeric,
    hash_ngrams,
    iter_chunks,
)

NGRAM_ORDERS = range(3, 7)
HASH_BITS = 22
EMBEDDING_DIM = 8
VOCABULARY_SIZE = 8192
SAMPLE_ROWS = 4000
THRESHOLD = 0.3

# Minimum G statistic for a subword to be significant (p < 0.05), and the cap on occurrences counted per text.
MIN_EVIDENCE = 3.8
MAX_OCCURRENCES = 4

# Number of zero vectors added to every bag, so that a single spurious n-gram cannot dominate a short text.
PADDING = 50

# Embedding scale of the most significant subword. Large, because a few subwords must outweigh thousands in the mean.
REACH = 4000

TRAINING_STEPS = 200
LEARNING_RATE = 0.1
WEIGHT_DECAY = 0.5


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an (orders, positions) matrix of n-gram hash buckets (0 for none) and each text's start offset."""
    codes, offsets = encode_characters(texts, folded_alphanumeric)
    return (
        np.stack(
            [buckets[:-1] for buckets in hash_ngrams(codes, NGRAM_ORDERS, HASH_BITS)]
        ),
        offsets,
    )


def _select_vocabulary(
    texts: pa.Array, labels: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row for each hash bucket, and each row's G statistic for the toxic class.

    Toxicity depends on only a few words. Embedding all the others would overfit the training
    sample, so uninformative subwords share the zero vector in row 0.
    """
    class_counts = np.zeros((len(CLASSES), 1 << HASH_BITS), np.int32)
    for label in CLASSES:
        for chunk, _, _ in iter_chunks(texts.filter(labels == label)):
            buckets, offsets = _hash_subwords(chunk)
            keys = (
                np.repeat(np.arange(len(chunk)), np.diff(offsets)) << HASH_BITS
                | buckets
            )
            keys, counts = np.unique(keys[buckets > 0], return_counts=True)
            np.add.at(
                class_counts[label],
                keys % (1 << HASH_BITS),
                counts.clip(max=MAX_OCCURRENCES).astype(np.int32),
            )
    candidates = np.flatnonzero(class_counts[1])
    observed = class_counts[:, candidates]
    totals = class_counts.sum(axis=1, keepdims=True) + 1
    expected = observed.sum(axis=0) * totals / totals.sum()
    g_stats = (
        2
        * (observed * np.log(observed.clip(1) / expected)).sum(axis=0)
        * (observed[1] > expected[1])
    )
    selected = np.argsort(-g_stats, kind="stable")[
        : min(max_size, np.count_nonzero(g_stats >= MIN_EVIDENCE))
    ]
    vocabulary = np.zeros(1 << HASH_BITS, np.min_scalar_type(max_size))
    vocabulary[candidates[selected]] = np.arange(1, len(selected) + 1)
    return vocabulary, np.concatenate([[0], g_stats[selected]])


def _build_bag_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse (texts, vocabulary) mean-pooling matrix in COO format: text ids, subword ids and weights."""
    entries = [np.empty((3, 0), np.int64)]
    bag_sizes = np.full(len(texts), PADDING)
    for chunk, text_slice, _ in iter_chunks(texts):
        buckets, offsets = _hash_subwords(chunk)
        bag_sizes[text_slice] += np.add.reduceat(
            np.count_nonzero(buckets, axis=0), offsets[:-1]
        )
        subword_ids = vocabulary.take(buckets).ravel()
        in_vocab = np.flatnonzero(subword_ids)
        text_ids = (
            text_slice.start
            + np.searchsorted(offsets, in_vocab % buckets.shape[1], "right")
            - 1
        )
        keys, counts = np.unique(
            text_ids << 32 | subword_ids[in_vocab], return_counts=True
        )
        entries.append(np.array([*np.divmod(keys, 1 << 32), counts]))
    text_ids, subword_ids, counts = np.hstack(entries)
    return text_ids, subword_ids, counts / bag_sizes[text_ids]


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
):
    return np.column_stack(
        [
            np.bincount(rows, values * column.take(columns), num_rows)
            for column in dense.T
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """Subword toxicity classifier. About 9 MB with the default vocabulary size, regardless of corpus size."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        vocab_size: int = VOCABULARY_SIZE,
    ) -> "ToxicityModel":
        """Fit on a ``Sample`` of at most ``sample_rows`` documents per label and ``sample_bytes`` in total."""
        return cls.train(
            *Sample.draw(docs, labels, label_column, sample_rows).fetch_texts(
                sample_bytes
            ),
            vocab_size
        )

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        weights: np.ndarray,
        vocab_size: int = VOCABULARY_SIZE,
    ) -> "ToxicityModel":
        """Jointly train the embeddings and softmax layer by gradient descent on the weighted cross-entropy.

        Each embedding is scaled in proportion to its G statistic, so weakly associated subwords stay small.
        """
        vocabulary, g_stats = _select_vocabulary(texts, labels, vocab_size)
        scales = REACH * g_stats[:, None] / max(g_stats.max(), 1)
        text_ids, subword_ids, bag_weights = _build_bag_matrix(texts, vocabulary)
        rng = np.random.default_rng(SEED)
        vectors = rng.normal(0, 0.01, (len(scales), EMBEDDING_DIM))
        output = rng.normal(0, 0.3, (EMBEDDING_DIM, len(CLASSES)))
        bias = np.array([0, prior_log_odds(labels, weights, usual=0)])
        targets = np.eye(len(CLASSES))[labels]

        def compute_gradients() -> list[np.ndarray]:
            logits = (
                _sparse_product(
                    text_ids,
                    subword_ids,
                    bag_weights,
                    scales * vectors @ output,
                    len(texts),
                )
                + bias
            )
            errors = (_softmax(logits) - targets) * weights[:, None]
            subword_grads = scales * _sparse_product(
                subword_ids, text_ids, bag_weights, errors, len(vectors)
            )
            return [
                subword_grads @ output.T + WEIGHT_DECAY * vectors,
                vectors.T @ subword_grads + WEIGHT_DECAY * output,
                errors.sum(axis=0),
            ]

        minimize_with_adam(
            [vectors, output, bias], compute_gradients, TRAINING_STEPS, LEARNING_RATE
        )
        return cls(vocabulary, scales * vectors, output, bias)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text."""
        return _sparse_product(
            *_build_bag_matrix(texts, self.vocabulary), self.embeddings, len(texts)
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        return _softmax(self.embed(texts) @ self.output + self.bias)[:, 1]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null and empty texts get the same score as any text with no in-vocabulary subwords. A model fitted
    without toxic examples, or on an empty sample, flags nothing.
    """
    get_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        scores = get_model().score(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return annotate(docs, score_batch, "score double, predicted int")
