"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import (
    annotate,
    limit_arrow_batch_size,
    share,
    unique_column_name,
    valid_text,
)
from flowsieve.llm.texts import (
    encode_characters,
    folded_letter,
    hash_ngrams,
    iter_chunks,
)
from flowsieve.session import get_max_broadcast_bytes
from flowsieve.workspace import collect_bounded

UNDETERMINED = "und"
NGRAM_ORDERS = range(1, 5)
HASH_BITS = 18
MIN_HASH_BITS = 8
SMOOTHING = 0.1
MIN_SCORE = 0.65


def _count_ngrams(
    languages: Sequence[str], bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate n-gram counts by language and hash bucket across all batches in a partition."""
    counts = {}
    for batch in batches:
        lang_ids = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            lang_counts = counts.setdefault(lang_id, np.zeros(1 << bits, np.int64))
            for chunk, _, _ in iter_chunks(batch["text"].filter(lang_ids == lang_id)):
                for buckets in hash_ngrams(
                    encode_characters(chunk, folded_letter)[0], NGRAM_ORDERS, bits
                ):
                    np.add.at(lang_counts, buckets, 1)
    for lang_id, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts[1:]).astype(np.int32) + 1
        yield pa.record_batch(
            {
                "language": np.full_like(nonzero, lang_id),
                "bucket": nonzero,
                "count": lang_counts[nonzero],
            }
        )


class Prediction(NamedTuple):
    lang_pred: np.ndarray
    score: np.ndarray
    known_script: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with sorted ``languages``, log priors, and a language-by-bucket log probability matrix."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, bits: int = HASH_BITS, smoothing: float = SMOOTHING
    ) -> "LanguageModel":
        """Fit the model on documents with a non-null ``lang``. Only per-partition n-gram counts are shuffled.

        The matrix size is independent of the corpus size. If there are too many languages for the
        matrix to fit within the broadcast limit, fewer than ``2 ** bits`` buckets are used.
        """
        labelled_df = docs.where(F.col("lang").isNotNull()).select(
            "lang", valid_text().alias("text")
        )
        doc_counts = dict(
            sorted(collect_bounded(labelled_df.groupBy("lang").count(), "languages"))
        )
        max_buckets = get_max_broadcast_bytes(docs.sparkSession) // (
            np.float32().nbytes * max(len(doc_counts), 1)
        )
        bits = min(bits, max(max_buckets.bit_length() - 1, MIN_HASH_BITS))

        limit_arrow_batch_size(docs.sparkSession)
        partial_counts_df = labelled_df.mapInArrow(
            partial(_count_ngrams, list(doc_counts), bits),
            "language int, bucket int, count long",
        )
        totals = (
            partial_counts_df.groupBy("language", "bucket")
            .agg(F.sum("count").cast("float").alias("count"))
            .toArrow()
        )
        counts = np.full((len(doc_counts), 1 << bits), smoothing, np.float32)
        counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] += totals[
            "count"
        ].to_numpy()
        log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
        log_probabilities[:, 0] = 0
        return cls(
            list(doc_counts),
            np.log(np.divide(list(doc_counts.values()), sum(doc_counts.values()))),
            log_probabilities,
        )

    def predict(self, texts: pa.Array) -> Prediction:
        """Return each text's most likely language, its posterior probability, and whether its script is known.

        The posterior is normalized over the training languages, so it can be near 1 for an unseen language.
        A letter is out of vocabulary (OOV) for a language if its probability is below the bucket average.
        """
        if not self.languages:
            return Prediction(
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        bits = self.log_probabilities.shape[1].bit_length() - 1
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        letter_counts = np.zeros(len(texts), int)
        oov_counts = np.zeros(log_joint.shape, int)
        for chunk, doc_indices, _ in iter_chunks(texts):
            codes, offsets = encode_characters(chunk, folded_letter)
            # Buckets and offsets are the column indices and row pointers of a text-by-bucket CSR matrix.
            sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
            letter_counts[doc_indices] += sum_per_text(codes != 0, dtype=int)
            for order, buckets in zip(
                NGRAM_ORDERS, hash_ngrams(codes[:-1], NGRAM_ORDERS, bits)
            ):
                for lang_id, lang_log_probs in enumerate(self.log_probabilities):
                    ngram_log_probs = lang_log_probs.take(buckets)
                    log_joint[lang_id, doc_indices] += sum_per_text(ngram_log_probs)
                    if order == 1:
                        oov_counts[lang_id, doc_indices] += sum_per_text(
                            ngram_log_probs < -log(len(lang_log_probs)), dtype=int
                        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted = np.where(
            has_letters, np.take(self.languages, log_joint.argmax(axis=0)), UNDETERMINED
        )
        return Prediction(
            predicted,
            posterior * has_letters,
            has_letters & (2 * oov_counts.min(axis=0) <= letter_counts),
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``known_script``, using only the text column.

    The script is known if at least half of the text's letters belong to a single training language.
    Null texts and texts without letters get ``und``, 0 and false, as do all texts if the model was
    fitted without labels. Ties are broken by language name in ascending order.
    """
    get_model = share(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> dict:
        return get_model().predict(texts)._asdict()

    return annotate(
        docs, predict_batch, "lang_pred string, score double, known_script boolean"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all training languages) with at least ``min_score``.

    Texts in an unknown script are dropped. An unseen language in a known script is classified as the
    closest training language. Retained rows are unchanged.
    """
    get_model = share(docs.sparkSession, model)
    accepted_col = unique_column_name(docs, "accepted")
    allowed_languages = (
        [lang for lang in model.languages if lang != UNDETERMINED]
        if languages is None
        else list(languages)
    )

    def compute_filter_mask(texts: pa.Array) -> dict:
        predicted, score, known_script = get_model().predict(texts)
        return {
            accepted_col: np.isin(predicted, allowed_languages)
            & (score >= min_score)
            & known_script
        }

    return (
        annotate(docs, compute_filter_mask, f"{accepted_col} boolean")
        .where(accepted_col)
        .drop(accepted_col)
    )
