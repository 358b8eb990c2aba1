"""Document quality filtering with two fixed rules and boosted trees trained on document statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.llm import texts as T
from flowsieve.llm.boosting import BoostedTrees
from flowsieve.llm.frames import annotate
from flowsieve.llm.learning import Sample

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SAMPLE_ROWS = 5000
THRESHOLD = 0.5

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_distinct_words long, n_letters long, n_upper long, n_stops long"
)

# Each feature is a ratio of two statistics: (numerator, denominator).
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "stops_per_word": ("n_stops", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "upper_share": ("n_upper", "n_letters"),
    "symbol_share": ("n_symbols", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}

# The score is non-decreasing in features marked 1 and non-increasing in features marked -1.
MONOTONE_CONSTRAINTS = {
    "letter_share": 1,
    "distinct_word_share": 1,
    "upper_share": -1,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
}


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a repeated window, given IDs that identify (text, word) pairs.

    Windows get collision-free IDs by factorizing pairs of their halves. A window that crosses into the
    next text is always unique.
    """
    window_ids, width = word_ids, 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        window_ids = T.factorize_pairs(window_ids[:-step], window_ids[step:])
        width = width + step
    return T.window_coverage_mask(
        np.flatnonzero(np.bincount(window_ids)[window_ids] > 1),
        WINDOW_WORDS,
        len(word_ids),
    )


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` columns for each text."""
    char_counts = T.count_char_classes(texts)
    (words, word_text_indices), (lines, line_text_indices) = T.split_words(
        texts
    ), T.split_lines(texts)
    word_ids = T.factorize_pairs(word_text_indices, T.factorize(words))
    indices_by_stat = {
        "n_words": word_text_indices,
        "n_distinct_words": word_text_indices[~T.is_repeat(word_ids)],
        "n_repeat_words": word_text_indices[_in_repeated_window(word_ids)],
        "n_lines": line_text_indices,
        "n_dup_lines": line_text_indices[
            T.is_repeat(T.factorize_pairs(line_text_indices, T.factorize(lines)))
        ],
    }
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in indices_by_stat.items()
    } | {
        "word_chars": char_counts.sum(axis=0) - char_counts[T.SPACE],
        "n_symbols": char_counts[T.SYMBOL],
        "n_letters": char_counts[T.LOWER] + char_counts[T.UPPER],
        "n_upper": char_counts[T.UPPER],
        "n_stops": char_counts[T.STOP],
    }


def build_feature_matrix(stats: Mapping | pa.Table) -> np.ndarray:
    return np.column_stack(
        [
            np.divide(stats[numer], np.maximum(stats[denom], 1))
            for numer, denom in FEATURES.values()
        ]
    )


@dataclass(frozen=True)
class QualityRules:
    """A boosted tree model (a few kilobytes) and the minimum probability of good quality to keep a document."""

    trees: BoostedTrees
    threshold: float = THRESHOLD

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_rows: int = SAMPLE_ROWS,
        constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    ) -> "QualityRules":
        """Train on the statistics of a ``Sample`` of at most ``sample_rows`` documents per label."""
        if unknown := set(constraints) - set(FEATURES):
            raise ValueError(
                f"There is no feature called {', '.join(sorted(unknown))}."
            )
        sample = Sample.draw(docs, labels, label_col, sample_rows)
        stats, targets, weights = sample.fetch(
            annotate(sample.rows, statistics, STATISTICS).drop("text")
        )
        directions = [constraints.get(name, 0) for name in FEATURES]
        return cls(
            BoostedTrees.train(
                build_feature_matrix(stats), targets, weights, directions
            )
        )

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        stats = statistics(texts)
        n_words = stats["n_words"]
        score = self.trees.probability(build_feature_matrix(stats))
        failed = (n_words < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return stats | {
            "base_failed": failed,
            "score": score,
            "kept": ~failed & (score >= self.threshold),
        }


def apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the ``STATISTICS`` columns, ``base_failed``, the model's ``score`` and the ``kept`` flag.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts ``# * $ % & | < >``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in any 8-word window that occurs more than once in the text.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or if over
    30% of its words are in repeated windows. Other texts are kept if their score meets the threshold,
    which is always the case if the model was fitted without negative examples.
    """
    return annotate(
        docs,
        rules.judge,
        f"{STATISTICS}, base_failed boolean, score double, kept boolean",
    )
