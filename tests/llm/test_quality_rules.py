import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.boosting import BoostedTrees
from flowsieve.llm.quality_rules import QualityRules, apply_quality_rules, statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_pandas_by_doc_id,
    junk,
    create_labels_df,
    prose,
    table,
    create_texts_df,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "a ", "a\n", "a b c d ", "\n", "\r", "#😀\xa0<", " "]),
    max_size=30,
).map("".join)


def plain_statistics(text: str | None) -> list[int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def noisy():
    """Return training data where P(label=1) rises with feature 0 except for a dip, falls with feature 1 and peaks mid-range in feature 2."""
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    log_odds = (
        4 * x[:, 0]
        - 4 * ((0.5 < x[:, 0]) & (x[:, 0] < 0.7))
        - 3 * x[:, 1]
        + 3 * (abs(x[:, 2] - 0.5) < 0.2)
        - 1
    )
    return x, (rng.logistic(size=len(x)) < log_odds).astype(int), np.ones(len(x))


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_statistics_match_reference(texts):
    result = statistics(pa.array(texts))
    assert np.column_stack(
        [result[name] for name in BASE_METRIC_COLUMNS]
    ).tolist() == list(map(plain_statistics, texts))


def test_monotonic_constraints_hold_on_non_monotonic_data(noisy):
    def compute_slopes(trees: BoostedTrees, feature_index: int) -> np.ndarray:
        grid = np.repeat(noisy[0][:40, None, :], 101, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 101)
        return np.diff(trees.probability(grid.reshape(-1, 3)).reshape(40, 101))

    unconstrained = BoostedTrees.train(*noisy, [0, 0, 0])
    constrained = BoostedTrees.train(*noisy, [1, -1, 0])
    assert compute_slopes(unconstrained, 0).min() < -0.1
    assert (
        compute_slopes(constrained, 0).min() >= -1e-12
        and compute_slopes(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_slopes(constrained, 0).max() > 0.05
        and compute_slopes(constrained, 2).min()
        < -0.1
        < 0.1
        < compute_slopes(constrained, 2).max()
    )


def test_vectorized_scoring_matches_recursive_traversal(noisy):
    trees = BoostedTrees.train(*noisy, [1, -1, 0])

    def traverse(row: np.ndarray, node: int) -> float:
        if trees.left[node] == node:
            return trees.value[node]
        return traverse(
            row, trees.left[node] + (row[trees.feature[node]] > trees.threshold[node])
        )

    log_odds = np.array(
        [
            trees.base + sum(traverse(row, root) for root in trees.roots)
            for row in noisy[0][:50]
        ]
    )
    assert trees.probability(noisy[0][:50]) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_trees_reject_unseen_low_quality_texts_that_pass_base_rules(spark):
    texts = [junk(seed) for seed in range(30)] + [prose(seed) for seed in range(90)]
    labels = create_labels_df(
        spark, "quality", [(doc_id, int(doc_id >= 30)) for doc_id in range(len(texts))]
    )
    rules = QualityRules.fit(create_texts_df(spark, texts), labels)
    result = rules.judge(
        pa.array(
            [
                *map(junk, range(100, 106)),
                *map(prose, range(100, 105)),
                prose(105) + " & more",
            ]
        )
    )
    assert (
        not result["base_failed"].any()
        and result["kept"].tolist() == [False] * 6 + [True] * 6
    )


def test_only_base_rules_apply_without_labels(spark):
    unique_words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        unique_words[:19],
        unique_words[:20],
        unique_words[:51] + unique_words[:9],
        unique_words[:50] + unique_words[:9],
    ]
    docs = create_texts_df(
        spark, [*EDGE_CASE_TEXTS, *map(" ".join, boundary_cases)]
    ).withColumn("kept", F.lit("own"))
    result = to_pandas_by_doc_id(
        apply_quality_rules(
            docs, QualityRules.fit(docs, create_labels_df(spark, "quality", []))
        )
    )
    assert result[BASE_METRIC_COLUMNS].to_numpy().tolist() == list(
        map(plain_statistics, result.text)
    )
    assert (
        list(result.kept)
        == list(~result.base_failed)
        == [False] * 9 + [True, False, True, True, False]
    )


def test_rejects_constraint_on_unknown_feature(spark):
    with pytest.raises(ValueError, match="no feature called charm"):
        QualityRules.fit(
            create_texts_df(spark, []),
            create_labels_df(spark, "quality", []),
            constraints={"charm": 1},
        )


def test_job_matches_reference_statistics_and_labels(spark, medium_dir):
    result = to_pandas_by_doc_id(jobs.quality_verdicts(spark, medium_dir))
    assert result[BASE_METRIC_COLUMNS].to_numpy().tolist() == list(
        map(plain_statistics, table(medium_dir, "documents").text)
    )
    passed = result[~result.base_failed].join(table(medium_dir, "labels"), how="inner")
    assert (
        not result.kept[result.base_failed].any()
        and (passed.kept == (passed.quality == 1)).mean() >= 0.99
    )
