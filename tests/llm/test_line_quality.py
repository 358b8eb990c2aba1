from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.line_quality import LineModel, forward_backward, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_pandas_by_doc_id,
    junk,
    create_labels_df,
    prose,
    table,
    create_texts_df,
)

CHAINS_STRATEGY = st.lists(
    st.lists(st.floats(-25, 25), min_size=1, max_size=7), min_size=1, max_size=4
)


def brute_force_marginals(
    emission_scores: list[float], coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginals of one chain by summing over all label sequences."""
    labels = np.array(list(product((0, 1), repeat=len(emission_scores))))
    matches_previous = np.column_stack(
        [np.zeros(len(labels)), labels[:, 1:] == labels[:, :-1]]
    )
    weights = np.exp(labels @ emission_scores + coupling * matches_previous.sum(axis=1))
    return weights @ labels / weights.sum(), weights @ matches_previous / weights.sum()


@pytest.fixture(scope="module")
def model(spark):
    texts = [junk(seed) for seed in range(45)] + [prose(seed) for seed in range(100)]
    labels = create_labels_df(
        spark, "quality", [(doc_id, int(doc_id >= 45)) for doc_id in range(len(texts))]
    )
    return LineModel.fit(create_texts_df(spark, texts), labels)


@settings(deadline=None)
@given(CHAINS_STRATEGY, st.floats(-5, 8))
def test_forward_backward_matches_brute_force(chains, coupling):
    is_chain_start = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    expected = np.hstack([brute_force_marginals(chain, coupling) for chain in chains])
    assert np.array(
        forward_backward(np.concatenate(chains), is_chain_start, coupling)
    ) == pytest.approx(expected, abs=1e-9)


def test_forward_backward_is_stable_on_long_chain_with_extreme_scores():
    emission_scores = np.resize([1e6, -1e6, -1e6], 200_000)
    marginals, _ = forward_backward(
        emission_scores, np.arange(len(emission_scores)) == 0, 5.0
    )
    assert (marginals.round() == (emission_scores > 0)).all()


def test_lines_are_scored_individually_and_weighted_by_length(model):
    text = "\n".join([prose(200, 36), " ", junk(201, 24), prose(202, 24)])
    (score,), (line_scores,) = model.score(pa.array([text]))
    assert np.round(line_scores.as_py()).tolist() == [1, 1, 1, 0, 0, 1, 1]
    lengths = [len(line) for line in text.split("\n") if line != " "]
    assert score == pytest.approx(np.average(line_scores.as_py(), weights=lengths))


def test_line_score_depends_on_adjacent_lines_but_not_other_documents(model):
    texts = [
        f"{prose(1, 12)}\nKa | ku\n{prose(2, 12)}",
        f"{junk(0, 12)}\nKa | ku\n{junk(3, 12)}",
    ]
    good_context_scores, bad_context_scores = model.score(pa.array(texts))[
        1
    ].to_pylist()
    assert good_context_scores[1] > bad_context_scores[1]
    assert model.score(pa.array(texts[1:]))[1].to_pylist() == [
        pytest.approx(bad_context_scores, abs=1e-8)
    ]


def test_texts_without_words_score_zero(spark, model):
    result = to_pandas_by_doc_id(
        score_quality(
            create_texts_df(spark, EDGE_CASE_TEXTS).withColumn("score", F.lit("own")),
            model,
        )
    )
    assert (
        list(result.score[:3]) == [0, 0, 0]
        and result.score.between(0, 1).all()
        and result.predicted.iloc[-1] == 1
    )
    assert list(result.line_scores.map(len)) == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        EDGE_CASE_TEXTS[-1].count("\n") + 1,
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(0, 1)]])
def test_model_fit_without_negative_examples_accepts_all_texts(spark, labels):
    default_model = LineModel.fit(
        create_texts_df(spark, [prose(0), None]),
        create_labels_df(spark, "quality", labels),
    )
    assert default_model.score(pa.array([prose(1), junk(1)]))[0].min() >= 0.5


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    result = to_pandas_by_doc_id(jobs.quality_scores(spark, medium_dir)).join(
        table(medium_dir, "labels"), how="inner"
    )
    held_out = result[result.held_out]
    assert (result.predicted == (result.score >= 0.5)).all()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95
