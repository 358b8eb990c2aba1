"""Tests for text batching, bounded sampling and behaviour shared by all jobs."""

import zlib
from dataclasses import asdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowsieve.cli import get_module_jobs
from flowsieve.llm import jobs
from flowsieve.llm.__main__ import main
from flowsieve.llm.boosting import BoostedTrees
from flowsieve.llm.frames import annotate
from flowsieve.llm.language import LanguageModel, identify_language
from flowsieve.llm.learning import Sample
from flowsieve.llm.line_quality import LineModel, score_quality
from flowsieve.llm.quality_rules import QualityRules, apply_quality_rules
from flowsieve.llm.saved_models import load_model, publish_model
from flowsieve.llm.texts import iter_blocks, iter_chunks
from flowsieve.llm.toxicity import ToxicityModel, score_toxicity
from flowsieve.sources.store import Store
from flowsieve.workspace import create_small_dataframe
from tests.llm.support import (
    to_pandas_by_doc_id,
    junk,
    create_labels_df,
    prose,
    create_texts_df,
)
from tests.support import side_by_side

# Maps each job to its label table and column, and the remainder and modulus that select its held-out fold.
HOLDOUT_SPLITS = {
    "language_predictions": ("documents", "lang", 0, 5),
    "toxicity_scores": ("labels", "toxic", 2, 4),
    "quality_scores": ("labels", "quality", 1, 3),
}


@given(st.lists(st.text("aé", max_size=12)))
def test_iter_blocks_does_not_split_texts(texts):
    blocks = [
        block.to_pylist() for block in iter_blocks(pa.array(texts, pa.string()), 10)
    ]
    assert sum(blocks, []) == texts and all(
        len(block) == 1 or len("".join(block).encode()) <= 10 for block in blocks
    )


@given(st.lists(st.text("aé \n", max_size=30)))
def test_iter_chunks_does_not_split_words(texts):
    reassembled, words = [""] * len(texts), []
    for chunk, row_slice, offset in iter_chunks(pa.array(texts, pa.string()), 6):
        for i, part in zip(
            range(len(texts))[row_slice], chunk.to_pylist(), strict=True
        ):
            assert offset == len(reassembled[i])
            reassembled[i] += part
            words += part.split()
    assert reassembled == texts and words == " ".join(texts).split()


def test_annotate_handles_invalid_utf8_and_duplicate_column_names(spark):
    docs = spark.sql(
        "SELECT CAST(X'61FF62' AS string) AS text, 1 AS twin, 2 AS twin, 3 AS Annotations, 4 AS `a.b`"
    )
    assert annotate(docs, lambda texts: {"seen": texts}, "seen string").first()[1:] == (
        1,
        2,
        3,
        4,
        "a�b",
    )


def test_sample_is_bounded_deterministic_and_weighted(spark):
    docs = create_texts_df(spark, [f"text {i:03}" for i in range(200)])
    labels = create_labels_df(
        spark, "mark", [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    )
    texts, sampled_labels, weights = Sample.draw(docs, labels, "mark", 10).fetch_texts(
        1000
    )
    assert np.bincount(sampled_labels).tolist() == [10, 10] and np.bincount(
        sampled_labels, weights
    ) == pytest.approx([18, 2])

    subset, sampled_labels, _ = Sample.draw(
        docs.repartition(5), labels.repartition(3), "mark", 10
    ).fetch_texts(50)
    assert np.bincount(sampled_labels).tolist() == [3, 3] and set(
        subset.to_pylist()
    ) < set(texts.to_pylist())


def test_sample_ignores_invalid_labels(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (2, "disputed"),
        (3, "unlabelled"),
        (4, None),
        (None, "nameless"),
        (6, "odd label"),
    ]
    labels = create_labels_df(
        spark,
        "mark",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (5, 1), (None, 1), (6, 7)],
    )
    docs = create_small_dataframe(spark, rows, "doc_id long, text string")
    texts, sampled_labels, _ = Sample.draw(docs, labels, "mark", 9).fetch_texts(99)
    assert (texts.to_pylist(), sampled_labels.tolist()) == (["a", ""], [1, 0])


@pytest.fixture(scope="module")
def models():
    texts = pa.array([junk(1), prose(1)])
    labels = np.array([0, 1])
    weights = np.ones(2)
    return {
        identify_language: LanguageModel(
            ["aa", "ü"], np.log([0.3, 0.7]), np.ones((2, 256), np.float32)
        ),
        score_toxicity: ToxicityModel.train(texts, labels, weights),
        score_quality: LineModel.train(texts, labels),
        apply_quality_rules: QualityRules(
            BoostedTrees.train(np.eye(2), labels, weights, [0, 1]), threshold=0.7
        ),
    }


@pytest.mark.parametrize(
    "operator", [identify_language, score_toxicity, score_quality, apply_quality_rules]
)
def test_duplicate_rows_and_null_ids_are_scored_consistently(spark, models, operator):
    rows = [
        (1, prose(2), None),
        (1, prose(2), None),
        (None, prose(2), "own"),
        (2, junk(2), None),
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, annotations string"
    )
    result = operator(docs, models[operator]).collect()
    assert [row[:3] for row in result] == rows and result[0][3:] == result[1][
        3:
    ] == result[2][3:]


def test_all_model_types_round_trip_through_store(spark, models, out_dir):
    store = Store(spark, out_dir)
    for model in models.values():
        publish_model(store, "model", model)
        np.testing.assert_equal(
            asdict(load_model(store, "model", type(model))), asdict(model)
        )
    with pytest.raises(FileNotFoundError, match="is no LineModel"):
        load_model(store, "model", LineModel)


def test_cli_publishes_job_result_and_outputs(spark, small_dir, out_dir):
    main(["archive_pages", "--data-dir", small_dir, "--out-dir", out_dir])
    store = Store(spark, out_dir)
    pages = jobs.read(spark, small_dir, "pages")
    assert store.read_table("results/archive_pages").count() == pages.count()
    assert any(name.endswith(".warc.gz") for name in store.current("archives").names())


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_corpus_dir):
    with side_by_side(
        request,
        "job",
        lambda job: getattr(jobs, job)(spark, empty_corpus_dir).collect(),
    ) as results:
        yield results


@pytest.mark.parametrize("job", get_module_jobs(jobs))
def test_empty_input_returns_empty_result(on_nothing, job):
    assert on_nothing[job].result() == []


@pytest.mark.parametrize("job", HOLDOUT_SPLITS)
def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path, job):
    label_table, label_column, remainder, modulus = HOLDOUT_SPLITS[job]

    def get_holdout_mask(ids) -> list[bool]:
        return [
            zlib.crc32(str(doc_id).encode()) % modulus == remainder for doc_id in ids
        ]

    tables = {
        name: pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    tables[label_table].loc[
        get_holdout_mask(tables[label_table].doc_id), label_column
    ] = (tables[label_table][label_column].value_counts().idxmin())
    for name, pdf in tables.items():
        pdf.assign(source="elsewhere").to_parquet(tmp_path / f"{name}.parquet")
    original, relabelled = (
        to_pandas_by_doc_id(getattr(jobs, job)(spark, data_dir))
        for data_dir in (small_dir, str(tmp_path))
    )
    assert original.equals(relabelled) and list(original.held_out) == get_holdout_mask(
        original.index
    )
