import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_pandas_by_doc_id,
    create_labels_df,
    prose,
    table,
    create_texts_df,
)
from tests.support import f1_score, roc_auc

# Made-up insults.
INSULTS = ["blorgfezzle", "grumplewix"]


def make_toxic_text(seed, insult: str) -> str:
    return f"{prose(seed, 30)} {insult} {prose(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_toxic_text(seed, INSULTS[seed % 2]) for seed in range(40)] + [
        prose(seed) for seed in range(40, 240)
    ]
    labels = create_labels_df(
        spark, "toxic", [(i, int(i < 40)) for i in range(len(texts))]
    )
    return ToxicityModel.fit(create_texts_df(spark, texts), labels)


def test_flags_unseen_misspellings_via_shared_subwords(model):
    spellings = [
        "BLORGFEZZLE!",
        "blorgfezle",
        "bl0rgfezzle",
        "grumpplewix",
        "grumplewixes",
    ]
    assert (
        model.score(
            pa.array(
                [make_toxic_text(500 + i, word) for i, word in enumerate(spellings)]
            )
        ).min()
        >= 0.3
    )
    assert model.score(pa.array([prose(seed) for seed in range(600, 700)])).max() < 0.3


def test_embedding_is_mean_pooled_over_full_text(model):
    text = make_toxic_text(1, INSULTS[0]) + " "
    short_vec, long_vec, reversed_vec = model.embed(
        pa.array([text * 50, text * 2000, " ".join(reversed((text * 50).split()))])
    )
    assert (
        np.abs(short_vec).max() > 0
        and short_vec == pytest.approx(long_vec, rel=0.01)
        and short_vec == pytest.approx(reversed_vec)
    )


def test_scores_edge_case_texts(spark, model):
    scored = to_pandas_by_doc_id(
        score_toxicity(
            create_texts_df(spark, EDGE_CASE_TEXTS).withColumn(
                "predicted", F.lit("own")
            ),
            model,
        )
    )
    assert (
        scored.score.between(0, 0.3).all()
        and not scored.predicted.any()
        and scored.score[:3].nunique() == 1
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    fitted_model = ToxicityModel.fit(
        create_texts_df(spark, [prose(0), None]),
        create_labels_df(spark, "toxic", labels),
    )
    assert fitted_model.score(pa.array(["", INSULTS[0]])).max() < 0.3


def test_toxicity_job_is_accurate_on_held_out_documents(spark, large_dir):
    scored = to_pandas_by_doc_id(jobs.toxicity_scores(spark, large_dir)).join(
        table(large_dir, "labels"), how="inner"
    )
    held_out = scored[scored.held_out]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    assert (
        roc_auc(held_out.toxic, held_out.score) >= 0.97
        and f1_score(held_out.toxic, held_out.predicted) >= 0.9
    )
