import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.language import LanguageModel, identify_language, filter_by_language
from flowsieve.session import BROADCAST_BYTES_KEY
from flowsieve.workspace import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    to_pandas_by_doc_id,
    prose,
    table,
    create_texts_df,
)
from tests.support import settings

TRAINING_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (prose(seed, 40, lang), lang) for lang in SYLLABLES for seed in range(5)
]


def extract_ngrams(text: str) -> list[str]:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = [
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    ]
    return [ngram for ngram in ngrams if ngram != " "]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        create_small_dataframe(
            spark,
            [*TRAINING_ROWS, (None, "aa"), (prose(9, 40, "bb"), None)],
            TRAINING_SCHEMA,
        )
    )


def test_posterior_matches_reference_naive_bayes(spark):
    rows = [("Ab ba-ab", "x"), ("abb 1a", "x"), ("bab, äb", "y")]
    text = "BA äb"
    joint = {}
    for lang in "xy":
        counts = Counter(
            ngram
            for training_text, label in rows
            if label == lang
            for ngram in extract_ngrams(training_text)
        )
        likelihood = math.prod(
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**18)
            for ngram in extract_ngrams(text)
        )
        joint[lang] = likelihood * sum(label == lang for _, label in rows)
    languages, scores, _ = LanguageModel.fit(
        create_small_dataframe(spark, rows, TRAINING_SCHEMA).repartition(3)
    ).predict(pa.array([text]))
    assert languages[0] == max(joint, key=joint.get)
    assert 1 - scores[0] == pytest.approx(
        min(joint.values()) / sum(joint.values()), rel=1e-3
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        prose(7, 300, "aa") + " " + prose(7, 900, "cc"),
        "ka",
        prose(8, 3, "bb").upper(),
    ]
    languages, scores, _ = model.predict(pa.array(texts))
    assert list(languages) == ["cc", "aa", "bb"]
    assert list(scores) == [model.predict(pa.array([text]))[1][0] for text in texts]


def test_texts_without_letters_are_undetermined(spark, model):
    result = to_pandas_by_doc_id(
        identify_language(
            create_texts_df(spark, EDGE_CASE_TEXTS).withColumn("score", F.lit("own")),
            model,
        )
    )
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS]
    assert (
        list(result.lang_pred == "und") == has_no_letters == list(result.score == 0)
        and result.score.between(0, 1).all()
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        create_small_dataframe(spark, [("same", "z"), ("same", "m")], TRAINING_SCHEMA)
    )
    assert [values.tolist() for values in tied_model.predict(pa.array(["same"]))] == [
        ["m"],
        [0.5],
        [True],
    ]


def test_model_fit_without_labels_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(
        create_small_dataframe(spark, [("text", None)], TRAINING_SCHEMA)
    )
    assert identify_language(create_texts_df(spark, ["text"]), empty_model).first()[
        2:
    ] == ("und", 0, False)


def test_probability_matrix_fits_broadcast_limit(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: "20000"}):
        small_model = LanguageModel.fit(
            create_small_dataframe(spark, TRAINING_ROWS, TRAINING_SCHEMA)
        )
    assert small_model.log_probabilities.nbytes <= 20000
    assert list(
        small_model.predict(pa.array([prose(11, 30, lang) for lang in SYLLABLES]))[0]
    ) == list(SYLLABLES)


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = create_texts_df(
        spark, [prose(1), prose(1, 40, "bb"), None, "42"]
    ).withColumn("accepted", F.lit("own"))
    assert filter_by_language(docs, model).collect() == docs.collect()[:2]
    assert filter_by_language(docs, model, ["bb"]).collect() == docs.collect()[1:2]


def test_rejects_text_mostly_in_unseen_script_despite_high_posterior(spark, model):
    greek = "αυτή η πρόταση είναι στα ελληνικά " * 40
    texts = [
        greek,
        "这是一个中文句子" * 200,
        f"{greek} {prose(1, 9)}",
        f"{prose(1, 400)} {greek}",
        "ka",
        "да",
        "42",
    ]
    result = to_pandas_by_doc_id(
        identify_language(create_texts_df(spark, texts), model)
    )
    assert (
        list(result.known_script) == [False, False, False, True, True, True, False]
        and result.score[0] > 0.99
    )
    assert list(
        to_pandas_by_doc_id(
            filter_by_language(create_texts_df(spark, texts), model)
        ).index
    ) == [3, 4, 5]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    result = to_pandas_by_doc_id(jobs.language_predictions(spark, medium_dir))
    expected = table(medium_dir, "documents").lang
    assert np.mean((result.lang_pred == expected)[result.held_out]) >= 0.98
