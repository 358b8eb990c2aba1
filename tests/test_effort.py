"""Tests that jobs run expensive steps only once and run independent steps concurrently."""

import re
from dataclasses import replace
from threading import Barrier
from unittest.mock import Mock

import pytest
from flowsieve.operators.examples import Examples
from flowsieve.operators.forest import ForestSettings
from flowsieve.operators.preparation import Preparation
from flowsieve.plans import training, triage
from flowsieve.session import HUGE_METHOD_LIMIT_KEY
from flowsieve.sources.tables import read_flows
from tests.support import make_flow, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    classes = ("Normal", "DoS")
    protocols = ("tcp", "udp", "\u00e9")
    rows = [
        make_flow(
            i, classes[i % 2], proto=protocols[i % 3], service=None, sttl=float(i)
        )
        for i in range(60)
    ]
    return write_tables(tmp_path_factory.mktemp("effort"), flows=rows)


def test_baseline_and_champion_share_training_examples(spark, data_dir, monkeypatch):
    examples_spy = Mock(wraps=Examples.of)
    monkeypatch.setattr(Examples, "of", examples_spy)
    monkeypatch.setattr(
        training, "publish_search", Mock(return_value=(None, ForestSettings(trees=3)))
    )
    assert (
        training.train_champion_forest(spark, data_dir).count() == 60
        and examples_spy.call_count == 1
    )


def mock_stop_after_two_starts() -> Mock:
    barrier = Barrier(2, timeout=30)

    def wait_then_interrupt(*_) -> None:
        barrier.wait()
        raise InterruptedError

    return Mock(side_effect=wait_then_interrupt)


def test_old_detector_trains_concurrently_with_corpus_upsert(
    spark, data_dir, monkeypatch
):
    mock_step = mock_stop_after_two_starts()
    monkeypatch.setattr(triage, "upsert_corpus", mock_step)
    monkeypatch.setattr(triage, "publish_two_stages", mock_step)
    with pytest.raises(InterruptedError):
        triage.retrain_after_triage(spark, data_dir)


def test_reading_all_flow_columns_exceeds_codegen_huge_method_limit(
    spark, data_dir, capsys
):
    read_flows(spark, data_dir, "training").explain("codegen")
    max_method_size = max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )
    assert max_method_size > int(spark.conf.get(HUGE_METHOD_LIMIT_KEY))


def test_inlined_vocabulary_gives_same_encoding_without_joins(
    spark, data_dir, capsys, monkeypatch
):
    flows = read_flows(spark, data_dir)
    preprocessor = Preparation.fit(flows)
    unseen_flows = flows.replace("udp", "never seen", "proto")
    encoded = preprocessor.transform(unseen_flows).select("id", "hot")
    encoded.explain()
    assert "Join" not in capsys.readouterr().out
    monkeypatch.setattr("flowsieve.operators.preparation.INLINE_WORDS", 0)
    assert sorted(encoded.collect()) == sorted(
        replace(preprocessor).transform(unseen_flows).select("id", "hot").collect()
    )
