"""Tests for the detector lifecycle after training: registration, serving, validation and retraining."""

import logging
import shutil
from dataclasses import replace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from flowsieve import cli
from flowsieve.operators.detector import Detector
from flowsieve.operators.examples import Examples
from flowsieve.plans import evaluation, registry, triage
from flowsieve.plans.evaluation_sql import BINARY_METRICS
from flowsieve.plans.triage_sql import MERGE_TRIAGE_LABELS
from flowsieve.schema import TABLE_SCHEMAS
from flowsieve.sources.store import Store
from flowsieve.streaming.notes_sql import STREAM_TRIAGE_UPSERT
from tests.support import assert_matches_sql, read_flows_as_pandas, roc_auc, run_sql


@pytest.fixture(scope="module")
def retrained(spark, medium_dir, model_dir, tmp_path_factory):
    """Return a store containing the original and retrained detectors, along with the rescored feed."""
    output_dir = str(
        shutil.copytree(model_dir, tmp_path_factory.mktemp("retrained") / "model")
    )
    return Store(spark, output_dir), triage.rescore_feed_after_retrain(
        spark, medium_dir, output_dir
    )


@pytest.fixture(scope="module")
def registered(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("registered"))
    return Store(spark, output_dir), sorted(
        registry.register_trained_runs(spark, small_dir, output_dir).collect()
    )


def test_rescoring_reports_changed_verdicts(retrained, medium_dir):
    store, result_df = retrained
    triaged_expr = (
        f"flow_id IN (SELECT flow_id FROM ({STREAM_TRIAGE_UPSERT})) AS triaged"
    )
    expected_sql = (
        f"SELECT DISTINCT flow_id, sensor_id, ts, truth, {triaged_expr} FROM flow_feed"
    )
    assert_matches_sql(
        result_df.select(result_df.columns[:5]), expected_sql, medium_dir
    )

    pdf = result_df.toPandas()
    change_labels = {
        (0, 0): "still_normal",
        (0, 1): "raised",
        (1, 0): "cleared",
        (1, 1): "still_attack",
    }
    assert list(pdf.change) == [
        change_labels[pair]
        for pair in zip(pdf.p_old >= pdf.tau_old, pdf.p_new >= pdf.tau_new)
    ]
    is_changed = pdf.change.isin(["raised", "cleared"])
    assert sorted(store.read_table("changed_verdicts").toPandas().flow_id) == sorted(
        pdf.flow_id[is_changed]
    )

    eval_pdf = pdf[~pdf.triaged].dropna(subset="truth")
    assert (
        min(
            roc_auc(eval_pdf.truth != "Normal", eval_pdf[score_col])
            for score_col in ("p_old", "p_new")
        )
        >= 0.94
    )
    assert 0 < is_changed[eval_pdf.index].mean() < 0.1
    detected_pdf = eval_pdf[(eval_pdf.truth != "Normal") & eval_pdf.family.notna()]
    assert (detected_pdf.family == detected_pdf.truth).mean() >= 0.75


def test_retraining_is_evaluated_on_corrected_test_set(spark, retrained, medium_dir):
    store, _ = retrained
    pdf = triage.retrain_after_triage(spark, medium_dir, store.root.uri).toPandas()
    _, corrected_labels = run_sql(
        f"SELECT id, label FROM ({MERGE_TRIAGE_LABELS}) WHERE source_set = 'testing'",
        medium_dir,
    )
    assert sorted(zip(pdf.id, pdf.label)) == sorted(corrected_labels)
    old_auc = roc_auc(pdf.label, pdf.p_old)
    new_auc = roc_auc(pdf.label, pdf.p_new)
    assert (
        min(old_auc, new_auc) >= 0.96
        and new_auc >= old_auc - 0.01
        and not pdf.p_old.equals(pdf.p_new)
    )
    assert store.read_document("retraining_metrics")["new"]["roc_auc"] == pytest.approx(
        new_auc, abs=1e-6
    )
    assert [
        len(list(store.versions(bundle))) for bundle in ("detector", "detector_new")
    ] == [1, 1]


def test_registration_appends_runs_using_standard_table_schemas(
    spark, registered, small_dir
):
    store, rows = registered
    registry_dir = store.current("registry").uri
    split_counts = read_flows_as_pandas(small_dir).source_set.value_counts()
    _, existing_runs = run_sql(
        "SELECT run_id, model_name, tau, false, baseline_id FROM model_runs ORDER BY 1",
        small_dir,
    )
    last_run_id = existing_runs[-1][0]
    tau = Detector.load(store, "registered_champion").tau
    assert [row[:5] for row in rows[:-2]] == existing_runs
    assert [row[:7] for row in rows[-2:]] == [
        (last_run_id + 1, "baseline tree", 0.5, False, None, 0, split_counts.testing),
        (
            last_run_id + 2,
            "champion forest",
            tau,
            True,
            last_run_id + 1,
            split_counts.training,
            split_counts.testing,
        ),
    ]
    assert rows[-2].roc_auc >= 0.75 and rows[-1].roc_auc >= 0.93

    for name in ("model_runs", "predictions"):
        assert (
            ", ".join(
                map(
                    " ".join,
                    spark.read.parquet(f"{registry_dir}/{name}.parquet").dtypes,
                )
            )
            == TABLE_SCHEMAS[name]
        )
    _, counts = run_sql(
        f"SELECT run_id, tp, fp, tn, fn FROM ({BINARY_METRICS}) WHERE fold = 'test' ORDER BY 1",
        registry_dir,
    )
    assert [(row.run_id, *row[7:11]) for row in rows if row.tp is not None] == counts

    snapshot = store.read_document("telemetry")
    assert {
        entry["run_id"] for entry in snapshot["champions"] + snapshot["families"]
    } == {last_run_id + 2}
    assert (len(snapshot["models"]), len(snapshot["features"])) == (len(counts), 15)


def test_registration_is_idempotent_and_rerun_reconciles(spark, registered, small_dir):
    store, rows = registered
    assert (
        sorted(
            registry.register_trained_runs(spark, small_dir, store.root.uri).collect()
        )
        == rows
    )
    assert len(list(store.versions("registry"))) == 1

    cli.main(
        [
            "run",
            "register_trained_runs",
            "--data-dir",
            small_dir,
            "--out-dir",
            store.root.uri,
            "--as-rerun",
        ]
    )
    reruns_df = evaluation.reconcile_reruns(spark, store.current("registry").uri).where(
        f"run_id > {rows[-1].run_id}"
    )
    assert {(row.rerun_of, row.diverged) for row in reruns_df.collect()} == {
        (row.run_id, False) for row in rows[-2:]
    }


def test_registered_models_share_one_examples_instance(spark, small_dir, monkeypatch):
    mock_fit = Mock(side_effect=InterruptedError)
    monkeypatch.setattr("flowsieve.operators.forest.Forest._grown", mock_fit)
    with pytest.raises(InterruptedError):
        registry.register_trained_runs(spark, small_dir)
    first, second, third = (call.args[0] for call in mock_fit.call_args_list)
    assert isinstance(first, Examples) and first is second is third


def test_rerun_fails_without_prior_registration(spark, small_dir):
    with pytest.raises(FileNotFoundError, match="none can be rerun"):
        registry.register_trained_runs(spark, small_dir, as_rerun=True)


def test_loaded_bundle_is_cached_until_republished(spark, model_dir, out_dir):
    store = Store(spark, shutil.copytree(model_dir, out_dir))
    detector = Detector.load(store)
    assert Detector.load(Store(spark, out_dir)).forest.groves is detector.forest.groves
    replace(detector, tau=0.99).publish(store)
    assert Detector.load(store).tau == 0.99 != detector.tau


def test_upload_results_write_exactly_one_file_per_partition(spark, out_dir, tmp_path):
    lines_df = spark.range(3).selectExpr("id AS token", "concat(id, ',ATTACK') AS line")
    Store(spark, out_dir).write_csv_lines("results", lines_df, ["token"])
    output_files = [
        (file.suffix, file.read_bytes())
        for file in sorted(tmp_path.glob("out/results/v*/token=*/*"))
    ]
    assert output_files == [(".csv", b"%d,ATTACK\n" % token) for token in range(3)]
