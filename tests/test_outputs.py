"""Tests for batch job outputs, including that republishing replaces rather than appends."""

import logging
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowsieve.operators.preparation import Preparation
from flowsieve.plans import (
    dashboard,
    evaluation,
    features,
    ingest,
    profiling,
    speed,
    triage,
)
from flowsieve.plans.features_sql import FEATURE_MATRIX
from flowsieve.sources.captures import read_captured_flows, read_quarantine
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_flows
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_flow,
    published_csv,
    published_json,
    write_tables,
)


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


def test_failed_publish_keeps_previous_version_current(spark, store):
    store.write_table("numbers", spark.range(3))
    with pytest.raises(OSError), store.publishing("numbers") as version_dir:
        spark.range(5).write.parquet(version_dir.uri)
        raise OSError("cluster lost")
    assert store.read_table("numbers").count() == 3
    store.write_table("numbers", spark.range(7))
    assert store.read_table("numbers").count() == 7


def test_publish_preserves_unrelated_files(store, out_dir):
    unrelated_file = Path(out_dir) / "report" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    store.write_document("report", {"µs": float("nan")})
    assert (
        store.read_document("report") == {"µs": None}
        and unrelated_file.read_text() == "keep me"
    )


def test_retention_deletes_only_versions_written_by_same_store_instance(
    spark, store, out_dir
):
    store.write_document("count", ["earlier run"])
    retention_store = Store(spark, out_dir, keep=2)
    for batch in range(4):
        retention_store.write_document("count", [batch])
    remaining = [
        (version / "document.json").read_json()
        for version in retention_store.versions("count")
    ]
    assert remaining == [[3], [2], ["earlier run"]]


def test_ingest_is_idempotent_and_quarantines_invalid_lines(
    spark, awkward_dir, out_dir, store
):
    for _ in range(2):
        lines_df = ingest.ingest_capture_files(spark, awkward_dir, out_dir)
    assert (
        read_captured_flows(store).count()
        == lines_df.where("status = 'ok'").count()
        > 0
    )
    quarantined_rows = read_quarantine(store).collect()
    assert len(quarantined_rows) == lines_df.where("status <> 'ok'").count()
    assert ("headless.csv", 5, "field_count", "x") in quarantined_rows


def test_profile_reports_failed_integrity_check_and_still_publishes(
    spark, awkward_dir, out_dir, store, caplog
):
    with caplog.at_level(logging.WARNING, "flowsieve"):
        profiling.profile_flows(spark, awkward_dir, out_dir)
    summary = store.read_document("profile")
    assert "Integrity check failed" in caplog.text and summary["integrity_passed"] == 0
    assert sum(summary["attack_cat_counts"].values()) == summary["rows_total"]
    assert (len(summary["volume_skew"]), len(summary["strongest_correlations"])) == (
        4,
        18,
    )


def test_profile_rejects_table_with_missing_columns(spark, tmp_path):
    pq.write_table(
        to_arrow_table("flows", [make_flow(1)]).drop_columns(["sttl", "label"]),
        tmp_path / "flows.parquet",
    )
    with pytest.raises(ValueError, match="lacks the columns sttl, label"):
        profiling.profile_flows(spark, str(tmp_path))


def test_preparation_is_fitted_on_train_fold_only(
    spark, awkward_dir, out_dir, store, tmp_path
):
    prepared_df = features.split_and_prepare_features(spark, awkward_dir, out_dir)
    split_by_id = {row.id: f"{row.fold}ing" for row in prepared_df.collect()}
    flows = pq.read_table(f"{awkward_dir}/flows.parquet").to_pylist()
    reassigned_flows = [row | {"source_set": split_by_id[row["id"]]} for row in flows]
    data_dir = write_tables(tmp_path / "refolded", flows=reassigned_flows)
    assert_matches_sql(
        prepared_df.select("id", "hot", "scaled", "width"), FEATURE_MATRIX, data_dir
    )

    report = store.read_document("preparation_report")
    assert all(report["checks"].values()) and report["statistics_unlike_pooled"]
    assert sum(report["folds"]["test"]["class_counts"].values()) == list(
        split_by_id.values()
    ).count("testing")
    reloaded_df = Preparation.load(store.current("preparation")).transform(
        read_flows(spark, awkward_dir)
    )
    before, after = (
        sorted(df.select("id", "hot", "scaled").collect())
        for df in (prepared_df, reloaded_df)
    )
    assert before == after


def test_merge_triage_labels_is_idempotent(spark, awkward_dir, out_dir, store):
    triage.merge_triage_labels(spark, awkward_dir, out_dir)
    first_run_rows = store.read_table("corpus").collect()
    triage.merge_triage_labels(spark, awkward_dir, out_dir)
    assert_same_rows(store.read_table("corpus").collect(), first_run_rows)
    assert [note.flow_id for note in store.read_table("unmatched_notes").collect()] == [
        777
    ]


def test_late_arriving_note_does_not_overwrite_newer_note(spark, tmp_path, out_dir):
    for note_id, day, category in ((1, 9, "DoS"), (2, 3, "Worms")):
        note = {
            "note_id": note_id,
            "flow_id": 1,
            "decided_at": datetime(2025, 5, day),
            "attack_cat": category,
        }
        flows = [make_flow(flow_id) for flow_id in range(1, note_id + 1)]
        data_dir = write_tables(
            tmp_path / category, flows=flows, flow_feed=[], triage_notes=[note]
        )
        merged_df = triage.merge_triage_labels(spark, data_dir, out_dir)
    outcomes = sorted(merged_df.select("id", "attack_cat", "outcome").collect())
    assert outcomes == [(1, "DoS", "updated"), (2, "Normal", "kept")]


def test_security_report_lists_runs_that_fail_consistency_checks(
    spark, awkward_dir, out_dir, store
):
    families_df = evaluation.security_evaluation(spark, awkward_dir, out_dir)
    records = published_csv(store, "family_recall")
    report = store.read_document("security_report")
    assert len(records) == families_df.count() and all(
        re.fullmatch(r"(\d\.\d{6})?", record["ci_hi"]) for record in records
    )
    assert [run["run_id"] for run in report["runs"]] == [1, 2, 3, 4, 5, 7]
    assert {"tp", "false_alarms_per_10k", "families_below_target"} <= set(
        report["runs"][0]
    )
    assert (7, "all_scored") in {
        (failure["run_id"], failure["check_name"])
        for failure in report["failed_checks"]
    }


def test_reconciliation_passes_only_matching_reruns(spark, awkward_dir, out_dir, store):
    evaluation.reconcile_reruns(spark, awkward_dir, out_dir)
    results = {
        result["run_id"]: result for result in store.read_document("reconciliation")
    }
    assert list(results) == [3, 4, 5, 6, 7] and [
        run_id for run_id in results if results[run_id]["passed"]
    ] == [3, 7]
    assert "tau" in results[4]["diverged_metrics"]


def test_telemetry_snapshot_includes_families_and_all_models(
    spark, awkward_dir, out_dir, store
):
    dashboard.telemetry_snapshot(spark, awkward_dir, out_dir)
    snapshot = store.read_document("telemetry")
    assert (
        {row["run_id"] for row in snapshot["champions"]}
        == {row["run_id"] for row in snapshot["families"]}
        == {2, 4}
    )
    assert snapshot["models"][0]["specificity"] == pytest.approx(
        1 - snapshot["models"][0]["fpr"]
    )


@pytest.mark.parametrize(
    "job, output, read",
    [
        (evaluation.binary_metrics, "metrics", published_json),
        (evaluation.calibrate_and_evaluate, "acceptance", published_json),
        (evaluation.model_comparison, "model_comparison", published_json),
        (evaluation.threshold_sweep, "threshold_sweep", published_csv),
        (speed.latency_report, "latency", published_csv),
    ],
)
def test_published_report_matches_result_columns_and_row_count(
    spark, awkward_dir, out_dir, store, job, output, read
):
    result_df = job(spark, awkward_dir, out_dir)
    assert [list(record) for record in read(store, output)] == [
        result_df.columns
    ] * result_df.count()
