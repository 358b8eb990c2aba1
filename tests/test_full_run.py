"""End-to-end pipeline tests from raw captures to alerts, including resuming after a failure."""

import shutil
from collections import Counter
from math import ceil
from threading import Barrier

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from flowsieve.plans.full_run import STAGES, FullRun, full_run_from_captures
from flowsieve.plans.ingest_sql import INGEST_CAPTURE_FILES
from flowsieve.sources.store import Store
from tests.support import published_csv, run_sql


@pytest.fixture(scope="module")
def finished(spark, medium_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("full"))
    return Store(spark, output_dir), sorted(
        full_run_from_captures(spark, medium_dir, output_dir).collect()
    )


def test_summary_counts_all_valid_lines_and_both_models_detect_attacks(
    finished, medium_dir
):
    _, rows = finished
    _, valid_rows = run_sql(
        f"SELECT attack_cat FROM ({INGEST_CAPTURE_FILES}) WHERE status = 'ok'",
        medium_dir,
    )
    assert {row.attack_cat: row.flows for row in rows} == Counter(
        category for (category,) in valid_rows
    )
    assert sum(row.test_flows for row in rows) == ceil(len(valid_rows) / 5)
    assert all(
        row.family_matched <= row.champion_flagged <= row.test_flows
        and 0.3 <= row.tau <= 0.7
        for row in rows
    )
    (normal,), attacks = (
        [row for row in rows if (row.attack_cat == "Normal") == is_normal]
        for is_normal in (True, False)
    )
    for flagged_col in ("baseline_flagged", "champion_flagged"):
        assert sum(row[flagged_col] for row in attacks) >= 0.6 * sum(
            row.test_flows for row in attacks
        )
        assert normal[flagged_col] <= 0.35 * normal.test_flows


def test_stages_publish_their_outputs(finished):
    store, rows = finished
    assert store.read_document("profile")["rows_total"] == sum(
        row.flows for row in rows
    )
    assert all(
        map(
            store.has,
            (
                "baseline_tree",
                "detector",
                "family_model",
                "champion_scores",
                "champion_comparison",
            ),
        )
    )
    detected = {
        record["family"]: int(record["detected"])
        for record in published_csv(store, "family_recall")
    }
    assert all(
        detected[row.attack_cat] == row.champion_flagged
        for row in rows
        if row.attack_cat in detected
    )
    alerts = store.read_table("alerts").collect()
    assert len(alerts) == sum(row.champion_flagged for row in rows)
    assert all(row.severity and row.action for row in alerts)


def test_failed_run_restarts_on_new_captures_and_otherwise_resumes(
    spark, medium_dir, tmp_path, finished, monkeypatch
):
    def fail_stage(_):
        raise RuntimeError("cluster lost")

    data_dir = str(tmp_path)
    store = Store(spark, str(tmp_path / "out"))
    shutil.copy(f"{medium_dir}/response_policy.parquet", tmp_path)
    (tmp_path / "capture_lines.parquet").mkdir()
    lines = pq.read_table(f"{medium_dir}/capture_lines.parquet")
    is_late = pc.field("file_name") == lines["file_name"][0]
    for batch_filter, failing_stages in (
        (~is_late, ["baseline", "champion", "families"]),
        (is_late, ["alerts"]),
    ):
        pq.write_table(
            lines.filter(batch_filter),
            tmp_path / f"capture_lines.parquet/{failing_stages[0]}.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="cluster lost"
        ):
            for stage in failing_stages:
                patch.setattr(FullRun, stage, fail_stage)
            full_run_from_captures(spark, data_dir, store.root.uri)
    assert (
        sorted(full_run_from_captures(spark, data_dir, store.root.uri).collect())
        == finished[1]
    )
    outputs = ("captures", "folds", "champion_scores", "alerts")
    assert [len(list(store.versions(name))) for name in outputs] == [2, 2, 1, 1]


@pytest.mark.parametrize(
    "change, redone",
    [
        (None, set()),
        ("capture_lines", set(STAGES)),
        ("response_policy", {"alerts"}),
        ("champion", {"evaluate", "alerts", "verify"}),
        ("split", set(STAGES) - {"ingest", "profile", "split"}),
    ],
)
def test_resume_reruns_only_stages_downstream_of_change(
    spark, tmp_path, out_dir, monkeypatch, change, redone
):
    executed_stages = []
    for stage in STAGES:
        monkeypatch.setattr(
            FullRun, stage, lambda _, stage=stage: executed_stages.append(stage)
        )
    for table in ("capture_lines", "response_policy"):
        (tmp_path / f"{table}.parquet").mkdir()
    pipeline = FullRun(spark, str(tmp_path), out_dir)
    pipeline.resume()
    if change in STAGES:
        pipeline.run_stage(change)
    elif change:
        (tmp_path / f"{change}.parquet/new.parquet").touch()
    executed_stages.clear()
    pipeline.resume()
    assert sorted(executed_stages) == sorted(redone)


def test_verify_fails_when_bundle_does_not_reproduce_metrics(
    spark, medium_dir, finished
):
    store, _ = finished
    metrics = store.read_document("champion_metrics")
    store.write_document(
        "champion_metrics",
        metrics | {"calibrated": metrics["calibrated"] | {"recall": 0.123}},
    )
    with pytest.raises(ValueError, match="does not reproduce its metrics: recall"):
        FullRun(spark, medium_dir, store.root.uri).run_stage("verify")


def test_stage_error_names_missing_input(spark, medium_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="'folds'"):
        FullRun(spark, medium_dir, out_dir).run_stage("champion")


def test_stage_waits_only_for_upstream_dependencies(
    spark, tmp_path, out_dir, monkeypatch
):
    barrier = Barrier(2, timeout=30)
    for stage in STAGES:
        monkeypatch.setattr(
            FullRun,
            stage,
            lambda _, stage=stage: stage in ("profile", "alerts") and barrier.wait(),
        )
    for table in ("capture_lines", "response_policy"):
        (tmp_path / f"{table}.parquet").mkdir()
    pipeline = FullRun(spark, str(tmp_path), out_dir)
    pipeline.resume()
    assert all(map(pipeline.is_current, STAGES))
