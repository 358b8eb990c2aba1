"""Tests for scoring uploads, requests and samples with a published detector."""

import csv
import shutil
from dataclasses import replace

import pandas as pd
import pytest
from flowsieve.operators.detector import Detector
from flowsieve.plans import speed
from flowsieve.plans.dashboard import alert_drill, inspector_flows, telemetry_snapshot
from flowsieve.plans.training import train_detector
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_flows, read_table
from tests.support import (
    read_flows_as_pandas,
    list_published_files,
    run_sql,
)


def read_response_policy(data_dir: str) -> dict[str, tuple]:
    return {
        family: response
        for family, *response in run_sql("SELECT * FROM response_policy", data_dir)[1]
    }


def test_inspector_selects_median_score_flow_per_class(spark, small_dir, model_dir):
    presets = {
        row.truth: row
        for row in inspector_flows(spark, small_dir, model_dir=model_dir).collect()
    }
    scored = (
        Detector.load(Store(spark, model_dir))
        .score(read_flows(spark, small_dir, "testing"))
        .toPandas()
    )
    assert set(presets) == {"Normal", "DoS", "Exploits", "Reconnaissance"}
    for true_class, preset in presets.items():
        is_preferred = (
            scored.service == "http"
            if true_class == "Normal"
            else scored.proto == "tcp"
        )
        candidates = scored[
            (scored.attack_cat == true_class) & (is_preferred | preset.fallback)
        ].sort_values(["p_attack", "id"])
        median_flow = candidates.iloc[len(candidates) // 2]
        assert (preset.candidates, preset.id, preset.state) == (
            len(candidates),
            median_flow.id,
            median_flow.state,
        )


def test_telemetry_lists_top_detector_features(spark, small_dir, model_dir, out_dir):
    telemetry_snapshot(spark, small_dir, out_dir, model_dir)
    features = Store(spark, out_dir).read_document("telemetry")["features"]
    assert [feature["place"] for feature in features] == list(range(1, 16))


def test_alert_drill_logs_review_set_in_order(spark, medium_dir, model_dir, out_dir):
    rows = alert_drill(spark, medium_dir, out_dir, model_dir).orderBy("place").collect()
    assert len(rows) == 20 and all(
        row.message.count("\n") == (5 if row.verdict == "ATTACK" else 1) for row in rows
    )
    (log_file,) = list_published_files(Store(spark, out_dir), "alert_drill", "part-*")
    assert log_file.read_text(encoding="utf-8") == "".join(
        f"{row.message}\n" for row in rows
    )


def test_benchmark_times_actual_batches_of_reported_sizes(
    spark, small_dir, model_dir, tmp_path, monkeypatch
):
    original_stream_run = speed.StreamRun
    monkeypatch.setattr(
        speed,
        "StreamRun",
        lambda _, data_dir, __, trigger: original_stream_run(
            spark, data_dir, str(tmp_path), trigger
        ),
    )
    rows = speed.scoring_throughput_benchmark(
        spark, small_dir, None, model_dir, (1, 200, 10_000), 2
    ).collect()
    num_flows = (read_flows_as_pandas(small_dir).source_set == "testing").sum()
    expected = [
        *(("micro_batch", size, 2, 2 * size) for size in (1, 200, num_flows)),
        ("whole_table", num_flows, 1, num_flows),
    ]
    assert (
        sorted((row.mode, row.batch_size, row.batches, row.flows) for row in rows)
        == expected
    )
    for row in rows:
        assert 0 < row.latency_ms_p50 <= row.latency_ms_p95 and row.line_rate_met == (
            row.flows_per_s > 10_000
        )

    output_batches = [
        pd.read_json(path, lines=True) for path in tmp_path.glob("verdicts/part-*.json")
    ]
    assert sorted(batch.id.nunique() for batch in output_batches) == [
        1,
        1,
        200,
        200,
        num_flows,
        num_flows,
    ]
    assert all(
        (batch.family_guess.notna() == (batch.p_attack >= batch.tau)).all()
        for batch in output_batches
    )
