"""Tests that approximate statistics and clustering match brute-force results within their stated error bounds."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from flowsieve.plans.evaluation import approx_roc_auc
from flowsieve.plans.features import approx_scale_stats
from flowsieve.plans.profiling import (
    approx_distinct_counts,
    approx_spearman_matrix,
    class_density_curves,
    correlation_clusters,
)
from flowsieve.plans.speed import approx_latency_percentiles
from flowsieve.schema import FEATURES, HEAVY_TAILED_FEATURES, NUMERIC_FEATURES
from tests.support import make_flow, read_flows_as_pandas, roc_auc, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(
    estimate: float, values, quantile: float, tolerance: float
) -> None:
    sorted_values = np.sort(values)
    ranks = (
        np.floor((quantile - tolerance) * len(sorted_values)),
        np.ceil((quantile + tolerance) * len(sorted_values)) + 1,
    )
    low, high = sorted_values[np.clip(ranks, 1, len(sorted_values)).astype(int) - 1]
    assert low - 1e-12 <= estimate <= high + 1e-12


def exact_spearman(data_dir: str) -> pd.DataFrame:
    complete_rows = read_flows_as_pandas(data_dir)[
        [*NUMERIC_FEATURES, "label"]
    ].dropna()
    return complete_rows.loc[:, complete_rows.nunique() > 1].rank().corr()


def assert_close_to_spearman(spark, data_dir: str) -> None:
    expected = exact_spearman(data_dir)
    rows = approx_spearman_matrix(spark, data_dir).collect()
    assert sorted((row.feature_a, row.feature_b) for row in rows) == list(
        combinations(sorted(expected), 2)
    )
    assert all(
        abs(row.rho - expected[row.feature_a][row.feature_b]) <= 0.02 for row in rows
    )


def test_approx_quartiles_are_within_tolerance(spark, data_dir):
    training_flows = read_flows_as_pandas(data_dir).query("source_set == 'training'")
    rows = approx_scale_stats(spark, data_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(NUMERIC_FEATURES)
    for row in rows:
        values = training_flows[row.feature].dropna()
        assert (row.n, row.logged, row.spread) == (
            len(values),
            row.feature in HEAVY_TAILED_FEATURES,
            row.q75 - row.q25 or 1,
        )
        for estimate, quantile in ((row.q25, 0.25), (row.centre, 0.5), (row.q75, 0.75)):
            assert_near_rank(
                estimate,
                np.log1p(values.clip(0)) if row.logged else values,
                quantile,
                0.001,
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    flows = read_flows_as_pandas(data_dir)
    expected = {name: (flows[name].count(), flows[name].nunique()) for name in FEATURES}
    expected["vector"] = len(flows), len(flows[list(FEATURES)].drop_duplicates())
    rows = approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.subject for row in rows) == sorted(expected)
    for row in rows:
        n, distinct_count = expected[row.subject]
        assert row.n == n and row.distinct_estimate <= n
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert row.repeat_share == pytest.approx(1 - row.distinct_estimate / n)


def test_approx_latency_percentiles_are_within_tolerance(spark, data_dir):
    events = pd.read_parquet(f"{data_dir}/detector_events.parquet").drop_duplicates(
        "event_id"
    )
    latencies_by_sensor = dict(
        list(events.dropna(subset="latency_us").groupby("sensor_id").latency_us)
    )
    rows = approx_latency_percentiles(spark, data_dir).collect()
    assert sorted(row.sensor_id for row in rows) == sorted(latencies_by_sensor)
    for row in rows:
        latencies = latencies_by_sensor[row.sensor_id]
        assert (row.n, row.mean_us) == (len(latencies), pytest.approx(latencies.mean()))
        assert_near_rank(row.p50_us, latencies, 0.5, 0.005)
        assert_near_rank(row.p95_us, latencies, 0.95, 0.005)


def test_approx_roc_auc_is_within_tolerance(spark, data_dir):
    predictions_by_fold = (
        pd.read_parquet(f"{data_dir}/predictions.parquet")
        .dropna(subset="p_attack")
        .groupby(["run_id", "fold"])
    )
    rows = approx_roc_auc(spark, data_dir).collect()
    assert len(rows) == len(predictions_by_fold)
    for row in rows:
        group = predictions_by_fold.get_group((row.run_id, row.fold))
        assert (row.attacks, row.normals) == (
            group.y_true.sum(),
            (1 - group.y_true).sum(),
        )
        if row.attacks and row.normals:
            assert row.roc_auc == pytest.approx(
                roc_auc(group.y_true, group.p_attack), abs=0.002
            )
        else:
            assert row.roc_auc is None


def test_approx_roc_auc_handles_scores_in_single_bin(spark, tmp_path):
    predictions = [
        {
            "test_row": i,
            "run_id": run_id,
            "fold": "test",
            "y_true": int(i >= 50),
            "p_attack": 0.5 + i * step,
        }
        for run_id, step in ((1, 1e-6), (2, -4e-3))
        for i in range(100)
    ]
    rows = approx_roc_auc(
        spark, write_tables(tmp_path, predictions=predictions)
    ).collect()
    assert {row.run_id: row.roc_auc for row in rows} == {1: 1.0, 2: 0.0}


def test_approx_spearman_is_within_tolerance(spark, data_dir):
    assert_close_to_spearman(spark, data_dir)


def test_approx_spearman_handles_sparse_features(spark, tmp_path):
    flows = [
        make_flow(
            i,
            dur=float(i),
            sloss=float(i == 7),
            dloss=float(i in (7, 9)) * i,
            swin=-float(i in (7, 8, 9)),
        )
        for i in range(4000)
    ]
    assert_close_to_spearman(spark, write_tables(tmp_path, flows=flows))


def test_density_curves_match_exact_gaussian_kde(spark, data_dir):
    flows = read_flows_as_pandas(data_dir)
    points = class_density_curves(spark, data_dir).toPandas().sort_values("point_no")
    curves = points.groupby(["feature", "scale", "label"])
    assert len(curves) == 16
    for (feature, scale, label), curve in curves:
        values = flows[feature][flows.label == label].dropna().to_numpy()
        values = np.log1p(values.clip(0)) if scale == "log" else values
        bandwidth = 0.8 * len(values) ** -0.2 * values.std(ddof=1)
        grid = np.linspace(values.min(), values.max(), 200)
        expected = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        assert list(curve.point_no) == list(range(200)) and set(curve.n) == {
            len(values)
        }
        np.testing.assert_allclose(curve.bandwidth, bandwidth, rtol=1e-9)
        np.testing.assert_allclose(curve.x, grid, rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(
            curve.density, expected, rtol=0, atol=0.001 * expected.max()
        )


def test_constant_feature_has_no_density_curve(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flows=[make_flow(1, dur=-1.0), make_flow(2, dur=-2.0), make_flow(3, "DoS")],
    )
    curves = (
        class_density_curves(spark, data_dir)
        .select("feature", "scale", "label")
        .distinct()
        .collect()
    )
    assert curves == [("dur", "raw", 0)]


def test_clustering_merges_closest_pair_by_average_linkage(spark, data_dir):
    corr_matrix = exact_spearman(data_dir)
    distances = {
        (a, b): np.linalg.norm(corr_matrix[a] - corr_matrix[b])
        for a in corr_matrix
        for b in corr_matrix
    }
    clusters = {frozenset([name]) for name in corr_matrix}
    for merge in (
        correlation_clusters(spark, data_dir).orderBy("distance", "size").collect()
    ):
        members = merge.members.split(",")
        assert members == sorted(members) and merge.size == len(members)
        pairs = combinations(clusters, 2)
        linkage = {
            left | right: np.mean([distances[a, b] for a in left for b in right])
            for left, right in pairs
        }
        assert linkage[frozenset(members)] == pytest.approx(merge.distance, abs=1e-9)
        assert min(linkage.values()) == pytest.approx(merge.distance, abs=1e-8)
        clusters = {cluster for cluster in clusters if cluster.isdisjoint(members)} | {
            frozenset(members)
        }
    assert len(clusters) == 1


def test_clustering_breaks_ties_by_feature_name(spark, tmp_path):
    flows = [
        make_flow(i, dur=float(i), rate=2.0 * i, swin=float(i**3)) for i in range(5)
    ]
    merges = correlation_clusters(spark, write_tables(tmp_path, flows=flows)).collect()
    assert [merge.members for merge in merges] == ["dur,rate", "dur,rate,swin"]
