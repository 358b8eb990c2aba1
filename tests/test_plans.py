"""Tests for physical plan properties that affect performance at scale without changing results."""

import re
from types import SimpleNamespace

import pytest

from flowsieve.plans import conflicts, dashboard, evaluation, features, splits
from flowsieve.session import HUGE_METHOD_LIMIT_KEY, configure_codegen
from flowsieve.workspace import create_temp_path
from tests.support import settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job) -> str:
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(
        r"Arguments: (hashpartitioning|rangepartitioning|SinglePartition)", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        splits.tuning_subsample,
        splits.stratified_folds,
        features.class_weights,
        features.ratio_features,
    ],
)
def test_split_and_feature_jobs_do_not_shuffle(plan_of, job):
    assert find_shuffles(plan_of(job)) == []


def test_threshold_sweep_prunes_columns_and_pushes_down_filter_without_joins(plan_of):
    plan = plan_of(evaluation.select_threshold)
    assert "EqualTo(fold,validation)" in plan and "Join" not in plan
    assert (
        "ReadSchema: struct<run_id:bigint,fold:string,y_true:int,p_attack:double>"
        in plan
    )


def test_duplicate_vectors_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of(conflicts.largest_label_conflicts)
    assert (
        "partial_count" in plan
        and "TakeOrderedAndProject" in plan
        and find_shuffles(plan) == ["hashpartitioning"]
    )


@pytest.mark.parametrize("job", [dashboard.recent_scores, splits.class_quota_sample])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


def test_small_lookup_table_is_broadcast(plan_of):
    assert "BroadcastHashJoin" in plan_of(dashboard.enrich_events)


def test_large_lookup_table_is_not_broadcast(plan_of, nothing_fits):
    assert "Broadcast" not in plan_of(dashboard.enrich_events)


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_temp_path(spark, "test").startswith(
        checkpoint_dir
    ) and create_temp_path(spark, "test") != create_temp_path(spark, "test")


def test_temp_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        create_temp_path(cluster_session, "test")


def test_configure_codegen_preserves_existing_session_setting(spark):
    with settings(spark, {HUGE_METHOD_LIMIT_KEY: "12345"}):
        configure_codegen(spark)
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "12345"
