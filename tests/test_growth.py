"""Tests that subtree-based training follows Spark ML's rules regardless of how the work is partitioned."""

from dataclasses import replace
from pathlib import Path
from threading import current_thread

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from flowsieve.operators import growth, splitting, votes
from flowsieve.operators.detector import fit_two_stage_detector
from flowsieve.operators.examples import Examples
from flowsieve.operators.forest import Forest, ForestSettings, held_out_fold
from flowsieve.operators.preparation import Preparation
from flowsieve.plans.training import BASELINE_SETTINGS
from flowsieve.sources.files import Location
from flowsieve.sources.tables import read_flows
from flowsieve.workspace import run_concurrently, broadcast_via_disk
from tests.support import make_flow, roc_auc, write_tables
from tests.test_forest import FOREST_SETTINGS, scores


@pytest.fixture(scope="module")
def flows(spark, small_dir):
    return read_flows(spark, small_dir)


@pytest.fixture(scope="module")
def preparation(flows):
    return Preparation.fit(flows)


@pytest.fixture(scope="module")
def examples(flows, preparation):
    return Examples.of(flows, preparation)


@pytest.fixture
def all_are_large(monkeypatch):
    monkeypatch.setattr("flowsieve.operators.forest.WORK_PER_FIT", 1)
    monkeypatch.setattr("flowsieve.operators.splitting.LARGE_NODE", 100)
    monkeypatch.setattr(growth, "SUBTREE_ROWS", 400)


def test_large_forest_is_fully_trained_without_spark_ml(spark, medium_dir, monkeypatch):
    monkeypatch.delattr("flowsieve.operators.forest.RandomForestClassifier")
    train_df = read_flows(spark, medium_dir, "training")
    test_df = read_flows(spark, medium_dir, "testing")
    preparation = Preparation.fit(train_df)
    forest = Forest.fit(Examples.of(train_df, preparation), ForestSettings(trees=600))
    sample_sizes = [root.rows for root in forest.nodes.where("node = 0").collect()]
    num_rows = train_df.count()
    assert len(sample_sizes) == 600 and np.mean(sample_sizes) == pytest.approx(
        num_rows, rel=0.005
    )
    assert (
        np.var(sample_sizes) == pytest.approx(num_rows, rel=0.2)
        and forest.nodes.agg(F.min("rows")).first()[0] == 2
    )
    labels, probabilities = scores(
        test_df, preparation, F.array("label", forest.probabilities()[1])
    ).T
    assert (
        roc_auc(labels, probabilities) >= 0.96
        and ((probabilities >= 0.5) == labels).mean() >= 0.88
    )


@pytest.mark.parametrize("target", ["label", "attack_cat"])
def test_single_tree_matches_spark_ml_decision_tree(
    flows, preparation, target, all_are_large
):
    examples = Examples.of(flows, preparation, target)
    tree = Forest.fit(examples, BASELINE_SETTINGS)
    model = DecisionTreeClassifier(
        labelCol="target", weightCol="weight", maxDepth=10
    ).fit(examples.rows)
    expected = [
        row.probability
        for row in model.transform(examples.rows).orderBy("id").collect()
    ]
    np.testing.assert_allclose(
        scores(flows, preparation, tree.probabilities()), expected, atol=1e-8
    )
    assert tree.shape() == {"depth": model.depth, "leaves": (model.numNodes + 1) // 2}
    importances = dict(tree.importances().collect())
    actual = [
        importances.get(feature_idx, 0) for feature_idx in range(preparation.width)
    ]
    np.testing.assert_allclose(actual, model.featureImportances.toArray(), atol=1e-12)


def test_trees_are_independent_of_work_partitioning(
    examples, all_are_large, monkeypatch
):
    monkeypatch.setattr(growth, "LOADS_PER_CORE", 1)
    repartitioned_nodes = Forest.fit(
        replace(examples, rows=examples.rows.repartition(5)), FOREST_SETTINGS
    ).nodes.collect()
    monkeypatch.setattr(growth, "SUBTREE_ROWS", 100_000)
    monkeypatch.setattr("flowsieve.operators.splitting.CELLS", 5_000)
    assert sorted(repartitioned_nodes) == sorted(
        Forest.fit(examples, FOREST_SETTINGS).nodes.collect()
    )


def test_out_of_fold_scores_have_no_label_leakage(
    flows, preparation, examples, all_are_large
):
    in_first_fold = held_out_fold() == 0
    flipped_df = examples.rows.withColumn(
        "target", F.when(in_first_fold, 1 - F.col("target")).otherwise(F.col("target"))
    )
    forests = [
        Forest.fit_holding_out(dataset, FOREST_SETTINGS)
        for dataset in (examples, replace(examples, rows=flipped_df))
    ]
    before, after = (
        scores(flows, preparation, model.held_out_score()) for model in forests
    )
    fold_mask = scores(flows, preparation, in_first_fold)
    assert (before[fold_mask] == after[fold_mask]).all() and (
        before[~fold_mask] != after[~fold_mask]
    ).mean() > 0.9


def test_fits_trees_with_zero_or_one_split(spark, tmp_path, all_are_large):
    null_features = {"service": None, "dur": None}
    rows = [
        make_flow(i, "DoS" if i % 2 else "Normal", sttl=float(i % 2), **null_features)
        for i in range(60)
    ]
    flows = read_flows(spark, write_tables(tmp_path, flows=rows))
    scored_df = (
        fit_two_stage_detector(flows)
        .score(flows)
        .select("attack_cat", "family_proba")
        .distinct()
    )
    assert dict(scored_df.collect()) == {"Normal": None, "DoS": [("DoS", 1.0)]}


def test_large_training_set_skips_vectorization_and_yields_same_trees(
    flows, preparation, all_are_large, monkeypatch
):
    with_nulls_df = flows.withColumn(
        "proto", F.when(F.col("id") % 7 != 0, F.col("proto"))
    )
    expected = Forest.fit(
        Examples.of(with_nulls_df, preparation), FOREST_SETTINGS
    ).nodes.collect()
    monkeypatch.setattr("flowsieve.operators.examples.VECTOR_ROWS", 0)
    monkeypatch.delattr(Preparation, "vectorize")
    assert sorted(
        Forest.fit(
            Examples.of(with_nulls_df, preparation), FOREST_SETTINGS
        ).nodes.collect()
    ) == sorted(expected)


def test_large_forest_is_saved_as_one_row_per_tree(
    spark, flows, preparation, examples, all_are_large, out_dir
):
    forest = Forest.fit(examples, FOREST_SETTINGS)
    forest.save(Location(spark, out_dir))
    assert spark.read.parquet(f"{out_dir}/trees").count() == FOREST_SETTINGS.trees
    loaded = Forest.load(Location(spark, out_dir))
    unpacked = replace(forest, stored=forest.nodes)
    actual, expected = (
        scores(flows, preparation, model.probabilities())
        for model in (loaded, unpacked)
    )
    assert (actual == expected).all()


def test_skips_splits_that_would_be_pruned():
    splitter = splitting.Splitter(
        (2.0, 1.0), words=0, width=1, depth=5, min_leaf=2, random=False
    )
    node_stats = [(18, 0, 9), (18, 1, 10), (18, 2, 11), (2, 9, 10)]
    assert splitter.may_split(splitter.leaves(np.zeros(4), 1, node_stats)).tolist() == [
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_arrays_are_copied_to_executors_only_without_shared_mount(
    spark, mounted, monkeypatch
):
    if not mounted:
        monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    sc = spark.sparkContext
    num_files_before = len(sc.listFiles)
    load_arrays = broadcast_via_disk(spark, {"values": np.arange(5), "factor": 2})
    assert sc.range(1).map(
        lambda _: int(load_arrays()["values"].sum()) * load_arrays()["factor"]
    ).collect() == [20]
    assert len(sc.listFiles) - num_files_before == (0 if mounted else 1)


def test_concurrent_broadcasts_build_groves_on_one_thread(
    spark, examples, all_are_large, monkeypatch
):
    forest = Forest.fit(examples, FOREST_SETTINGS)
    threads = []
    as_grove = votes.as_grove
    monkeypatch.setattr(
        votes,
        "as_grove",
        lambda *args: threads.append(current_thread()) or as_grove(*args),
    )
    first, second = run_concurrently(spark, forest.shape, replace(forest).shape)
    assert first == second and len(threads) == 2 and threads[0] is threads[1]


def test_large_forest_computes_importances_without_exploding_nodes(
    examples, all_are_large, monkeypatch
):
    forest = Forest.fit(examples, replace(FOREST_SETTINGS, min_split=20))
    expected = dict(replace(forest, stored=forest.nodes).importances().collect())
    monkeypatch.delattr(Forest, "nodes")
    assert dict(forest.importances().collect()) == pytest.approx(expected, abs=1e-12)


def test_large_forest_groves_are_built_on_executors(
    flows, preparation, examples, all_are_large, monkeypatch
):
    forest = Forest.fit(examples, FOREST_SETTINGS)
    expected = scores(flows, preparation, forest.probabilities())
    monkeypatch.setattr("flowsieve.operators.forest.GROVE_BYTES", 1)
    monkeypatch.delattr(Forest, "_grove")
    large_forest = replace(forest)
    files = {Path(grove["votes"].base.filename) for grove in large_forest.groves()}
    assert len(files) == FOREST_SETTINGS.trees and all(map(Path.exists, files))
    large_forest.release()
    assert not any(map(Path.exists, files))
    assert (scores(flows, preparation, large_forest.probabilities()) == expected).all()


def test_bin_assignment_matches_searchsorted():
    thresholds = growth._compute_bin_thresholds(np.arange(9.0), np.ones(9))
    values = np.array(
        [-np.inf, -1, 0, 0.5, np.nextafter(0.5, 1), 7.5, 8, np.inf, np.nan]
    )
    assert growth._assign_bins(values[None], thresholds[None]).tolist() == [
        thresholds.searchsorted(values).tolist()
    ]


def test_packed_trees_convert_to_grove_without_sorting_nodes(
    examples, all_are_large, monkeypatch
):
    forest = Forest.fit(examples, FOREST_SETTINGS)
    sort_sizes = []
    sort_indices = pc.sort_indices
    (expected,) = replace(forest, stored=forest.nodes.orderBy(F.desc("node"))).groves()
    monkeypatch.setattr(
        pc,
        "sort_indices",
        lambda rows, **kwargs: sort_sizes.append(len(rows))
        or sort_indices(rows, **kwargs),
    )
    (actual,) = replace(forest, stored=forest.stored.orderBy(F.desc("tree"))).groves()
    assert sort_sizes == [FOREST_SETTINGS.trees]
    np.testing.assert_equal(actual, expected)


def test_tabulate_packs_all_features_into_one_binary_column(flows, preparation):
    unseen_df = flows.withColumn("state", F.when(F.col("id") % 2 == 0, "never seen"))
    for row in (
        preparation.transform(preparation.tabulate(unseen_df))
        .select("inputs", "hot", "scaled")
        .collect()
    ):
        category_indices, numeric_values = np.split(np.frombuffer(row.inputs), [3])
        assert (
            category_indices[category_indices != preparation.words].tolist() == row.hot
            and numeric_values.tolist() == row.scaled
        )
