"""Tests for flat-array forest scoring against Spark ML and a reference tree traversal."""

from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from flowsieve.operators import votes
from flowsieve.operators.detector import (
    Detector,
    fit_calibrated,
    fit_two_stage_detector,
)
from flowsieve.operators.examples import Examples, allocate_class_quotas
from flowsieve.operators.forest import Forest, ForestSettings, held_out_fold
from flowsieve.operators.preparation import Preparation
from flowsieve.plans.training import BASELINE_SETTINGS
from flowsieve.schema import SEED
from flowsieve.session import BROADCAST_BYTES_KEY, FIT_ROWS_KEY, SHUFFLE_PARTITIONS_KEY
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_flows
from tests import support
from tests.support import make_flow, write_tables

FOREST_SETTINGS = ForestSettings(trees=6, max_depth=9, min_split=2, min_leaf=2)


@pytest.fixture(scope="module")
def flows(spark, small_dir):
    return read_flows(spark, small_dir)


@pytest.fixture(scope="module")
def preparation(flows):
    return Preparation.fit(flows)


@pytest.fixture(scope="module")
def examples(flows, preparation):
    return Examples.of(flows, preparation)


@pytest.fixture(scope="module")
def forest(examples):
    return Forest.fit_holding_out(examples, FOREST_SETTINGS)


def scores(flows, preparation, column) -> np.ndarray:
    return np.array(
        [
            score
            for _, score in sorted(
                preparation.transform(flows).select("id", column).collect()
            )
        ]
    )


def test_probabilities_and_importances_match_spark_ml(flows, preparation):
    examples = Examples.of(flows, preparation, "attack_cat")
    forest = Forest.fit(examples, FOREST_SETTINGS, fits=1)
    model = RandomForestClassifier(
        labelCol="target",
        weightCol="weight",
        numTrees=6,
        maxDepth=9,
        minInstancesPerNode=2,
        seed=SEED,
    ).fit(examples.rows)
    expected = [
        row.probability
        for row in model.transform(examples.rows).orderBy("id").collect()
    ]
    np.testing.assert_allclose(
        scores(flows, preparation, forest.probabilities()), expected, atol=1e-8
    )
    importances = dict(forest.importances().collect())
    actual = [
        importances.get(feature_idx, 0) for feature_idx in range(preparation.width)
    ]
    np.testing.assert_allclose(actual, model.featureImportances.toArray(), atol=1e-12)


def test_single_tree_forest_matches_spark_ml_decision_tree(
    flows, preparation, examples
):
    tree = Forest.fit(examples, BASELINE_SETTINGS)
    model = DecisionTreeClassifier(
        labelCol="target", weightCol="weight", maxDepth=10, seed=SEED
    ).fit(examples.rows)
    expected = [
        row.probability
        for row in model.transform(examples.rows).orderBy("id").collect()
    ]
    np.testing.assert_allclose(
        scores(flows, preparation, tree.probabilities()), expected, atol=1e-8
    )
    assert tree.shape() == {"depth": model.depth, "leaves": (model.numNodes + 1) // 2}


def test_truncated_scores_match_reference_traversal(
    flows, preparation, examples, forest
):
    nodes = {(node.tree, node.node): node for node in forest.nodes.collect()}

    def score_tree(vector: np.ndarray, tree: int, settings: ForestSettings) -> float:
        node = nodes[tree, 0]
        for _ in range(settings.max_depth):
            if node.left >= 0 and node.rows >= settings.min_split:
                node = nodes[
                    tree,
                    node.left if vector[node.feature] <= node.threshold else node.right,
                ]
        return node.weights[1] / sum(node.weights)

    variants = [
        FOREST_SETTINGS,
        replace(FOREST_SETTINGS, trees=2),
        replace(FOREST_SETTINGS, max_depth=5),
        replace(FOREST_SETTINGS, min_split=40),
    ]
    vectors = [row.features.toArray() for row in examples.rows.orderBy("id").collect()]
    expected = [
        [
            np.mean(
                [score_tree(vector, tree, variant) for tree in range(variant.trees)]
            )
            for variant in variants
        ]
        for vector in vectors
    ]
    np.testing.assert_allclose(
        scores(flows, preparation, forest.scores_when_cut_short(variants)),
        expected,
        atol=1e-8,
    )


def test_out_of_fold_scores_have_no_label_leakage(flows, preparation, examples, forest):
    in_first_fold = held_out_fold() == 0
    flipped_target = F.when(in_first_fold, 1 - F.col("target")).otherwise(
        F.col("target")
    )
    flipped_forest = Forest.fit_holding_out(
        replace(examples, rows=examples.rows.withColumn("target", flipped_target)),
        FOREST_SETTINGS,
    )
    before, after = (
        scores(flows, preparation, model.held_out_score())
        for model in (forest, flipped_forest)
    )
    fold_mask = scores(flows, preparation, in_first_fold)
    assert (before[fold_mask] == after[fold_mask]).all()
    assert (before[~fold_mask] != after[~fold_mask]).mean() > 0.9


def test_scores_are_independent_of_batching(flows, preparation, forest):
    expected = scores(flows, preparation, forest.probabilities())
    assert (
        scores(flows.repartition(7), preparation, forest.probabilities()) == expected
    ).all()
    assert (
        scores(flows.orderBy("id").limit(1), preparation, forest.probabilities())
        == expected[:1]
    ).all()


def test_forest_over_broadcast_limit_is_fetched_in_chunks_with_same_scores(
    flows, preparation, forest, monkeypatch
):
    def collect_all_scores(model: Forest) -> np.ndarray:
        truncated = model.scores_when_cut_short([replace(FOREST_SETTINGS, trees=3)])
        return scores(
            flows,
            preparation,
            F.concat(model.probabilities(), truncated, F.array(model.held_out_score())),
        )

    expected = collect_all_scores(forest)
    num_nodes = forest.nodes.count()
    chunk_sizes = []
    as_grove = votes.as_grove
    monkeypatch.setattr(
        votes,
        "as_grove",
        lambda chunk, width: chunk_sizes.append(len(chunk)) or as_grove(chunk, width),
    )
    with support.settings(
        flows.sparkSession,
        {BROADCAST_BYTES_KEY: str(num_nodes * votes.bytes_per_node(2) // 2)},
    ):
        chunked_forest = replace(forest)
        assert (
            collect_all_scores(chunked_forest) == expected
        ).all() and chunked_forest.shape() == forest.shape()
    assert sum(chunk_sizes) == num_nodes and max(chunk_sizes) <= num_nodes / 2


def test_multi_partition_fit_is_independent_of_cluster_size(
    spark, flows, preparation, monkeypatch
):
    def fit_and_score(cores: int) -> np.ndarray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with support.settings(spark, {SHUFFLE_PARTITIONS_KEY: str(cores)}):
            examples = Examples.of(flows.repartition(cores), preparation)
            assert examples.rows.rdd.getNumPartitions() == 3
            return scores(
                flows,
                preparation,
                Forest.fit(examples, FOREST_SETTINGS).probabilities(),
            )

    monkeypatch.setattr(
        "flowsieve.operators.examples.ROWS_PER_TASK", flows.count() // 3 + 1
    )
    assert (fit_and_score(2) == fit_and_score(13)).all()


def test_published_trees_bootstrap_from_all_training_flows(flows, preparation):
    roots = (
        fit_calibrated(flows, preparation, FOREST_SETTINGS)
        .detector.forest.nodes.where("node = 0")
        .collect()
    )
    assert {root.left_out for root in roots} == {-1}
    assert np.mean([root.rows for root in roots]) == pytest.approx(
        flows.count(), rel=0.05
    )


def test_class_quotas_do_not_downsample_rare_classes():
    assert allocate_class_quotas({"large": 900, "medium": 60, "rare": 3}, 100) == {
        "rare": 3,
        "medium": 48,
        "large": 49,
    }
    assert allocate_class_quotas({"large": 90, "rare": 10}, 100) == {
        "large": 90,
        "rare": 10,
    }


def test_row_limited_fit_covers_every_class_and_scores_every_flow(
    spark, flows, preparation, out_dir
):
    with support.settings(spark, {FIT_ROWS_KEY: "40"}):
        binary_examples, multiclass_examples = (
            Examples.of(flows, preparation, target)
            for target in ("label", "attack_cat")
        )
    weights = [
        total
        for _, total in multiclass_examples.rows.groupBy("target")
        .sum("weight")
        .collect()
    ]
    assert weights == pytest.approx(
        [40 / len(weights)] * flows.select("attack_cat").distinct().count(), rel=1e-5
    )

    Detector(preparation, Forest.fit(binary_examples, FOREST_SETTINGS)).publish(
        Store(spark, out_dir)
    )
    loaded = Detector.load(Store(spark, out_dir))
    assert loaded.forest.sample == {
        "rows": binary_examples.rows.count(),
        "available_rows": flows.count(),
        "row_limit": 40,
    }
    assert (
        loaded.score(flows).where("p_attack BETWEEN 0 AND 1").count() == flows.count()
    )


def test_min_leaf_size_applies_to_row_count_not_weight(examples):
    reweighted_df = examples.rows.withColumn(
        "weight", F.when(F.xxhash64("id") % 10 == 0, 1.0).otherwise(2.0**-30)
    )
    nodes = Forest.fit(
        replace(examples, rows=reweighted_df),
        replace(FOREST_SETTINGS, trees=1, max_depth=0),
    ).nodes.collect()
    assert min(node.rows for node in nodes) == 2
    assert min(sum(node.weights) for node in nodes) < 1e-9 * max(
        sum(node.weights) for node in nodes
    )


def test_class_weights_are_balanced(examples):
    totals = [
        total for _, total in examples.rows.groupBy("target").sum("weight").collect()
    ]
    assert totals == pytest.approx([examples.rows.count() / 2] * 2)


def test_detector_fits_with_single_attack_family_and_null_features(spark, tmp_path):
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


def test_empty_training_set_raises_clear_error(flows, preparation):
    with pytest.raises(ValueError, match="no flows to learn label from"):
        Examples.of(flows.limit(0), preparation)


def test_variants_share_one_traversal_and_match_truncated_tree_votes(
    flows, preparation, forest, monkeypatch
):
    feature_table = preparation.transform(flows).select("hot", "scaled").toArrow()
    (grove,), columns = forest.groves(), [
        column.combine_chunks() for column in feature_table.columns
    ]
    variants = [(6, 9, 2), (2, 9, 2), (6, 5, 2), (4, 7, 40)]
    batch_sizes = []
    tally = votes._tally
    monkeypatch.setattr(
        votes,
        "_tally",
        lambda trees, matrix: batch_sizes.append(len(matrix)) or tally(trees, matrix),
    )
    actual = votes.total_votes([votes.with_truncated_votes(grove, variants)], *columns)
    assert sum(batch_sizes) == len(feature_table)
    assert (
        actual
        == np.hstack(
            [
                votes.total_votes([votes.truncate_trees(grove, *variant)], *columns)
                for variant in variants
            ]
        )
    ).all()


def test_both_detector_stages_are_broadcast_concurrently(
    flows, preparation, forest, monkeypatch
):
    barrier = Barrier(2, timeout=30)
    groves = forest.groves
    monkeypatch.setattr(
        Forest, "groves", property(lambda _: (barrier.wait(), groves)[1])
    )
    detector = Detector(
        preparation, forest, families=replace(forest, classes=["DoS", "Worms"])
    )
    assert (
        detector.score(flows).where("p_attack BETWEEN 0 AND 1").count() == flows.count()
    )
