"""The training jobs reach their quality targets on held-out flows and publish what they promise."""

from inspect import signature
from itertools import product
from math import ceil

import numpy as np
import pytest

from flowsieve.operators.detector import Detector
from flowsieve.operators.examples import fingerprint_dataset
from flowsieve.plans import training
from flowsieve.plans.features_sql import FEATURE_CATALOG
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_flows
from tests.support import (
    f1_score,
    read_flows_as_pandas,
    published_csv,
    roc_auc,
    run_sql,
    side_by_side,
)


@pytest.fixture(scope="module")
def flows(medium_dir):
    return read_flows_as_pandas(medium_dir)


@pytest.fixture(scope="module")
def runs(request, spark, medium_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("training")

    def run(job):
        store = Store(spark, f"{folder}/{job.__name__}")
        options = (
            {"out_dir": store.root.uri}
            if "out_dir" in signature(job).parameters
            else {}
        )
        return job(spark, medium_dir, **options), store

    with side_by_side(request, "job", run) as started:
        yield started


@pytest.fixture
def result(runs, job):
    return runs[job].result()[0]


@pytest.fixture
def store(runs, job):
    return runs[job].result()[1]


def get_source_set_ids(flows, source_set: str) -> list[int]:
    return list(flows.index[flows.source_set == source_set])


def find_best_threshold(labels, scores) -> float:
    def merit(tau: float) -> tuple:
        flags = scores >= tau
        affordable = flags[labels == 0].mean() < 0.05
        return (
            affordable,
            affordable * flags[labels == 1].mean(),
            f1_score(labels, flags),
            -tau,
        )

    return max((hundredths / 100 for hundredths in range(30, 71)), key=merit)


@pytest.mark.parametrize("job", [training.train_baseline_tree])
def test_baseline_tree(result, store, flows):
    rows = result.toPandas()
    test = rows[rows.fold == "test"]
    assert sorted(rows.id) == list(flows.index) and len(test) == ceil(len(flows) / 5)
    assert rows.depth.max() <= 10 and rows.p_attack.nunique() <= rows.leaves.min()
    assert (rows.pred == (rows.p_attack >= 0.5)).all()
    assert (
        roc_auc(test.label, test.p_attack) >= 0.89
        and f1_score(test.label, test.pred) >= 0.86
    )

    metrics = store.read_document("baseline_metrics")
    assert metrics["roc_auc"] == pytest.approx(
        roc_auc(test.label, test.p_attack), abs=1e-6
    )
    assert (
        metrics["leaves"] == rows.leaves[0]
        and metrics["train_seconds"] > 0
        and store.has("baseline_tree")
    )


@pytest.mark.parametrize("job", [training.train_champion_forest])
def test_champion_forest(result, store, flows):
    rows = result.toPandas()
    train = rows[rows.fold == "train"]
    test = rows[rows.fold == "test"]
    assert sorted(rows.id) == list(flows.index) and len(test) == ceil(len(flows) / 5)
    assert rows.p_attack.between(0, 1).all() and rows.p_attack.equals(
        rows.p_attack.round(6)
    )
    assert set(rows.tau) == {find_best_threshold(train.label, train.p_attack)}
    assert (rows.pred == (rows.p_attack >= rows.tau)).all()
    area = roc_auc(test.label, test.p_attack)
    assert area >= 0.96 and f1_score(test.label, test.pred) >= 0.88
    assert abs(area - roc_auc(train.label, train.p_attack)) < 0.02

    metrics = store.read_document("champion_metrics")
    bundle = Detector.load(store)
    assert metrics["calibrated"]["f1"] == pytest.approx(
        f1_score(test.label, test.pred), abs=1e-6
    )
    assert metrics["default"]["f1"] == pytest.approx(
        f1_score(test.label, test.p_attack >= 0.5), abs=1e-6
    )
    assert {"accuracy_ok", "recall_ok", "f1_ok", "fpr_ok"} < set(metrics["calibrated"])
    assert (
        bundle.tau == rows.tau[0]
        and bundle.forest.settings.trees
        == store.read_document("best_settings")["trees"]
    )
    assert [
        model["is_champion"] for model in store.read_document("champion_comparison")
    ] == [False, True]
    names = ("grid_search", "threshold_sweep", "feature_importance")
    reports = {name: len(published_csv(store, name)) for name in names}
    assert reports == {
        "grid_search": 24,
        "threshold_sweep": 91,
        "feature_importance": bundle.preparation.width,
    }


@pytest.mark.parametrize("job", [training.train_champion_forest])
def test_a_champion_that_saw_testing_flows_is_not_judged_on_them(
    spark, store, flows, medium_dir, trained
):
    assert Detector.load(store).forest.sample["rows"] == len(flows) - ceil(
        len(flows) / 5
    )
    report = training.train_detector(spark, medium_dir, store.root.uri).collect()
    assert Detector.load(store).population == fingerprint_dataset(
        read_flows(spark, medium_dir, "training")
    )
    assert Detector.load(store).forest.sample["rows"] == len(
        get_source_set_ids(flows, "training")
    )
    assert sorted(report) == sorted(trained[1].itertuples(index=False))


@pytest.mark.parametrize("job", [training.forest_grid_search])
def test_grid_search(result, store, flows):
    rows = result.collect()
    assert sorted(row[:4] for row in rows) == sorted(
        product((150, 200), (0, 25, 30), (5, 10), (2, 4))
    )
    for row in rows:
        assert (
            row.tuning_rows == 3 * len(get_source_set_ids(flows, "training")) // 10
            and len(row.fold_f1) == 3
        )
        assert (row.mean_f1, row.std_f1) == pytest.approx(
            (np.mean(row.fold_f1), np.std(row.fold_f1))
        )
        assert row.mean_f1 >= 0.84 and row.rank_f1 == 1 + sum(
            other.mean_f1 > row.mean_f1 for other in rows
        )
    assert [
        int(line["rank_f1"]) for line in published_csv(store, "grid_search")
    ] == sorted(row.rank_f1 for row in rows)
    assert store.read_document("best_settings")["rank_f1"] == 1

    depths = {
        (line["max_depth"], line["effective_depth"])
        for line in published_csv(store, "grid_search")
    }
    assert depths == {("25", "25"), ("30", "30"), ("0", "30")}
    f1_of = {row[:4]: row.fold_f1 for row in rows}
    assert all(
        f1_of[150, 30, 5, 2] != f1_of[other]
        for other in ((200, 30, 5, 2), (150, 30, 10, 2), (150, 30, 5, 4))
    )


@pytest.mark.parametrize("job", [training.train_family_classifier])
def test_family_classifier(result, store, flows):
    rows = result.collect()
    attacks = flows[flows.attack_cat != "Normal"]
    assert {row.id: row.family for row in rows} == attacks.attack_cat[
        attacks.source_set == "testing"
    ].to_dict()
    known = sorted(set(attacks.attack_cat[attacks.source_set == "training"]))
    for row in rows:
        assert row.family_proba == sorted(
            row.family_proba, key=lambda entry: (-entry.p, entry.family)
        )
        assert sorted(entry.family for entry in row.family_proba) == known
        assert sum(entry.p for entry in row.family_proba) == pytest.approx(1)
        assert row.predicted_family == row.family_proba[0].family
    truth, guess = np.array([(row.family, row.predicted_family) for row in rows]).T
    accuracy = np.mean(truth == guess)
    macro_f1 = np.mean(
        [f1_score(truth == name, guess == name) for name in {*truth, *guess}]
    )
    assert accuracy >= 0.8 and macro_f1 >= 0.65
    metrics = store.read_document("family_metrics")
    assert (metrics["accuracy"], metrics["macro_f1"]) == pytest.approx(
        (accuracy, macro_f1), abs=1e-6
    )


def test_two_stage_detector(trained, flows):
    report = trained[1].set_index("attack_cat")
    assert (
        report.test_flows.to_dict()
        == flows.attack_cat[flows.source_set == "testing"].value_counts().to_dict()
    )
    normal = report.loc["Normal"]
    attacks = report.drop("Normal").sum()
    assert normal.family_matched == 0 and normal.flagged < 0.1 * normal.test_flows
    assert (
        attacks.flagged > 0.85 * attacks.test_flows
        and attacks.family_matched > 0.8 * attacks.flagged
    )


@pytest.mark.parametrize("job", [training.held_out_scores])
def test_held_out_scores(result, flows):
    rows = result.toPandas()
    assert (
        sorted(rows.id) == get_source_set_ids(flows, "training")
        and rows.p_attack.between(0, 1).all()
    )
    assert (
        roc_auc(rows.label, rows.p_attack) >= 0.96
        and ((rows.p_attack >= 0.5) == rows.label).mean() >= 0.88
    )


@pytest.mark.parametrize("job", [training.feature_importance])
def test_feature_importance(result, medium_dir):
    rows = result.orderBy("place").collect()
    _, catalog = run_sql(f"SELECT name, pretty FROM ({FEATURE_CATALOG})", medium_dir)
    assert sorted((row.name, row.pretty) for row in rows) == sorted(catalog)
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.name))
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert (
        sum(row.importance for row in rows) == pytest.approx(1)
        and rows[-1].importance == 0
    )
    assert rows[-1].top15_share == pytest.approx(
        sum(row.importance for row in rows[:15])
    )
    assert rows[0].top15_share >= 0.45 and not {"stcpb", "dtcpb"} & {
        row.pretty for row in rows[:5]
    }


@pytest.mark.parametrize("job", [training.rescore_from_saved_bundle])
def test_a_loaded_bundle_scores_exactly_like_the_fitted_one(result, flows):
    rows = result.toPandas()
    assert sorted(rows.id) == get_source_set_ids(
        flows, "testing"
    ) and rows.p_fitted.equals(rows.p_loaded)
    assert (rows.pred == (rows.p_loaded >= rows.tau)).all() and roc_auc(
        rows.label, rows.p_loaded
    ) >= 0.96


@pytest.mark.parametrize("job", [training.model_selection_study])
def test_model_selection(result, flows):
    rows = result.orderBy("place").collect()
    size = len(get_source_set_ids(flows, "training"))
    assert sorted(row[:2] for row in rows) == sorted(
        product(("forest", "alternative"), (False, True))
    )
    assert {(row.fit_rows, row.validation_rows) for row in rows} == {
        (size - ceil(size / 5), ceil(size / 5))
    }
    assert all(
        row.roc_auc >= 0.94 and row.fpr < 0.05 and row.window_recall <= row.recall
        for row in rows
    )
    assert [row.recall for row in rows] == sorted(
        (row.recall for row in rows), reverse=True
    ) and rows[0].recall >= 0.8
