"""Training, tuning and publishing the three models: baseline tree, champion forest and family forest."""

import logging
import time
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.metrics import RATE_METRICS, acceptance_gates, is_flagged
from flowsieve.operators import tuning
from flowsieve.operators.detector import (
    BUNDLE_NAME,
    Detector,
    fit_calibrated,
    fit_family_forest,
    fit_two_stage_detector,
    load_if_fitted_on,
    score_held_out_fold,
    rank_families,
)
from flowsieve.operators.evaluation import compute_metrics_with_auc, multiclass_report
from flowsieve.operators.examples import (
    Examples,
    filter_attack_flows,
    fingerprint_dataset,
)
from flowsieve.operators.forest import MAX_SUPPORTED_DEPTH, Forest, ForestSettings
from flowsieve.operators.preparation import Preparation
from flowsieve.operators.sampling import split_train_test, with_fold
from flowsieve.operators.thresholds import DEFAULT_TAU
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_flows
from flowsieve.workspace import run_concurrently, materialize, records

log = logging.getLogger(__name__)

BASELINE_SETTINGS = ForestSettings(trees=1, max_depth=10, min_split=2, min_leaf=1)
SCORE_COLUMNS = ("id", "attack_cat", "label", "fold", "p_attack", "tau")


def build_metrics_record(scored_df: DataFrame) -> dict:
    """Return the metrics and acceptance gate results for flows with ``label``, ``p_attack`` and a single ``tau``."""
    metrics_df = compute_metrics_with_auc(
        scored_df.withColumnRenamed("label", "y_true")
    ).withColumns(acceptance_gates())
    return next(iter(records(metrics_df, "thresholds", decimals=6)), {})


def _with_pred(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("pred", is_flagged().cast("int"))


def fit_baseline(
    training: DataFrame, preparation: Preparation, examples: Examples | None = None
) -> Detector:
    tree, fingerprint = run_concurrently(
        training.sparkSession,
        lambda: Forest.fit(
            examples or Examples.of(training, preparation), BASELINE_SETTINGS
        ),
        lambda: fingerprint_dataset(training),
    )
    return Detector(preparation, tree, name="decision tree", population=fingerprint)


def _training_stats(forest: Forest, start_time: float) -> dict:
    return {
        "fitted_rows": forest.sample["rows"],
        "train_seconds": round(time.perf_counter() - start_time, 3),
    }


def publish_baseline(
    split: DataFrame,
    preparation: Preparation,
    store: Store,
    examples: Examples | None = None,
) -> DataFrame:
    """Publish the ``baseline_tree`` bundle, ``baseline_scores`` for both folds and ``baseline_metrics``."""
    start_time = time.perf_counter()
    detector = fit_baseline(split_train_test(split)[0], preparation, examples)
    train_stats = _training_stats(detector.forest, start_time)
    tree_shape = detector.forest.shape()

    scores_df = store.write_table(
        "baseline_scores", _with_pred(detector.score(split).select(*SCORE_COLUMNS))
    )
    metrics = build_metrics_record(split_train_test(scores_df)[1])
    if failed_metrics := [
        name
        for name in ("accuracy", "precision", "recall", "f1")
        if not metrics[name] > 0
    ]:
        raise ValueError(
            f"The baseline tree has learned nothing: its test {', '.join(failed_metrics)} is 0."
        )
    store.write_document(
        "baseline_metrics",
        {"name": detector.name, **metrics, **tree_shape, **train_stats},
    )
    detector.publish(store, "baseline_tree")
    return scores_df.withColumns(
        {name: F.lit(value) for name, value in tree_shape.items()}
    )


def publish_search(
    training: DataFrame, preparation: Preparation, store: Store
) -> tuple[DataFrame, ForestSettings]:
    """Publish the ranked hyperparameter combinations as ``grid_search`` and the best one as ``best_settings``."""
    ranking_df = tuning.cross_validate(training, preparation)
    settings, best_result = tuning.winner(ranking_df)
    effective_depth = F.when(F.col("max_depth") == 0, MAX_SUPPORTED_DEPTH).otherwise(
        F.col("max_depth")
    )
    report_df = ranking_df.withColumns(
        {"fold_f1": F.to_json("fold_f1"), "effective_depth": effective_depth}
    )
    store.write_csv("grid_search", report_df, ["rank_f1", *tuning.SETTING_NAMES])
    store.write_document("best_settings", best_result)
    return ranking_df, settings


def publish_champion(
    split: DataFrame,
    preparation: Preparation,
    settings: ForestSettings,
    store: Store,
    examples: Examples | None = None,
) -> DataFrame:
    """Fit and calibrate the forest on the train fold, and publish it before scoring the test fold.

    Publishes the ``detector`` bundle, ``threshold_sweep``, ``feature_importance``, ``champion_scores``
    and ``champion_metrics``. Returns the scores of both folds.
    """
    train_df, test_df = split_train_test(split)
    start_time = time.perf_counter()
    calibration = fit_calibrated(train_df, preparation, settings, examples)
    train_stats = _training_stats(calibration.detector.forest, start_time)
    detector = replace(calibration.detector, name="champion forest")
    run_concurrently(
        split.sparkSession,
        lambda: detector.publish(store),
        lambda: store.write_csv("threshold_sweep", calibration.sweep, ["tau"]),
        lambda: store.write_csv(
            "feature_importance", detector.ranked_features(), ["place"]
        ),
    )

    test_scores_df = store.write_table(
        "champion_scores", _with_pred(detector.score(test_df).select(*SCORE_COLUMNS))
    )
    calibrated_metrics, default_metrics = run_concurrently(
        split.sparkSession,
        lambda: build_metrics_record(test_scores_df),
        lambda: build_metrics_record(
            test_scores_df.withColumn("tau", F.lit(DEFAULT_TAU))
        ),
    )
    metadata = {"name": detector.name, "settings": asdict(settings), **train_stats}
    store.write_document(
        "champion_metrics",
        metadata
        | {
            "threshold": calibration.choice,
            "calibrated": calibrated_metrics,
            "default": default_metrics,
        },
    )
    if failed_gates := [
        gate
        for gate, passed in calibrated_metrics.items()
        if gate.endswith("_ok") and not passed
    ]:
        log.warning(
            "The champion misses these acceptance gates: %s.", ", ".join(failed_gates)
        )
    held_out_df = calibration.scores.withColumns(
        {"fold": F.lit("train"), "tau": F.lit(detector.tau)}
    )
    return test_scores_df.unionByName(_with_pred(held_out_df))


def publish_comparison(store: Store) -> None:
    """Publish the baseline and champion test metrics side by side as ``champion_comparison``."""
    champion = store.read_document("champion_metrics")
    models = {
        False: store.read_document("baseline_metrics"),
        True: champion | champion["calibrated"],
    }
    fields = ("name", "tau", "fp", "fn", *RATE_METRICS, "roc_auc")
    store.write_document(
        "champion_comparison",
        [
            {name: model[name] for name in fields} | {"is_champion": is_champion}
            for is_champion, model in models.items()
        ],
    )


def publish_family_model(
    training: DataFrame, testing: DataFrame, preparation: Preparation, store: Store
) -> DataFrame:
    """Publish ``family_model`` and its ``family_metrics`` on the test set attacks, and return the predictions."""
    start_time = time.perf_counter()
    forest = fit_family_forest(training, preparation)
    train_stats = _training_stats(forest, start_time)
    with store.publishing("family_model") as version_dir:
        forest.save(version_dir / "forest")
        preparation.save(version_dir / "preparation")

    predictions_df = materialize(
        preparation.transform(filter_attack_flows(testing))
        .withColumn(
            "family_proba", rank_families(forest.probabilities(), forest.classes)
        )
        .selectExpr(
            "id",
            "attack_cat AS family",
            "family_proba[0].family AS predicted_family",
            "family_proba",
        )
    )
    report_df = multiclass_report(
        predictions_df.selectExpr("family AS truth", "predicted_family AS guess")
    )
    family_metrics = records(report_df.orderBy("family"), "families", decimals=6)
    store.write_document(
        "family_metrics",
        {
            "train_attack_rows": forest.sample["available_rows"],
            "test_attack_rows": sum(row["support"] for row in family_metrics),
            **train_stats,
            **{
                name: family_metrics[0][name] if family_metrics else None
                for name in ("accuracy", "macro_f1")
            },
            "recall_by_family": {
                row["family"]: row["recall"] for row in family_metrics
            },
        },
    )
    return predictions_df


def publish_two_stages(
    training: DataFrame, store: Store, bundle: str = BUNDLE_NAME
) -> Detector:
    """Ensure the bundle has both stages and was trained on exactly these flows, then load it.

    An existing bundle is reused only if its training data matches. A bundle trained on other data, such
    as a champion fitted on a fold of both source sets, is replaced to avoid test set leakage.
    """
    existing = load_if_fitted_on(training, store, bundle)
    if not existing:
        fit_two_stage_detector(training).publish(store, bundle)
    elif not existing.families:
        replace(
            existing, families=fit_family_forest(training, existing.preparation)
        ).publish(store, bundle)
    return Detector.load(store, bundle)


def load_or_train_detector(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    model_dir: str | None,
    bundle: str = BUNDLE_NAME,
) -> Detector:
    """Load a two-stage bundle from ``model_dir``, or else from ``store``, whose default bundle is trained if needed."""
    if not model_dir and bundle == BUNDLE_NAME:
        return publish_two_stages(read_flows(spark, data_dir, "training"), store)
    store = Store(spark, model_dir) if model_dir else store
    detector = Detector.load(store, bundle)
    if not detector.families:
        raise ValueError(
            f"The bundle '{bundle}' in {store.root.uri} has no family model. Run train_detector."
        )
    return detector


def train_baseline_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and publish the single decision tree used as the baseline for other models."""
    split = with_fold(read_flows(spark, data_dir))
    scores_df = publish_baseline(
        split, Preparation.fit(split_train_test(split)[0]), Store(spark, out_dir)
    )
    return scores_df.select(
        "id", "label", "fold", "p_attack", "pred", "depth", "leaves"
    )


def train_champion_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune, train, calibrate and publish the champion forest, touching the test fold only at the end.

    Train rows come back with scores from trees that never saw them. If ``out_dir`` holds no baseline
    from the same train fold to compare with, one is trained alongside.
    """
    store = Store(spark, out_dir)
    split = with_fold(read_flows(spark, data_dir))
    train_df = split_train_test(split)[0]
    preparation = Preparation.fit(train_df)

    def prepare_examples_and_baseline() -> Examples:
        examples = Examples.of(train_df, preparation)
        if not load_if_fitted_on(train_df, store, "baseline_tree"):
            publish_baseline(split, preparation, store, examples)
        return examples

    run_grid_search = partial(publish_search, train_df, preparation, store)
    (_, settings), examples = run_concurrently(
        spark, run_grid_search, prepare_examples_and_baseline
    )
    scores_df = publish_champion(split, preparation, settings, store, examples)
    publish_comparison(store)
    return scores_df


def train_family_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and publish the second-stage model, which predicts the attack family of a flagged flow."""
    training = read_flows(spark, data_dir, "training")
    testing = read_flows(spark, data_dir, "testing", spread=True)
    return publish_family_model(
        training, testing, Preparation.fit(training), Store(spark, out_dir)
    )


def train_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the two-stage detector used by the scoring jobs and evaluate it on the test set.

    Returns per-class counts of flagged flows and of those also assigned the correct attack family.
    """
    training = read_flows(spark, data_dir, "training")
    testing = read_flows(spark, data_dir, "testing", spread=True)
    return (
        publish_two_stages(training, Store(spark, out_dir))
        .score(testing)
        .groupBy("attack_cat", "tau")
        .agg(
            F.count("*").alias("test_flows"),
            F.count_if(is_flagged()).alias("flagged"),
            F.count_if(F.col("family_guess") == F.col("attack_cat")).alias(
                "family_matched"
            ),
        )
    )


def forest_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate 24 hyperparameter combinations on the tuning subsample; publish the ranking and best settings."""
    training = read_flows(spark, data_dir, "training")
    return publish_search(training, Preparation.fit(training), Store(spark, out_dir))[0]


def model_selection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test on training data only whether boosting or ratio features improve recall under the false positive rate cap."""
    return tuning.compare_candidates(read_flows(spark, data_dir, "training"))


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold scores for all training flows, so a threshold can be chosen without the test set."""
    training = read_flows(spark, data_dir, "training")
    preparation = Preparation.fit(training)
    forest = Forest.fit_holding_out(Examples.of(training, preparation))
    return score_held_out_fold(training, preparation, forest).drop("attack_cat")


def feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the preprocessed features by their importance in the forest and publish the ranking."""
    training = read_flows(spark, data_dir, "training")
    preparation = Preparation.fit(training)
    ranking_df = Detector(
        preparation, Forest.fit(Examples.of(training, preparation))
    ).ranked_features()
    Store(spark, out_dir).write_csv("feature_importance", ranking_df, ["place"])
    return ranking_df


def rescore_from_saved_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and reload a detector, then score the test set with both copies to show the round trip is lossless."""
    store = Store(spark, out_dir)
    training = read_flows(spark, data_dir, "training")
    testing = read_flows(spark, data_dir, "testing", spread=True)
    fitted_detector = fit_calibrated(training, Preparation.fit(training)).detector
    fitted_detector.publish(store)
    scored_df = fitted_detector.score(testing).withColumnRenamed("p_attack", "p_fitted")
    rescored_df = _with_pred(Detector.load(store).score(scored_df))
    return rescored_df.selectExpr(
        "id", "label", "p_fitted", "p_attack AS p_loaded", "tau", "pred"
    )
