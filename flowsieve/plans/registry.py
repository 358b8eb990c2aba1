"""Register models trained by this library in the run registry for use by the evaluation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.metrics import COUNT_COLUMNS
from flowsieve.operators.detector import Detector, fit_calibrated
from flowsieve.operators.evaluation import compute_metrics_with_auc
from flowsieve.operators.examples import Examples, fingerprint_dataset
from flowsieve.operators.preparation import Preparation
from flowsieve.plans.dashboard import publish_telemetry
from flowsieve.plans.training import fit_baseline
from flowsieve.schema import TABLE_SCHEMAS
from flowsieve.session import fit_rows
from flowsieve.sources.store import Store
from flowsieve.sources.tables import (
    read_flows,
    read_predictions_with_threshold,
    read_table,
    table_location,
)
from flowsieve.workspace import run_concurrently, create_small_dataframe

REGISTRY = "registry"
CHAMPION = "registered_champion"
ENTRY_FILE = "entry.json"


def _as_predictions(scored: DataFrame, run_id: int, fold: str) -> DataFrame:
    columns = "label AS y_true", "attack_cat", "p_attack"
    return scored.selectExpr(
        "id AS test_row", f"{run_id}L AS run_id", f"'{fold}' AS fold", *columns
    )


def _train_and_register(
    train_df: DataFrame, test_df: DataFrame, tables_dir: str, store: Store, entry: dict
) -> None:
    """Fit both models and publish the updated tables. If ``entry`` has ``run_ids``, register reruns of those runs."""
    spark = store.spark
    preparation = Preparation.fit(train_df)
    examples = Examples.of(train_df, preparation)
    baseline, calibration = run_concurrently(
        spark,
        lambda: fit_baseline(train_df, preparation, examples),
        lambda: fit_calibrated(train_df, preparation, examples=examples),
    )
    runs, predictions = (
        read_table(spark, tables_dir, name) for name in ("model_runs", "predictions")
    )
    max_run_id = (
        runs.select("run_id")
        .union(predictions.select("run_id"))
        .agg(F.max("run_id"))
        .first()[0]
        or 0
    )
    tree_id = max_run_id + 1
    forest_id = max_run_id + 2
    champion = calibration.detector

    is_new, (original_tree_id, original_forest_id) = "run_ids" not in entry, entry.get(
        "run_ids", (None, None)
    )
    new_runs = [
        (tree_id, "baseline tree", baseline.tau, False, None, original_tree_id),
        (
            forest_id,
            "champion forest",
            champion.tau,
            is_new,
            tree_id,
            original_forest_id,
        ),
    ]
    if is_new:
        runs = runs.withColumn("is_champion", F.lit(False))
        champion.publish(store, CHAMPION)
    tables = {
        "model_runs": runs.union(
            create_small_dataframe(spark, new_runs, TABLE_SCHEMAS["model_runs"])
        ),
        "predictions": predictions.union(
            _as_predictions(baseline.score(test_df), tree_id, "test")
        )
        .union(_as_predictions(champion.score(test_df), forest_id, "test"))
        .union(_as_predictions(calibration.scores, forest_id, "validation")),
    }
    with store.publishing(REGISTRY) as version_dir:
        for name, df in tables.items():
            df.write.parquet(table_location(spark, version_dir.uri, name).uri)
        (version_dir / ENTRY_FILE).create_json(
            {"run_ids": [tree_id, forest_id]} | entry
        )


def _summarize_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    aggs = {
        f"{fold}_rows": F.count_if(F.col("fold") == fold)
        for fold in ("validation", "test")
    }
    counts = (
        read_table(spark, tables_dir, "predictions")
        .groupBy("run_id")
        .agg(*aggs.values())
        .toDF("run_id", *aggs)
    )
    metrics = compute_metrics_with_auc(
        read_predictions_with_threshold(spark, tables_dir, "test"), ["run_id"]
    )
    return (
        read_table(spark, tables_dir, "model_runs")
        .drop("rerun_of")
        .join(counts, "run_id", "left")
        .fillna(0, list(aggs))
        .join(
            metrics.select(
                "run_id", *COUNT_COLUMNS, "accuracy", "recall", "f1", "fpr", "roc_auc"
            ),
            "run_id",
            "left",
        )
    )


def register_trained_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_rerun: bool = False,
) -> DataFrame:
    """Train a baseline and a champion, register them as runs, and return every run with its test metrics.

    Publishes ``registry``, a data directory with the updated ``model_runs`` and ``predictions`` that any
    evaluation job can read. Also publishes the champion bundle as ``registered_champion``, and its ``telemetry``.

    Training is deterministic, so registering again with the same inputs is a no-op. With ``as_rerun``,
    the models are retrained and appended as reruns for ``reconcile_reruns``.
    """
    store = Store(spark, out_dir)
    train_df = read_flows(spark, data_dir, "training")
    test_df = read_flows(spark, data_dir, "testing", spread=True)
    inputs = {
        "training": fingerprint_dataset(train_df),
        "testing": fingerprint_dataset(test_df),
        "fit_rows": fit_rows(spark),
    }
    if store.has(REGISTRY):
        registry_dir = store.current(REGISTRY)
        entry = (registry_dir / ENTRY_FILE).read_json()
        if as_rerun or entry["inputs"] != inputs:
            _train_and_register(
                train_df,
                test_df,
                registry_dir.uri,
                store,
                entry if as_rerun else {"inputs": inputs},
            )
    elif as_rerun:
        raise FileNotFoundError(
            f"No runs have been registered in {store.root.uri}, so none can be rerun."
        )
    else:
        _train_and_register(train_df, test_df, data_dir, store, {"inputs": inputs})

    tables_dir = store.current(REGISTRY).uri
    publish_telemetry(tables_dir, store, {}, Detector.load(store, CHAMPION))
    return _summarize_runs(spark, tables_dir)
