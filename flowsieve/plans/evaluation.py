"""Jobs that evaluate detectors from stored predictions. Rows without a score are excluded from all metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.metrics import COUNT_COLUMNS, RATE_METRICS, acceptance_gates
from flowsieve.operators import comparison, evaluation, security, thresholds
from flowsieve.sources.store import Store
from flowsieve.sources.tables import (
    read_predictions_with_threshold,
    read_predictions,
    read_runs,
    read_scored_predictions,
    read_table,
)
from flowsieve.workspace import run_concurrently, materialize, records

log = logging.getLogger(__name__)


def _compute_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return security.tally(
        read_predictions(spark, data_dir, "test"), read_runs(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run and fold, as counts and as shares of the actual class."""
    return evaluation.compute_confusion_matrix(
        read_predictions_with_threshold(spark, data_dir), ["run_id", "fold"]
    )


def binary_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute metrics per run and fold, including exact ROC AUC, and publish them as ``metrics``."""
    metrics = materialize(
        evaluation.compute_metrics_with_auc(
            read_predictions_with_threshold(spark, data_dir), ["run_id", "fold"]
        )
    )
    Store(spark, out_dir).write_json("metrics", metrics)
    return metrics


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run and fold to within 0.002, using a small histogram of scores."""
    return evaluation.estimate_auc(
        read_scored_predictions(spark, data_dir), ["run_id", "fold"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC curve on the test fold, with one point per distinct score."""
    return evaluation.compute_roc_points(
        read_scored_predictions(spark, data_dir, "test"), ["run_id"]
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each run's validation scores at 91 thresholds, and publish the results as ``threshold_sweep``."""
    sweep_metrics = materialize(
        thresholds.sweep(
            read_scored_predictions(spark, data_dir, "validation"), ["run_id"]
        )
    )
    Store(spark, out_dir).write_csv("threshold_sweep", sweep_metrics, ["run_id", "tau"])
    return sweep_metrics


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's threshold to maximize validation recall with a false positive rate (FPR) below 5%."""
    sweep_metrics = thresholds.sweep(
        read_scored_predictions(spark, data_dir, "validation"),
        ["run_id"],
        thresholds.WINDOW,
    )
    return thresholds.choose_threshold(sweep_metrics, ["run_id"])


def calibrate_and_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate each run's threshold on the validation fold, then evaluate it and the default on the test fold.

    Publishes ``acceptance``. Failed acceptance gates are recorded there but do not fail the job.
    """
    settings = select_threshold(spark, data_dir).selectExpr(
        "run_id",
        f"stack(2, 'default', {thresholds.DEFAULT_TAU}D, 'calibrated', tau) AS (setting, tau)",
    )
    test_sweep = thresholds.sweep(
        read_scored_predictions(spark, data_dir, "test"), ["run_id"], thresholds.WINDOW
    )
    metrics = test_sweep.join(settings, ["run_id", "tau"]).select(
        "run_id", "setting", "tau", *COUNT_COLUMNS, *RATE_METRICS
    )
    acceptance_results = materialize(metrics.withColumns(acceptance_gates()))
    Store(spark, out_dir).write_json("acceptance", acceptance_results)
    return acceptance_results


def best_recall_under_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by their best validation recall with FPR below 5%."""
    best_recall = thresholds.best_recall_within_budget(
        thresholds.sweep(
            read_scored_predictions(spark, data_dir, "validation"), ["run_id"]
        ),
        ["run_id"],
    )
    rank_window = Window.partitionBy("search").orderBy(
        F.desc_nulls_last("recall"), "run_id"
    )
    return best_recall.withColumn("place", F.row_number().over(rank_window))


def family_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold that reaches 95% recall for each attack family, and its FPR."""
    return thresholds.strictest_threshold_per_family(
        read_scored_predictions(spark, data_dir, "validation"), ["run_id"]
    )


def prediction_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's family totals match its confusion matrix counts before reporting."""
    return security.consistency_checks(_compute_test_counts(spark, data_dir))


def operational_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's false positives and negatives per 10,000 flows, and the families below the recall target."""
    return security.compute_operational_cost(_compute_test_counts(spark, data_dir))


def publish_security_report(counts: DataFrame, store: Store) -> DataFrame:
    """Publish ``family_recall`` and ``security_report``, warn on failed checks, and return recall per family."""
    counts = materialize(counts)
    family_recall = security.family_recall(counts)
    run_costs, failures, _ = run_concurrently(
        counts.sparkSession,
        lambda: records(
            security.compute_operational_cost(
                counts, keep=["tau", *COUNT_COLUMNS]
            ).orderBy("run_id"),
            "runs",
            decimals=6,
        ),
        lambda: records(
            security.consistency_checks(counts).where(~F.col("passed")), "failed checks"
        ),
        lambda: store.write_csv(
            "family_recall", family_recall, ["run_id", "recall", "family"]
        ),
    )
    for failure in failures:
        log.warning(
            "Run %(run_id)d fails %(check_name)s: expected %(expected)d, found %(actual)d.",
            failure,
        )
    store.write_document(
        "security_report", {"runs": run_costs, "failed_checks": failures}
    )
    return family_recall


def security_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute recall per run and attack family, with confidence intervals, and publish the security report."""
    return publish_security_report(
        _compute_test_counts(spark, data_dir), Store(spark, out_dir)
    )


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each run's test metrics with its baseline's, and publish the results as ``model_comparison``."""
    metrics = materialize(
        evaluation.compute_metrics_with_auc(
            read_predictions_with_threshold(spark, data_dir, "test"), ["run_id"]
        )
    )
    baseline_comparison = comparison.compare_to_baselines(
        metrics, read_runs(spark, data_dir)
    )
    Store(spark, out_dir).write_json("model_comparison", baseline_comparison)
    return baseline_comparison


def baseline_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with its baseline, counting the flows flagged by both, only one or neither."""
    return comparison.compare_flow_predictions(
        read_scored_predictions(spark, data_dir, "test"), read_runs(spark, data_dir)
    )


def reconcile_reruns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each rerun reproduces the original run's metrics, and publish ``reconciliation``."""
    metrics = materialize(
        comparison.reconcile(
            read_scored_predictions(spark, data_dir, "test"), read_runs(spark, data_dir)
        )
    )
    reruns = comparison.summarize_reruns(
        metrics, read_table(spark, data_dir, "model_runs")
    )
    results = records(reruns.orderBy("run_id"), "reruns")
    for result in results:
        if not result["passed"]:
            log.warning(
                "Run %(run_id)d does not reproduce run %(rerun_of)d: %(diverged_metrics)s",
                result,
            )
    Store(spark, out_dir).write_document("reconciliation", results)
    return metrics
