"""Compare detectors with their baselines, and reconcile reruns with the original runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.metrics import COUNT_COLUMNS, RATE_METRICS, is_flagged
from flowsieve.operators.evaluation import compute_metrics_with_auc, recall_by_family

RECONCILE_TOLERANCE = 1e-6


def compare_to_baselines(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's metrics with the change in recall, false negatives and false positives from its baseline."""
    baselines = metrics.select(
        F.col("run_id").alias("baseline_id"),
        F.struct("recall", "fp", "fn").alias("baseline"),
    )
    attacks_recovered = F.col("baseline.fn") - F.col("fn")
    return (
        metrics.join(runs.drop("tau"), "run_id")
        .join(baselines, "baseline_id", "left")
        .select(
            *(
                "run_id",
                "model_name",
                "is_champion",
                "tau",
                "baseline_id",
                "fp",
                "fn",
                *RATE_METRICS,
            ),
            (1 - F.col("fpr")).alias("specificity"),
            "roc_auc",
            (100 * (F.col("recall") - F.col("baseline.recall"))).alias(
                "recall_gain_pp"
            ),
            attacks_recovered.alias("attacks_recovered"),
            (F.col("fp") - F.col("baseline.fp")).alias("extra_false_alarms"),
            F.try_divide(attacks_recovered, "baseline.fn").alias("fn_reduction"),
        )
    )


def compare_flow_predictions(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the flows flagged by the run only, its baseline only, both or neither, per run and class.

    The main join key includes the flow as well as the run, so a large run does not cause skew.
    """
    challengers = runs.where(F.col("baseline_id").isNotNull()).select(
        "run_id", "tau", "baseline_id"
    )
    baselines = runs.select("run_id", "tau").join(
        runs.selectExpr("baseline_id AS run_id"), "run_id", "left_semi"
    )
    run_predictions = scored.join(challengers, "run_id").select(
        "run_id", "attack_cat", "baseline_id", "test_row", is_flagged().alias("ours")
    )
    baseline_predictions = scored.join(baselines, "run_id").select(
        F.col("run_id").alias("baseline_id"), "test_row", is_flagged().alias("theirs")
    )
    run_flagged = F.col("ours")
    baseline_flagged = F.col("theirs")
    return (
        run_predictions.join(baseline_predictions, ["baseline_id", "test_row"])
        .groupBy("run_id", "attack_cat", "baseline_id")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(run_flagged & baseline_flagged).alias("both_flag"),
            F.count_if(run_flagged & ~baseline_flagged).alias("only_run"),
            F.count_if(~run_flagged & baseline_flagged).alias("only_baseline"),
            F.count_if(~run_flagged & ~baseline_flagged).alias("neither"),
        )
        .withColumn("net_gain", F.col("only_run") - F.col("only_baseline"))
    )


def published_metrics(scored: DataFrame) -> DataFrame:
    """Return each run's overall metrics and per-family recall in long format (``metric``, ``value``)."""
    metric_names = ["tau", *COUNT_COLUMNS, *RATE_METRICS, "roc_auc"]
    overall = compute_metrics_with_auc(scored, ["run_id"]).unpivot(
        "run_id", metric_names, "metric", "value"
    )
    per_family = recall_by_family(scored, ["run_id"]).select(
        "run_id",
        F.format_string("recall[%s]", "family").alias("metric"),
        F.col("recall").alias("value"),
    )
    return overall.unionByName(per_family)


def reconcile(
    scored: DataFrame, runs: DataFrame, tolerance: float = RECONCILE_TOLERANCE
) -> DataFrame:
    """Compare each rerun with its original, flagging metrics that differ beyond ``tolerance`` or exist in only one."""
    reruns = runs.where(F.col("rerun_of").isNotNull())
    run_mapping = reruns.select(
        F.col("run_id").alias("rerun"),
        "rerun_of",
        F.explode(F.array("run_id", "rerun_of")).alias("run_id"),
    )
    compared_runs = runs.select("run_id", "tau").join(
        run_mapping, "run_id", "left_semi"
    )
    value = F.col("value")
    saved_value = F.col("saved_value")
    paired_metrics = (
        published_metrics(scored.join(compared_runs, "run_id"))
        .join(run_mapping, "run_id")
        .groupBy("rerun", "metric", "rerun_of")
        .agg(
            F.max(F.when(F.col("run_id") == F.col("rerun"), value)).alias("value"),
            F.max(F.when(F.col("run_id") == F.col("rerun_of"), value)).alias(
                "saved_value"
            ),
        )
    )
    diverged = F.coalesce(
        F.abs(value - saved_value) > tolerance, value.isNull() != saved_value.isNull()
    )
    return paired_metrics.withColumnRenamed("rerun", "run_id").withColumn(
        "diverged", diverged
    )


def summarize_reruns(reconciled: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each rerun's pass/fail status and diverged metrics. A rerun with no metrics to compare fails."""
    reruns = runs.where(F.col("rerun_of").isNotNull()).select("run_id", "rerun_of")
    return (
        reconciled.unionByName(reruns, allowMissingColumns=True)
        .groupBy("run_id", "rerun_of")
        .agg(
            F.coalesce(~F.bool_or("diverged"), F.lit(False)).alias("passed"),
            F.sort_array(
                F.collect_list(F.when(F.col("diverged"), F.col("metric")))
            ).alias("diverged_metrics"),
        )
    )
