"""Jobs that build the analyst dashboard datasets. All jobs deduplicate redelivered events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.alerts import format_log_message, is_actual_attack
from flowsieve.functions.metrics import COUNT_COLUMNS, acceptance_gates, is_flagged
from flowsieve.operators import events
from flowsieve.operators.detector import TOP_FEATURES, Detector
from flowsieve.operators.evaluation import (
    compute_metrics_with_auc,
    multiclass_report,
    recall_by_family,
)
from flowsieve.operators.latency import get_headline_performance
from flowsieve.operators.sampling import quota_sample
from flowsieve.plans.training import load_or_train_detector
from flowsieve.schema import FEATURES, TEXT_FEATURES
from flowsieve.sources.store import Store
from flowsieve.sources.tables import (
    read_events,
    read_flows,
    read_predictions_with_threshold,
    read_policy,
    read_runs,
    read_table,
)
from flowsieve.workspace import run_concurrently, materialize, records


def publish_telemetry(
    data_dir: str, store: Store, performance: dict, detector: Detector | None
) -> DataFrame:
    """Publish ``telemetry`` from the runs and predictions in ``data_dir``, and return a summary row per champion."""
    spark = store.spark
    predictions = read_predictions_with_threshold(spark, data_dir, "test")
    runs = read_runs(spark, data_dir).select("run_id", "model_name", "is_champion")
    champion_predictions = predictions.join(
        runs.where("is_champion"), "run_id", "left_semi"
    )
    run_metrics, family_recall = run_concurrently(
        spark,
        lambda: materialize(
            compute_metrics_with_auc(predictions, ["run_id"]).join(runs, "run_id")
        ),
        lambda: records(
            recall_by_family(champion_predictions, ["run_id"]).orderBy(
                "run_id", "family"
            ),
            "families",
            decimals=6,
        ),
    )
    attack_count = F.col("tp") + F.col("fn")
    normal_count = F.col("fp") + F.col("tn")
    gates = acceptance_gates()
    summary = run_metrics.where("is_champion").select(
        *("run_id", "model_name", "tau"),
        (attack_count + normal_count).alias("total_flows"),
        attack_count.alias("test_attacks"),
        normal_count.alias("test_normal"),
        *(*COUNT_COLUMNS, "accuracy", "recall", "f1", "fpr"),
        *[gates[name].alias(name) for name in ("recall_ok", "fpr_ok")],
        *[
            F.lit(value).cast("double").alias(name)
            for name, value in performance.items()
        ],
    )
    run_records = records(
        run_metrics.withColumn("specificity", 1 - F.col("fpr")).orderBy("run_id"),
        "runs",
        decimals=6,
    )
    snapshot = {
        "champions": records(summary, "champions", decimals=6),
        "families": family_recall,
        "models": run_records,
    }
    if detector:
        top_features = detector.ranked_features().orderBy("place").limit(TOP_FEATURES)
        snapshot["features"] = records(top_features, "features", decimals=6)
    store.write_document("telemetry", snapshot)
    return summary


def telemetry_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Summarize the champion model: flow counts, test metrics, acceptance gates, latency and throughput.

    Publishes the summary as ``telemetry``, with the champion's recall per family and every run's test metrics.
    If ``model_dir`` is set, the snapshot also lists the published detector's 15 most important features.
    """
    performance = get_headline_performance(read_table(spark, data_dir, "scoring_calls"))
    detector = Detector.load(Store(spark, model_dir)) if model_dir else None
    return publish_telemetry(data_dir, Store(spark, out_dir), performance, detector)


def inspector_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the median-score event as a representative example for each of the four flow inspector presets."""
    scored_events = read_events(
        spark, data_dir, "flow_id", "truth", "p_attack", *TEXT_FEATURES
    )
    return events.select_preset_examples(scored_events, "event_id").select(
        "preset",
        "candidates",
        "fallback",
        "event_id",
        "flow_id",
        "truth",
        "p_attack",
        "signature",
    )


def inspector_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the testing set and return the median-score flow for each preset, with all its features.

    Analysts load and edit these flows in the inspector. Publishes them as ``inspector_flows``, and
    the form's default values and categorical options as ``inspector_defaults`` and
    ``inspector_choices``.
    """
    store = Store(spark, out_dir)
    detector = load_or_train_detector(spark, data_dir, store, model_dir)
    testing_flows = read_flows(spark, data_dir, "testing", spread=True)
    scores = detector.score(testing_flows).selectExpr(
        "id", "attack_cat AS truth", "p_attack", *TEXT_FEATURES
    )
    preset_columns = ("preset", "candidates", "fallback", "id", "truth", "p_attack")
    # Small enough to broadcast: one row per preset.
    examples = F.broadcast(
        events.select_preset_examples(materialize(scores), "id").select(*preset_columns)
    )
    preset_flows = materialize(
        testing_flows.join(examples, "id").select(*preset_columns, *FEATURES)
    )
    store.write_json("inspector_flows", preset_flows, decimals=None)
    store.write_json(
        "inspector_choices", detector.preparation.vocabulary.select("feature", "value")
    )
    store.write_document("inspector_defaults", detector.preparation.defaults)
    return preset_flows


def alert_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the review set so that analysts can preview a new model's log messages.

    Publishes the messages as the text output ``alert_drill``, preserving the set's shuffled order.
    """
    store = Store(spark, out_dir)
    detector = load_or_train_detector(spark, data_dir, store, model_dir)
    review_set = quota_sample(read_flows(spark, data_dir, "testing"))
    scored_flows = detector.score(
        review_set.withColumnsRenamed({"id": "flow_id", "attack_cat": "truth"})
    )
    enriched = events.enrich(
        scored_flows.withColumn("ts", F.localtimestamp()), read_policy(spark, data_dir)
    )
    output_columns = (
        "place",
        "flow_id",
        "truth",
        "p_attack",
        "tau",
        "verdict",
        "family",
        "outcome",
    )
    log_entries = materialize(
        enriched.select(*output_columns, format_log_message().alias("message"))
    )
    store.write_text(
        "alert_drill",
        log_entries.coalesce(1).sortWithinPartitions("place").select("message"),
    )
    return log_entries


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's verdict, family, severity, action, confidence and outcome from its raw score."""
    scored_events = read_events(
        spark, data_dir, "p_attack", "tau", "family_guess", "truth"
    )
    return events.enrich(scored_events, read_policy(spark, data_dir)).select(
        "event_id",
        "verdict",
        "family",
        "severity",
        "action",
        "confidence",
        "outcome",
        "family_match",
    )


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's events by category: normal, its top four attack families and other attacks."""
    scored_events = read_events(
        spark, data_dir, "sensor_id", "p_attack", "tau", "family_guess"
    )
    return events.traffic_breakdown(scored_events, "sensor_id")


def running_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative dashboard counters as of each event, for incident review."""
    return events.compute_running_counters(
        read_events(spark, data_dir, "ts", "p_attack", "tau", "truth", "latency_us")
    )


def recent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest 60 scores for its threat chart."""
    latest = events.get_latest_per_sensor(
        read_events(spark, data_dir, "sensor_id", "flow_id", "ts", "p_attack", "tau")
    )
    is_alert = is_flagged().alias("is_alert")
    return latest.select(
        "sensor_id", "place", "event_id", "flow_id", "ts", "p_attack", "tau", is_alert
    )


def family_guess_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed family classifier on known attacks: recall, F1 and top misclassification per family."""
    predictions = read_events(
        spark, data_dir, "truth", "family_guess"
    ).withColumnRenamed("family_guess", "guess")
    return multiclass_report(
        predictions.where(is_actual_attack() & F.col("guess").isNotNull())
    )
