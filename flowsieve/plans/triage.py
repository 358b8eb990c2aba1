"""Apply analyst triage decisions to the corpus and retrain the detector on the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import triage
from flowsieve.operators.defaults import impute_features
from flowsieve.operators.detector import Detector
from flowsieve.operators.events import with_response
from flowsieve.plans.training import build_metrics_record, publish_two_stages
from flowsieve.schema import FEATURES
from flowsieve.sources.store import Store
from flowsieve.sources.tables import (
    in_source_set,
    read_flows,
    read_policy,
    read_table,
    with_trimmed_text,
    deduplicate_by_key,
)
from flowsieve.workspace import run_concurrently, materialize, stage

RETRAINED_BUNDLE = "detector_new"


def upsert_corpus(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    """Insert any source flows missing from the stored ``corpus``, then apply the triage notes to it."""
    corpus_df = triage.init_triage_corpus(read_flows(spark, data_dir, spread=True))
    if store.has("corpus"):
        existing_df = store.read_table("corpus").select(*corpus_df.columns)
        corpus_df = existing_df.unionByName(
            corpus_df.join(existing_df, "id", "left_anti")
        )
    notes_df = read_table(spark, data_dir, "triage_notes")
    feed_df = with_trimmed_text(read_table(spark, data_dir, "flow_feed"))
    merged_df = store.write_table(
        "corpus",
        triage.apply_decisions(
            corpus_df, feed_df, materialize(triage.decisions(notes_df))
        ),
    )
    store.write_table(
        "unmatched_notes", triage.find_unmatched_notes(notes_df, merged_df)
    )
    return merged_df


def merge_triage_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert triage decisions into a stored copy of the corpus: relabel existing flows and insert labelled feed flows.

    Publishes ``corpus`` with all features, and notes that reference unknown flows as ``unmatched_notes``.
    """
    merged_df = upsert_corpus(spark, data_dir, Store(spark, out_dir))
    return merged_df.select(
        "id",
        "sensor_id",
        "source_set",
        "attack_cat",
        "label",
        "decision.note_id",
        "outcome",
    )


def publish_original_and_retrained(
    spark: SparkSession, data_dir: str, store: Store
) -> tuple[Detector, Detector, DataFrame]:
    """Publish and load both two-stage bundles: ``detector`` from source flows, ``detector_new`` from triaged flows.

    Also returns the triaged corpus. Only the new detector waits for the corpus upsert.
    """

    def retrain() -> tuple[Detector, DataFrame]:
        merged_df = upsert_corpus(spark, data_dir, store)
        return (
            publish_two_stages(
                merged_df.where(in_source_set("training")), store, RETRAINED_BUNDLE
            ),
            merged_df,
        )

    source_df = read_flows(spark, data_dir, "training")
    old_detector, (new_detector, merged_df) = run_concurrently(
        spark, lambda: publish_two_stages(source_df, store), retrain
    )
    return old_detector, new_detector, merged_df


def retrain_after_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain on the triaged corpus and score the test set with both the old and new detectors.

    Publishes ``detector``, ``detector_new`` and ``retraining_metrics``, which evaluates each at its own threshold.
    """
    store = Store(spark, out_dir)
    old_detector, new_detector, merged_df = publish_original_and_retrained(
        spark, data_dir, store
    )
    old_scores_df = old_detector.score(
        merged_df.where(in_source_set("testing"))
    ).withColumnRenamed("p_attack", "p_old")
    scores_df = materialize(
        new_detector.score(old_scores_df).selectExpr(
            "id", "label", "p_old", "p_attack AS p_new"
        )
    )
    metrics = {
        version: build_metrics_record(
            scores_df.withColumns(
                {"p_attack": F.col(f"p_{version}"), "tau": F.lit(detector.tau)}
            )
        )
        for version, detector in (("old", old_detector), ("new", new_detector))
    }
    store.write_document("retraining_metrics", metrics)
    return scores_df


def rescore_feed_after_retrain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore the historical feed with a detector retrained on triage decisions to find changed verdicts.

    Publishes ``detector`` and ``detector_new``, plus the raised and cleared flows as ``changed_verdicts``.
    """
    store = Store(spark, out_dir)
    old_detector, new_detector, _ = publish_original_and_retrained(
        spark, data_dir, store
    )

    passthrough_cols = ("flow_id", "sensor_id", "ts", "truth")
    feed_df = deduplicate_by_key(
        read_table(spark, data_dir, "flow_feed", spread_by=["flow_id"]),
        *passthrough_cols,
        *FEATURES,
    )
    scored_df = with_trimmed_text(feed_df).withColumn("own", F.struct(*FEATURES))
    for version, detector in (("old", old_detector), ("new", new_detector)):
        # Restore the original features so each detector imputes missing values with its own defaults.
        imputed_df = impute_features(
            scored_df.drop(*FEATURES).select("*", "own.*"),
            detector.preparation.defaults,
        )
        scored_df = detector.score(imputed_df).withColumns(
            {f"p_{version}": F.col("p_attack"), f"tau_{version}": F.col("tau")}
        )

    old_flag = F.expr("p_old >= tau_old")
    new_flag = F.expr("p_new >= tau_new")
    change = (
        F.when(old_flag & new_flag, "still_attack")
        .when(new_flag, "raised")
        .when(old_flag, "cleared")
        .otherwise("still_normal")
    )
    note_counts_df = (
        triage.filter_decided_notes(read_table(spark, data_dir, "triage_notes"))
        .groupBy("flow_id")
        .count()
    )
    enriched_df = with_response(scored_df, read_policy(spark, data_dir)).join(
        note_counts_df, "flow_id", "left"
    )
    verdicts_df = enriched_df.select(
        *passthrough_cols,
        F.col("count").isNotNull().alias("triaged"),
        *(
            "p_old",
            "tau_old",
            "p_new",
            "tau_new",
            change.alias("change"),
            "family",
            "severity",
            "action",
        ),
    )
    verdicts_df = stage(verdicts_df, "rescored-feed")
    store.write_table(
        "changed_verdicts", verdicts_df.where(F.col("change").isin("raised", "cleared"))
    )
    return verdicts_df
