"""Extract decisions from analysts' triage notes and upsert them into the labelled corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.text import trim_whitespace
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.schema import FEATURES, NORMAL


def to_binary_label(attack_cat: Column) -> Column:
    return (attack_cat != NORMAL).cast("int")


def filter_decided_notes(notes_df: DataFrame) -> DataFrame:
    """Return the notes with a non-blank ``attack_cat``, dropping their free-text remarks."""
    trimmed_df = notes_df.select(
        "note_id",
        "flow_id",
        "decided_at",
        trim_whitespace("attack_cat").alias("attack_cat"),
    )
    return trimmed_df.where(F.col("attack_cat") != "")


def latest_decision() -> Column:
    """Return an aggregate that selects a flow's latest note by ``decided_at``, then ``note_id``."""
    return F.max(F.struct("decided_at", "note_id", "attack_cat"))


def decisions(notes_df: DataFrame) -> DataFrame:
    """Return the latest ``decision`` per flow ``id``. The max is unaffected by duplicates or arrival order."""
    return (
        filter_decided_notes(notes_df)
        .groupBy(F.col("flow_id").alias("id"))
        .agg(latest_decision().alias("decision"))
    )


def init_triage_corpus(flows_df: DataFrame) -> DataFrame:
    """Build the initial corpus from delivered flows, with no decisions applied."""
    null_decision = F.lit(None).cast(
        "struct<decided_at:timestamp_ntz,note_id:bigint,attack_cat:string>"
    )
    return flows_df.withColumns(
        {"delivered_cat": F.col("attack_cat"), "decision": null_decision}
    )


def apply_decisions(
    corpus_df: DataFrame, feed_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Upsert decisions into the corpus: relabel existing flows and insert newly labelled flows from the live feed.

    The corpus stores each flow's delivered class and current decision, and a decision only replaces an
    older one. The upsert is therefore idempotent and safe for late or out-of-order notes.
    """
    incoming_df = broadcast_if_small(
        decisions_df.withColumnRenamed("decision", "incoming")
    )
    existing_df = corpus_df.select(
        "id", "sensor_id", "source_set", *FEATURES, "delivered_cat", "decision"
    )
    matched_ids_df = existing_df.select("id").join(incoming_df, "id", "left_semi")
    inserts_df = (
        feed_df.select(
            F.col("flow_id").alias("id"),
            "sensor_id",
            F.lit("training").alias("source_set"),
            *FEATURES
        )
        .join(incoming_df, "id", "left_semi")
        .distinct()
        .join(matched_ids_df, "id", "left_anti")
    )
    attack_cat = F.coalesce("decision.attack_cat", "delivered_cat")
    outcome = (
        F.when(F.col("delivered_cat").isNull(), "inserted")
        .when(attack_cat != F.col("delivered_cat"), "updated")
        .otherwise("kept")
    )
    return (
        existing_df.unionByName(inserts_df, allowMissingColumns=True)
        .join(incoming_df, "id", "left")
        .withColumn("decision", F.greatest("decision", "incoming"))
        .withColumns(
            {
                "attack_cat": attack_cat,
                "label": to_binary_label(attack_cat),
                "outcome": outcome,
            }
        )
        .drop("incoming")
    )


def find_unmatched_notes(notes_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return the decided notes that matched no flow when they were applied to produce ``merged_df``."""
    matched_ids_df = merged_df.where(F.col("decision").isNotNull()).select(
        F.col("id").alias("flow_id")
    )
    return (
        filter_decided_notes(notes_df)
        .join(matched_ids_df, "flow_id", "left_anti")
        .distinct()
    )
