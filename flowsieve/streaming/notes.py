"""Streaming jobs over analyst triage notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators.triage import (
    filter_decided_notes,
    to_binary_label,
    latest_decision,
)
from flowsieve.streaming.run import Intake, StreamRun

# The table has one row per triaged flow, so avoid rewriting it on every micro-batch once it is large.
BATCHES_PER_MERGE = 20


def stream_triage_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_config: Intake = Intake(),
) -> DataFrame:
    """Upsert each flow's latest decision into ``triage_decisions``. Late notes never overwrite newer ones."""
    with StreamRun(spark, data_dir, out_dir, trigger_config) as run:
        latest_per_flow = (
            filter_decided_notes(run.read("triage_notes"))
            .dropDuplicates(["note_id"])
            .groupBy("flow_id")
            .agg(latest_decision().alias("latest"), F.count("*").alias("decisions"))
        )
        decisions = latest_per_flow.select(
            *("flow_id", "latest.note_id", "latest.decided_at", "latest.attack_cat"),
            to_binary_label(F.col("latest.attack_cat")).alias("label"),
            "decisions",
        )
        table = run.upsert(
            "triage_decisions", decisions, ["flow_id"], BATCHES_PER_MERGE
        )
    table.merge()
    return table.read()
