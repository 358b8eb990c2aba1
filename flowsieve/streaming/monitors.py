"""Monitoring jobs for the deployed detector's event stream. Events are deduplicated and never dropped as late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.alerts import (
    alert_family,
    format_log_message,
    is_actual_attack,
)
from flowsieve.functions.metrics import is_flagged, recall_with_interval
from flowsieve.operators.events import CHART_POINTS, enrich, newest_first, with_severity
from flowsieve.operators.ordering import top_n
from flowsieve.sources.tables import read_policy
from flowsieve.streaming.run import Intake, StreamRun
from flowsieve.workspace import create_small_dataframe

MAX_LATEST_EVENTS = 150


def stream_alert_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_config: Intake = Intake(),
) -> DataFrame:
    """Write the text log for analysts: six lines per alert and two per allowed flow.

    One message per event is appended to the ``alert_messages`` table, then streamed to text files in
    ``alert_log``. Both writes are exactly-once.
    """
    with StreamRun(spark, data_dir, out_dir, trigger_config) as run:
        events = run.read("detector_events").dropDuplicates(["event_id"])
        enriched = enrich(events, read_policy(spark, data_dir))
        messages = enriched.select("event_id", format_log_message().alias("message"))
        path = run.append("alert_messages", messages)
        run.append(
            "alert_log",
            spark.readStream.schema(messages.schema).parquet(path).select("message"),
            "text",
        )
    return spark.read.schema(messages.schema).parquet(path)


def stream_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_config: Intake = Intake(),
) -> DataFrame:
    """Maintain ``sensor_counters``: events, alerts, misses, false alarms and mean latency per sensor."""
    with StreamRun(spark, data_dir, out_dir, trigger_config) as run:
        counters = (
            run.read("detector_events")
            .dropDuplicates(["event_id"])
            .groupBy("sensor_id")
            .agg(
                F.count("*").alias("total"),
                F.count_if(is_flagged()).alias("alerts"),
                F.count_if(~is_flagged()).alias("allowed"),
                F.count_if(~is_flagged() & is_actual_attack()).alias("missed"),
                F.count_if(is_flagged() & ~is_actual_attack()).alias("false_alarms"),
                (F.avg("latency_us") / 1000).alias("mean_latency_ms"),
            )
        )
        table = run.upsert("sensor_counters", counters, ["sensor_id"])
    return table.read()


def stream_daily_family_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_config: Intake = Intake(),
) -> DataFrame:
    """Maintain ``daily_family_alerts``: alerts per scoring date and family, updated as late events arrive."""
    with StreamRun(spark, data_dir, out_dir, trigger_config) as run:
        counts = (
            run.read("detector_events")
            .where(is_flagged())
            .dropDuplicates(["event_id"])
            .groupBy(
                F.col("ts").cast("date").alias("event_date"),
                alert_family().alias("family"),
            )
            .agg(
                F.count("*").alias("alerts"), F.avg("p_attack").alias("mean_confidence")
            )
        )
        daily_alerts = with_severity(counts, read_policy(spark, data_dir)).select(
            "event_date", "family", "severity", "alerts", "mean_confidence"
        )
        table = run.upsert(
            "daily_family_alerts", daily_alerts, ["event_date", "family"]
        )
    return table.read()


def stream_family_recall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_config: Intake = Intake(),
) -> DataFrame:
    """Maintain ``live_family_recall``: recall per true attack family, with Wilson bounds and a below-target flag."""
    with StreamRun(spark, data_dir, out_dir, trigger_config) as run:
        recall = (
            run.read("detector_events")
            .where(is_actual_attack())
            .dropDuplicates(["event_id"])
            .groupBy(F.col("truth").alias("family"))
            .agg(
                F.count("*").alias("support"),
                F.count_if(is_flagged()).alias("detected"),
            )
            .withColumns(recall_with_interval())
        )
        table = run.upsert("live_family_recall", recall, ["family"])
    return table.read()


def stream_latest_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_config: Intake = Intake(),
) -> DataFrame:
    """Maintain ``latest_events``: the 150 most recent events, with the first 60 flagged for the chart.

    The output table is the only state. An evicted event can never re-enter it, so seen ids are not tracked.
    """
    with StreamRun(spark, data_dir, out_dir, trigger_config) as run:
        verdict = F.when(is_flagged(), "ATTACK").otherwise("NORMAL").alias("verdict")
        display_columns = (
            "event_id",
            "sensor_id",
            "flow_id",
            "ts",
            "p_attack",
            "truth",
            verdict,
        )
        events = run.read("detector_events").select(*display_columns)

        def select_latest_events(candidates: DataFrame) -> DataFrame:
            ranked = top_n(candidates.distinct(), MAX_LATEST_EVENTS, newest_first())
            return ranked.select(
                "place",
                *events.columns,
                (F.col("place") <= CHART_POINTS).alias("on_chart")
            )

        def read_latest_events() -> DataFrame:
            if run.store.has("latest_events"):
                return run.store.read_table("latest_events")
            return select_latest_events(
                create_small_dataframe(spark, [], events.schema.toDDL())
            )

        def merge_batch(batch: DataFrame) -> None:
            run.store.write_table(
                "latest_events",
                select_latest_events(
                    batch.union(read_latest_events().select(*events.columns))
                ),
            )

        run.each_batch("latest_events", events, merge_batch)
    return read_latest_events()
