"""Readers for the input tables, stored in one directory as ``<name>.parquet`` (a file or a directory)."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.metrics import has_score
from flowsieve.functions.text import trim_whitespace
from flowsieve.schema import TABLE_SCHEMAS, TEXT_FEATURES
from flowsieve.session import get_max_broadcast_bytes, configure_codegen
from flowsieve.sources.files import Location

SMALL_INPUT_BYTES_PER_CORE = 8 << 20


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: Iterable[str] = ()
) -> DataFrame:
    """Read a table with its declared schema.

    Jobs with expensive per-row work pass the table's key as ``spread_by``: a table too small to give
    every core an input split is then repartitioned across all cores. Large tables are never repartitioned.
    """
    configure_codegen(spark)
    location = table_location(spark, data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(location.uri)
    num_cores = spark.sparkContext.defaultParallelism
    if spread_by and location.size() < num_cores * SMALL_INPUT_BYTES_PER_CORE:
        return df.repartition(num_cores, *spread_by)
    return df


def read_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table, adding a broadcast hint if its files are small enough."""
    df = read_table(spark, data_dir, name)
    estimated_uncompressed_bytes = 10 * table_location(spark, data_dir, name).size()
    return (
        F.broadcast(df)
        if estimated_uncompressed_bytes <= get_max_broadcast_bytes(spark)
        else df
    )


def with_trimmed_text(flows: DataFrame) -> DataFrame:
    """Trim whitespace from the text features and, if present, ``attack_cat``."""
    return flows.withColumns(
        {
            name: trim_whitespace(name)
            for name in (*TEXT_FEATURES, "attack_cat")
            if name in flows.columns
        }
    )


def in_source_set(source_set: str) -> Column:
    """Return a predicate matching flows in the source dataset's 'training' or 'testing' split."""
    return F.col("source_set") == source_set


def read_flows(
    spark: SparkSession,
    data_dir: str,
    source_set: str | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read the labelled flows with trimmed text, optionally filtered to the 'training' or 'testing' split."""
    flows = read_table(spark, data_dir, "flows", ["id"] if spread else ())
    return with_trimmed_text(
        flows.where(in_source_set(source_set)) if source_set else flows
    )


def require_columns(
    spark: SparkSession, data_dir: str, name: str, columns: Iterable[str]
) -> None:
    """Raise if the stored table is missing columns, which a declared schema would silently read as nulls."""
    stored_columns = spark.read.parquet(
        table_location(spark, data_dir, name).uri
    ).columns
    if missing := [column for column in columns if column not in stored_columns]:
        raise ValueError(f"Table {name} lacks the columns {', '.join(missing)}.")


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select the key and the given columns, one row per key, from a table with at-least-once delivery.

    Redelivered rows are exact duplicates, so a hash aggregate over just these columns removes them,
    mostly before the shuffle.
    """
    return df.select(key, *columns).distinct()


def read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``event_id`` and the given columns of the detector events, deduplicated."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "detector_events"), "event_id", *columns
    )


def read_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dimension(spark, data_dir, "response_policy")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dimension(spark, data_dir, "model_runs")


def read_predictions(
    spark: SparkSession, data_dir: str, fold: str | None = None
) -> DataFrame:
    predictions = read_table(spark, data_dir, "predictions")
    return predictions.where(F.col("fold") == fold) if fold else predictions


def read_scored_predictions(
    spark: SparkSession, data_dir: str, fold: str | None = None
) -> DataFrame:
    """Read the predictions that have a score."""
    return read_predictions(spark, data_dir, fold).where(has_score())


def read_predictions_with_threshold(
    spark: SparkSession, data_dir: str, fold: str | None = None
) -> DataFrame:
    """Read scored predictions joined to their run's threshold, dropping those with no matching run."""
    return read_scored_predictions(spark, data_dir, fold).join(
        read_runs(spark, data_dir).select("run_id", "tau"), "run_id"
    )
