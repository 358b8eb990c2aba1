"""Data profiling and quality checks for the labelled corpus, run before training."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import correlation, profile
from flowsieve.operators.density import compute_density_curves
from flowsieve.schema import FEATURES, NUMERIC_FEATURES, TARGETS, TEXT_FEATURES
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_flows, require_columns
from flowsieve.workspace import run_concurrently, records

log = logging.getLogger(__name__)


def publish_profile(flows: DataFrame, store: Store) -> DataFrame:
    """Publish integrity counts, skewness and the strongest correlations as ``profile``, and return the counts.

    The summary lists only the largest classes and source sets; the ``profile_counts`` table contains all of them.
    """
    integrity, skew, top_correlations = run_concurrently(
        flows.sparkSession,
        lambda: store.write_table("profile_counts", profile.integrity_profile(flows)),
        lambda: records(profile.compute_skewness_stats(flows), "features"),
        lambda: records(correlation.spearman(flows).strongest(), "correlations"),
    )
    summary = {
        "text_features": len(TEXT_FEATURES),
        "numeric_features": len(NUMERIC_FEATURES),
    }
    for metric, item, value in sorted(
        profile.top_items_per_group(integrity, "metric", "item", "value").collect()
    ):
        if metric in profile.ITEMISED_METRICS:
            summary.setdefault(metric, {})[item] = value
        else:
            summary[metric] = value
    store.write_document(
        "profile",
        summary | {"volume_skew": skew, "strongest_correlations": top_correlations},
    )
    if not summary["integrity_passed"]:
        log.warning(
            "Integrity check failed: %(null_cells)d missing and %(inf_cells)d infinite cells.",
            summary,
        )
    return integrity


def profile_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rows, missing values, duplicates, label conflicts and flows per class, and publish a summary.

    Missing columns fail the job. Missing or infinite values fail the integrity check, which is
    reported without failing the job.
    """
    require_columns(spark, data_dir, "flows", (*FEATURES, *TARGETS))
    return publish_profile(read_flows(spark, data_dir), Store(spark, out_dir))


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, infinite and negative values per feature, and flag constant features."""
    return profile.quality_by_feature(read_flows(spark, data_dir, spread=True))


def sensor_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicates and label conflicts per sensor."""
    return profile.integrity_by_sensor(read_flows(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality and the duplicate flow rate, shuffling only sketches."""
    return profile.estimate_distinct(read_flows(spark, data_dir, spread=True))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label and class distributions, overall and per source set."""
    return profile.class_shares(read_flows(spark, data_dir))


def volume_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each volume feature before and after a log transform."""
    return profile.compute_skewness_stats(read_flows(spark, data_dir))


def top_protocols_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten protocols' shares of normal and attack traffic, and the combined share of the rest."""
    return profile.protocol_shares(read_flows(spark, data_dir))


def attack_only_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List protocols that appear only in attack traffic and therefore leak the label."""
    return profile.find_attack_only_protocols(read_flows(spark, data_dir))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pairwise Spearman correlations among the numeric features and the label."""
    return correlation.spearman(read_flows(spark, data_dir, spread=True)).pairs()


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise Spearman correlations to within 0.02, for use when exact ranking is too expensive."""
    estimate = correlation.estimate_spearman(read_flows(spark, data_dir, spread=True))
    return estimate.pairs().select("feature_a", "feature_b", "n", "rho")


def strongest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most correlated pairs and the eight features most correlated with the label."""
    return correlation.spearman(read_flows(spark, data_dir, spread=True)).strongest()


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the numeric features by rank correlation to identify redundant groups."""
    return correlation.spearman(read_flows(spark, data_dir, spread=True)).clusters()


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume feature densities for normal and attack flows, on raw and log scales."""
    return compute_density_curves(read_flows(spark, data_dir))
