"""Reshape flows to and from long format, so that a single aggregation covers all features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite
from flowsieve.schema import TEXT_FEATURES
from flowsieve.workspace import create_small_dataframe


def unpivot_features(
    flows: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: one row per flow and feature, with ``feature`` and ``value`` columns."""
    return flows.unpivot(list(id_columns), list(features), "feature", "value")


def to_wide_format(
    long_df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Expand each long-format row to one column per feature, with ``value`` in its own column and null elsewhere."""
    return long_df.select(
        *id_columns,
        *[
            F.when(F.col("feature") == name, F.col("value")).alias(name)
            for name in features
        ],
    )


def unpivot_finite_features(
    flows: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return unpivot_features(flows, features, id_columns).where(is_finite("value"))


def count_categorical_values(flows: DataFrame) -> DataFrame:
    """Count flows per categorical ``feature`` and non-null ``value``, in a ``flows`` column."""
    return (
        unpivot_features(flows, TEXT_FEATURES)
        .dropna()
        .groupBy("feature", "value")
        .agg(F.count("*").alias("flows"))
    )


def reindex_by_feature(
    features: Sequence[str], stats: DataFrame, join_key: str = "feature"
) -> DataFrame:
    """Return one row per feature, null-filled if missing from ``stats``, which must be unique on ``join_key``."""
    feature_names = create_small_dataframe(
        stats.sparkSession, [(name,) for name in features], f"{join_key} string"
    )
    return feature_names.join(F.broadcast(stats), join_key, "left")
