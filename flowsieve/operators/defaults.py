"""Fit a default value for each feature, and impute missing values in flows before scoring."""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import collection_literal, not_below_zero
from flowsieve.operators.cells import (
    unpivot_finite_features,
    reindex_by_feature,
    count_categorical_values,
)
from flowsieve.operators.quantiles import order_statistics, quantile
from flowsieve.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES


def most_frequent_value(count_column: str) -> Column:
    """Return an aggregate expression for the most frequent ``value``, breaking ties by the lowest value."""
    return F.min_by("value", F.struct(-F.col(count_column), "value")).alias(
        "text_default"
    )


def compute_default_values(train_df: DataFrame) -> DataFrame:
    """Compute imputation defaults: the mode for categorical features and the median for numeric features."""
    medians = order_statistics(
        unpivot_finite_features(train_df, NUMERIC_FEATURES), ["feature"], [0.5]
    )
    numeric_defaults = medians.select(
        "feature", "n", quantile(0.5).alias("number_default")
    )
    text_defaults = (
        count_categorical_values(train_df)
        .groupBy("feature")
        .agg(F.sum("flows").alias("n"), most_frequent_value("flows"))
    )
    return reindex_by_feature(
        FEATURES, text_defaults.unionByName(numeric_defaults, allowMissingColumns=True)
    ).fillna(0, ["n"])


def fit_defaults(train_df: DataFrame) -> dict[str, str | float | None]:
    """Collect the result of ``compute_default_values`` into a dict keyed by feature name."""
    rows = compute_default_values(train_df).collect()
    return {
        row.feature: (
            row.text_default if row.feature in TEXT_FEATURES else row.number_default
        )
        for row in rows
    }


def expand_and_impute(df: DataFrame, defaults: Mapping) -> DataFrame:
    """Expand the ``texts`` and ``numbers`` arrays of the input rows into the 42 feature columns.

    Null elements are imputed with defaults, then negative numbers are clipped to 0. Null arrays yield null features.
    """

    def impute_array(column: str, features: Sequence[str], element_type: str) -> Column:
        fill_values = collection_literal(
            [defaults[name] for name in features], f"array<{element_type}>"
        )
        return F.zip_with(
            column, fill_values, lambda value, default: F.coalesce(value, default)
        )

    numbers = F.transform(
        impute_array("numbers", NUMERIC_FEATURES, "double"), not_below_zero
    )
    imputed = df.withColumns(
        {"texts": impute_array("texts", TEXT_FEATURES, "string"), "numbers": numbers}
    )
    feature_exprs = {name: f"texts[{i}]" for i, name in enumerate(TEXT_FEATURES)}
    feature_exprs |= {name: f"numbers[{i}]" for i, name in enumerate(NUMERIC_FEATURES)}
    return imputed.selectExpr(
        "* EXCEPT (texts, numbers)",
        *[f"{feature_exprs[name]} AS {name}" for name in FEATURES],
    )


def impute_features(flows: DataFrame, defaults: Mapping) -> DataFrame:
    """Replace null, NaN and infinite feature values in typed flows with their defaults."""
    fill_values = {
        name: defaults[name] for name in FEATURES if defaults[name] is not None
    }
    cleaned = flows.replace([inf, -inf], None, list(NUMERIC_FEATURES))
    return cleaned.fillna(fill_values) if fill_values else cleaned
