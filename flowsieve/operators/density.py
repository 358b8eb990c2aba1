"""Gaussian kernel density estimation (KDE) of the volume features per label, over all flows.

Values are first grouped into bins much narrower than the bandwidth, each represented by its mean.
The kernel is then evaluated once per bin and nearby grid point rather than once per flow.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import clipped_log1p
from flowsieve.operators.cells import unpivot_finite_features
from flowsieve.schema import VOLUME_FEATURES
from flowsieve.workspace import materialize

GRID_POINTS = 200
BANDWIDTH_FACTOR = 0.8

# These two settings keep the binning and kernel truncation error below 0.1% of a curve's peak.
BINS_PER_BANDWIDTH = 64
KERNEL_RADIUS_BANDWIDTHS = 9

CURVE_KEYS = ["feature", "scale", "label"]


def compute_density_curves(
    flows: DataFrame, features: Sequence[str] = VOLUME_FEATURES
) -> DataFrame:
    """Estimate the density at 200 points from minimum to maximum, per feature, scale ('raw' or 'log') and label."""
    value, lo, hi, bandwidth, point_index = map(
        F.col, ("value", "lo", "hi", "bandwidth", "point_no")
    )
    long_df = (
        unpivot_finite_features(flows, features, ["label"])
        .select(
            "feature", "label", value.alias("raw"), clipped_log1p(value).alias("log")
        )
        .unpivot(["feature", "label"], ["raw", "log"], "scale", "value")
    )
    scott_bandwidth = F.pow(F.count("*"), -0.2) * F.stddev_samp(value)
    # One row per curve: two scales and two labels per feature.
    curve_stats = materialize(
        long_df.groupBy(*CURVE_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
            (BANDWIDTH_FACTOR * scott_bandwidth).alias("bandwidth"),
        )
        .where(lo < hi)
    )
    bins = (
        long_df.join(F.broadcast(curve_stats), CURVE_KEYS)
        .groupBy(
            *curve_stats.columns, F.floor((value - lo) / bandwidth * BINS_PER_BANDWIDTH)
        )
        .agg(F.count("*").alias("flows"), F.avg(value - lo).alias("from_lo"))
    )

    last_index = GRID_POINTS - 1
    step = (hi - lo) / last_index
    radius = KERNEL_RADIUS_BANDWIDTHS * bandwidth
    nearby_points = F.sequence(
        F.greatest(F.floor((F.col("from_lo") - radius) / step), F.lit(0)).cast("int"),
        F.least(F.ceil((F.col("from_lo") + radius) / step), F.lit(last_index)).cast(
            "int"
        ),
    )
    distance = (point_index * step - F.col("from_lo")) / bandwidth
    contributions = bins.withColumn("point_no", F.explode(nearby_points)).select(
        *curve_stats.columns,
        "point_no",
        (F.col("flows") * F.exp(-distance * distance / 2)).alias("mass"),
    )
    grid = curve_stats.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(last_index))).alias("point_no"),
        F.lit(0.0).alias("mass"),
    )
    kernel_sums = (
        contributions.unionByName(grid)
        .groupBy(*curve_stats.columns, "point_no")
        .agg(F.sum("mass").alias("mass"))
    )
    return kernel_sums.select(
        *CURVE_KEYS,
        "point_no",
        F.when(point_index == last_index, hi)
        .otherwise(lo + point_index * step)
        .alias("x"),
        "n",
        "bandwidth",
        (F.col("mass") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))).alias(
            "density"
        ),
    )
