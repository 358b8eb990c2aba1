"""Exact quantiles without sorting a group or holding it in memory.

Spark's ``percentile`` collects every distinct value of a group in one task. This module instead uses a
histogram, pre-aggregated before the shuffle, to locate the bin containing each target rank. Only values
in those bins are processed further, and bins that are still too large are first narrowed with finer histograms.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.session import get_max_broadcast_bytes, get_max_task_rows
from flowsieve.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)
NARROWING_BINS = 1024
BRACKET_BYTES = 128


def magnitude_bin(value: Column) -> Column:
    """Map a finite number to an order-preserving bin whose width is about 1% of its magnitude."""
    # The offset makes the log of even the smallest double positive. The log of zero is null.
    return F.coalesce(
        F.floor(F.signum(value) * (F.log(F.abs(value)) + 750) * 100), F.lit(0)
    )


def _count_min_max_aggs(condition: Column) -> list[Column]:
    """Build count, min and max aggregates over the rows matching ``condition``."""
    row_count = F.when(condition, F.col("rows"))
    value = F.when(condition, F.col("value"))
    return [
        F.sum(row_count).alias("rows"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    ]


def _histogram(
    df: DataFrame, keys: Sequence[str], bin_expr: Column, scopes: Sequence[str] = ()
) -> DataFrame:
    """Compute each bin's row count, min, max and number of preceding rows, per group (and ``scope``)."""
    grouped = df.groupBy(*keys, bin_expr.alias("part"))
    if scopes:
        scope_aggs = [
            F.struct(F.lit(name).alias("scope"), *_count_min_max_aggs(F.col(name)))
            for name in scopes
        ]
        bin_stats = grouped.agg(F.inline(F.array(*scope_aggs))).where("rows > 0")
        keys = [*keys, "scope"]
    else:
        bin_stats = grouped.agg(*_count_min_max_aggs(F.lit(True)))
    return bin_stats.withColumn(
        "before",
        F.sum("rows").over(Window.partitionBy(*keys).orderBy("part")) - F.col("rows"),
    )


def _narrow_brackets(histogram: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    """Select the bin containing each target offset and make the offset relative to that bin's start."""
    offset = F.col("offset") - F.col("before")
    matching_bins = histogram.where((offset >= 0) & (offset < F.col("rows")))
    return matching_bins.select(
        *search_keys, offset.alias("offset"), "rows", "lo", "hi"
    )


def _join_bracket_values(
    df: DataFrame,
    brackets: DataFrame,
    keys: Sequence[str],
    num_brackets: int,
    bins: Sequence[int],
) -> DataFrame:
    """Join each bracket to the binned values within its bounds. All brackets must lie in ``bins``."""
    # Bin IDs come from a small, fixed range, so pre-filtering on them is much cheaper than probing the join.
    candidates = df.where(f"bin IN ({', '.join(f'{bin_id}L' for bin_id in bins)})")
    if num_brackets * BRACKET_BYTES <= get_max_broadcast_bytes(df.sparkSession):
        brackets = F.broadcast(brackets)
    else:
        candidates = candidates.groupBy(*keys, "bin", "value").agg(
            F.count("*").alias("rows")
        )
    return candidates.join(brackets.drop("rows"), [*keys, "bin"]).where(
        "value BETWEEN lo AND hi"
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Column,
    bin_fn: Callable[[Column], Column] = magnitude_bin,
    scopes: Sequence[str] = (),
) -> DataFrame:
    """Find order statistics of the non-null column ``value`` in each group.

    ``ranks`` is an array of zero-based positions and may reference the keys and the group size
    ``n``. Returns the keys, ``n``, ``rank`` and ``value``.

    ``scopes`` names boolean columns that define possibly overlapping subsets of rows. Each group is then
    searched per subset using shared scans, and the ``scope`` output column identifies the subset.
    """
    value = F.col("value")
    lo = F.col("lo")
    hi = F.col("hi")
    binned_df = df.select(
        *keys, *scopes, "value", bin_fn(value).alias("bin"), F.lit(1).alias("rows")
    )
    histogram = _histogram(binned_df, keys, F.col("bin"), scopes)
    if scopes:
        scope = F.explode(F.array(*[F.when(F.col(name), name) for name in scopes]))
        binned_df = binned_df.withColumn("scope", scope).dropna(subset="scope")
        keys = [*keys, "scope"]
    search_keys = [*keys, "bin", "n", "rank"]
    targets_df = (
        histogram.withColumn("n", F.sum("rows").over(Window.partitionBy(*keys)))
        .withColumn("rank", F.explode(F.array_distinct(ranks)))
        .withColumns({"bin": F.col("part"), "offset": F.col("rank")})
    )

    # A bracket is resolved when its target rank falls on either bound or it holds a single distinct value.
    resolved_value = F.when((lo == hi) | (F.col("offset") == 0), lo).when(
        F.col("offset") == F.col("rows") - 1, hi
    )
    width = hi.cast("double") - lo.cast("double")
    sub_bin = F.coalesce(
        F.floor(F.try_divide(value.cast("double") - lo, width) * NARROWING_BINS),
        F.lit(0),
    )
    brackets = _narrow_brackets(targets_df, search_keys)
    resolved_dfs = []
    while True:
        brackets = materialize(brackets)
        resolved_dfs.append(brackets.where(resolved_value.isNotNull()))
        unresolved_df = brackets.where(resolved_value.isNull())
        splittable_rows = F.when(width > 0, F.col("rows"))
        num_brackets, max_rows, bins = unresolved_df.agg(
            F.count("*"), F.max(splittable_rows), F.collect_set("bin")
        ).first()
        if not num_brackets:
            break
        candidates = _join_bracket_values(
            binned_df, unresolved_df, keys, num_brackets, bins
        )
        if (max_rows or 0) <= get_max_task_rows(df.sparkSession):
            resolved_dfs.append(
                _narrow_brackets(
                    _histogram(candidates, [*search_keys, "offset"], value), search_keys
                )
            )
            break
        brackets = _narrow_brackets(
            _histogram(candidates, [*search_keys, "offset"], sub_bin), search_keys
        )
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        *keys, "n", "rank", resolved_value.alias("value")
    )


def _quantile_position(probability: float) -> Column:
    return (F.col("n") - 1) * probability


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    scopes: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group (and ``scope``) with its size ``n`` and the values ``quantile`` needs for ``probabilities``."""
    ranks = F.array(
        *[
            round_fn(_quantile_position(p))
            for p in probabilities
            for round_fn in (F.floor, F.ceil)
        ]
    )
    rank_values = values_at_ranks(df, keys, ranks, scopes=scopes)
    keys = [*keys, "scope"] if scopes else keys
    return rank_values.groupBy(*keys, "n").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at_rank")
    )


def quantile(
    probability: float, scale_fn: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Compute a linearly interpolated quantile from a row of ``order_statistics``.

    A non-decreasing ``scale_fn`` gives the quantile of the transformed values, so the same order
    statistics can be reused across scales.
    """
    position = _quantile_position(probability)
    lower, upper = (
        scale_fn(F.col("at_rank")[round_fn(position)]) for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
