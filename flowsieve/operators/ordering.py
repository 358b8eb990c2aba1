"""Running totals and ranks over groups that are too large for one task to sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.workspace import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, Column],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add each measure's running total, including the current row, and its group total as ``<name>_overall``.

    Equivalent to a cumulative window partitioned by ``keys``, but avoids sending a whole group to one
    task. The sort order is split into slices, and each slice is summed independently, starting from a
    carry row that holds the totals of all preceding slices.

    ``order_by`` must be unique within a group. ``slice_by`` must be non-decreasing in that order and
    should produce evenly sized slices. If omitted, the rows are range-partitioned, which handles any
    distribution but costs a second shuffle.
    """
    if slice_by is None:
        sliced_df = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
    else:
        sliced_df = df.withColumn("_slice", slice_by)
    sliced_df = sliced_df.withColumns(measures)

    # This window processes only one row per slice.
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    carry_df = subtotals_df.select(
        *keys,
        "_slice",
        F.lit(True).alias("_carry"),
        *[F.sum(name).over(preceding_window).alias(name) for name in measures],
        *[F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures],
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_last("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_cols = [*measures, *(f"{name}_overall" for name in measures)]
    return (
        sliced_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in total_cols})
        .where(F.col("_carry").isNull())
        .drop("_slice", "_carry")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must be unique across rows."""
    return with_running_totals(df, [], order_by, {output_col: F.lit(1)}, slice_by).drop(
        f"{output_col}_overall"
    )


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
