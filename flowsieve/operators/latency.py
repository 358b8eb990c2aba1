"""Latency and throughput metrics from a log of scoring calls with ``cores``, ``batch_size`` and ``elapsed_s``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite
from flowsieve.operators.quantiles import order_statistics, quantile
from flowsieve.workspace import create_small_dataframe

MICROS_PER_SECOND = 1_000_000

# Line rate means under 100 microseconds per flow; the headline metrics are measured at this batch size.
LINE_RATE_US = 100
HEADLINE_BATCH_SIZE = 10_000

# Batch size -> (scale factor from seconds per call to the histogram's unit, number of bins).
HISTOGRAM_SPECS = {100: (10_000, 25), 1: (1_000, 30)}


def filter_completed_calls(calls_df: DataFrame) -> DataFrame:
    """Keep calls with a positive, finite duration. Failed calls have no duration, and clock faults report 0."""
    return calls_df.where((F.col("elapsed_s") > 0) & is_finite("elapsed_s"))


def aggregate_latency(calls_df: DataFrame) -> DataFrame:
    """Compute per-flow latency, throughput and line-rate checks by core count and batch size."""
    keys = ["cores", "batch_size"]
    latency_df = filter_completed_calls(calls_df).withColumn(
        "value", F.col("elapsed_s") * MICROS_PER_SECOND / F.col("batch_size")
    )
    totals_df = latency_df.groupBy(*keys).agg(
        F.sum("elapsed_s").alias("total_s"), F.avg("value").alias("us_per_flow_mean")
    )
    num_flows = F.col("n") * F.col("batch_size")
    median = quantile(0.5)
    return totals_df.join(order_statistics(latency_df, keys, [0.5, 0.95]), keys).select(
        *keys,
        F.col("n").alias("calls"),
        num_flows.alias("flows"),
        "total_s",
        "us_per_flow_mean",
        median.alias("us_per_flow_p50"),
        quantile(0.95).alias("us_per_flow_p95"),
        (num_flows / F.col("total_s")).alias("flows_per_s"),
        (MICROS_PER_SECOND / median).alias("median_flows_per_s"),
        (F.col("us_per_flow_mean") < LINE_RATE_US).alias("mean_gate"),
        (median < LINE_RATE_US).alias("median_gate"),
    )


def get_headline_performance(calls_df: DataFrame) -> dict[str, float | None]:
    """Return median per-flow ``latency_us`` and ``flows_per_s`` at ``HEADLINE_BATCH_SIZE`` and the highest core count."""
    headline_df = (
        filter_completed_calls(calls_df)
        .where(F.col("batch_size") == HEADLINE_BATCH_SIZE)
        .withColumnRenamed("elapsed_s", "value")
    )
    median_s = (
        order_statistics(headline_df, ["cores"], [0.5])
        .agg(F.max_by(quantile(0.5), "cores"))
        .first()[0]
    )
    if median_s is None:
        return {"latency_us": None, "flows_per_s": None}
    return {
        "latency_us": median_s * (MICROS_PER_SECOND / HEADLINE_BATCH_SIZE),
        "flows_per_s": HEADLINE_BATCH_SIZE / median_s,
    }


def single_core_histograms(calls_df: DataFrame) -> DataFrame:
    """Build equal-width latency histograms for micro-batches (microseconds per flow) and single flows (milliseconds)."""
    batch_size, value, lo, hi, num_bins = map(
        F.col, ("batch_size", "value", "lo", "hi", "bins")
    )
    scale_factor = F.coalesce(
        *[
            F.when(batch_size == size, scale)
            for size, (scale, _) in HISTOGRAM_SPECS.items()
        ]
    )
    latency_df = (
        filter_completed_calls(calls_df)
        .where((F.col("cores") == 1) & batch_size.isin(*HISTOGRAM_SPECS))
        .select("batch_size", (F.col("elapsed_s") * scale_factor).alias("value"))
    )
    ranges = [
        (
            size,
            HISTOGRAM_SPECS[size][1],
            *(
                (min_value, max_value)
                if min_value < max_value
                else (min_value - 0.5, max_value + 0.5)
            ),
        )
        for size, min_value, max_value in latency_df.groupBy("batch_size")
        .agg(F.min(value), F.max(value))
        .collect()
    ]
    # One row per histogram.
    ranges_df = create_small_dataframe(
        calls_df.sparkSession, ranges, "batch_size int, bins int, lo double, hi double"
    )

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == num_bins, hi).otherwise(
            lo + index * (hi - lo) / num_bins
        )

    # Floating-point division can put a boundary value one bin off, so correct it against the bin edges.
    approx_bin = F.floor((value - lo) / (hi - lo) * num_bins)
    exact_bin = (
        F.when(value < get_bin_edge(approx_bin), approx_bin - 1)
        .when(value >= get_bin_edge(approx_bin + 1), approx_bin + 1)
        .otherwise(approx_bin)
    )
    counts_df = (
        latency_df.join(F.broadcast(ranges_df), "batch_size")
        .groupBy(
            "batch_size", F.least(exact_bin, num_bins - 1).cast("int").alias("bin_no")
        )
        .count()
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), num_bins - 1))
    )
    return all_bins_df.join(counts_df, ["batch_size", "bin_no"], "left").select(
        "batch_size",
        "bin_no",
        get_bin_edge(F.col("bin_no")).alias("bin_lo"),
        get_bin_edge(F.col("bin_no") + 1).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).alias("calls"),
    )


def throughput(batches_df: DataFrame) -> DataFrame:
    """Compute latency and throughput by ``mode`` and ``batch_size`` from a small set of ``elapsed_s`` batch timings."""
    median, p95 = (F.percentile("elapsed_s", fraction) for fraction in (0.5, 0.95))
    us_per_flow = median * MICROS_PER_SECOND / F.col("batch_size")
    return batches_df.groupBy("mode", "batch_size").agg(
        F.lit(batches_df.sparkSession.sparkContext.defaultParallelism).alias("cores"),
        F.count("*").alias("batches"),
        F.sum("batch_size").alias("flows"),
        (1000 * median).alias("latency_ms_p50"),
        (1000 * p95).alias("latency_ms_p95"),
        us_per_flow.alias("us_per_flow"),
        (F.col("batch_size") / median).alias("flows_per_s"),
        (us_per_flow < LINE_RATE_US).alias("line_rate_met"),
    )
