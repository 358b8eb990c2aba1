"""Scoring latency and throughput, from service logs and from benchmarks on the current cluster."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import latency
from flowsieve.operators.detector import Detector
from flowsieve.operators.sampling import with_random_rank
from flowsieve.plans.training import load_or_train_detector
from flowsieve.sources.store import Store
from flowsieve.sources.tables import (
    read_events,
    read_flows,
    read_table,
    table_location,
    with_trimmed_text,
)
from flowsieve.streaming.run import Intake, StreamRun
from flowsieve.workspace import (
    create_temp_path,
    materialize,
    records,
    create_small_dataframe,
)

BATCH_SIZES = (1, 10, 100, 1_000, 10_000)
BATCHES_PER_SIZE = 5

# The relative rank error of percentile_approx is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def latency_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the service's timing log by core count and batch size, and check it against the line-rate limit.

    Publishes the table as ``latency`` and the pass/fail results as ``latency_gates``.
    """
    store = Store(spark, out_dir)
    report = materialize(
        latency.aggregate_latency(read_table(spark, data_dir, "scoring_calls"))
    )
    store.write_csv("latency", report, ["cores", "batch_size"], decimals=3)
    settings = records(
        report.orderBy("cores", "batch_size"),
        "pairs of cores and batch size",
        decimals=3,
    )
    store.write_document(
        "latency_gates",
        {"limit_us_per_flow": latency.LINE_RATE_US, "settings": settings},
    )
    return report


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-core latency histograms for batch sizes 1 and 100."""
    return latency.single_core_histograms(read_table(spark, data_dir, "scoring_calls"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and 95th-percentile latency from mergeable sketches."""
    timed_events = read_events(spark, data_dir, "sensor_id", "latency_us").where(
        F.col("latency_us").isNotNull()
    )
    percentiles = F.percentile_approx("latency_us", [0.5, 0.95], SKETCH_ACCURACY)
    return timed_events.groupBy("sensor_id").agg(
        F.count("*").alias("n"),
        F.avg("latency_us").alias("mean_us"),
        percentiles[0].alias("p50_us"),
        percentiles[1].alias("p95_us"),
    )


def _score_flows(detector: Detector, flows: DataFrame) -> DataFrame:
    return detector.score(flows).select("id", "p_attack", "tau", "family_guess")


def _write_batches(flows: DataFrame, count: int, sizes: Sequence[int]) -> str:
    """Write one file per entry in ``sizes``, cycling through the shuffled flows, and return the new data directory."""
    spark = flows.sparkSession
    offsets = [sum(sizes[:i]) for i in range(len(sizes))]
    conditions = [
        F.pmod(F.col("place") - 1 - offset, F.lit(count)) < size
        for offset, size in zip(offsets, sizes)
    ]
    batch_id = F.explode(
        F.array_compact(
            F.array(*[F.when(in_batch, i) for i, in_batch in enumerate(conditions)])
        )
    )
    assignments = with_random_rank(flows.select("id")).select(
        "id", batch_id.alias("batch")
    )
    batches_dir = create_temp_path(spark, "batches")
    writer = (
        flows.join(assignments, "id")
        .repartition("batch")
        .write.partitionBy("batch")
        .option("maxRecordsPerFile", 0)
    )
    writer.parquet(table_location(spark, batches_dir, "flows").uri)
    return batches_dir


def _time_micro_batches(
    detector: Detector, flows: DataFrame, count: int, sizes: Sequence[int]
) -> list[tuple]:
    """Stream batches through the detector and return each one's Spark-reported row count and duration in seconds."""
    with StreamRun(
        flows.sparkSession,
        _write_batches(flows, count, sizes),
        None,
        Intake(max_files=1),
    ) as run:
        run.append(
            "verdicts",
            _score_flows(detector, with_trimmed_text(run.read("flows"))),
            "json",
        )
    timings = [
        (batch.numInputRows, batch.durationMs["triggerExecution"] / 1000)
        for batch in run.progress()
    ]
    if sorted(size for size, _ in timings) != sorted(sizes):
        raise ValueError(
            "Not all batches were reported. Raise spark.sql.streaming.numRecentProgressUpdates."
        )
    return timings


def _time_one_pass(detector: Detector, flows: DataFrame) -> float:
    writer = _score_flows(detector, flows).write
    start_time = time.perf_counter()
    writer.json(create_temp_path(flows.sparkSession, "verdicts"))
    return time.perf_counter() - start_time


def scoring_throughput_benchmark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    batch_sizes: Sequence[int] = BATCH_SIZES,
    batches_per_size: int = BATCHES_PER_SIZE,
) -> DataFrame:
    """Benchmark micro-batches of each size and a full pass over the test set against the line-rate limit.

    Each timing covers the Parquet read, preprocessing, both model stages and the JSON commit. The
    'micro_batch' rows come from ``batches_per_size`` streaming batches, with sizes capped at the number
    of test flows. The 'whole_table' row measures cluster throughput. Publishes the report as
    ``throughput``.
    """
    store = Store(spark, out_dir)
    detector = load_or_train_detector(spark, data_dir, store, model_dir)
    test_df = read_flows(spark, data_dir, "testing", spread=True)
    timings = []
    if count := test_df.count():
        # Warm-up pass to start the workers and distribute the models; excluded from the report.
        _time_one_pass(detector, test_df)
        sizes = sorted({min(size, count) for size in batch_sizes}) * batches_per_size
        timings += [
            ("micro_batch", *timing)
            for timing in _time_micro_batches(detector, test_df, count, sizes)
        ]
        timings += [("whole_table", count, _time_one_pass(detector, test_df))]
    report = latency.throughput(
        create_small_dataframe(
            spark, timings, "mode string, batch_size bigint, elapsed_s double"
        )
    )
    store.write_csv("throughput", report, ["mode", "batch_size"], decimals=3)
    return report
