"""SparkSession setup for command-line runs, and configuration options for the library's plans."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.flowsieve.broadcastBytes"
TASK_ROWS_KEY = "spark.flowsieve.taskRows"
FIT_ROWS_KEY = "spark.flowsieve.fitRows"
REWRITE_BYTES_KEY = "spark.flowsieve.rewriteBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast table. Larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to sort in a single task."""
    return int(spark.conf.get(TASK_ROWS_KEY, "2000000"))


def fit_rows(spark: SparkSession) -> int:
    """Return the maximum number of labelled flows used to fit a model. All flows are still preprocessed and scored."""
    return int(spark.conf.get(FIT_ROWS_KEY, "1000000"))


def get_max_rewrite_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that a stream rewrites per micro-batch. Larger tables are upserted."""
    return int(spark.conf.get(REWRITE_BYTES_KEY, str(64 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def configure_codegen(spark: SparkSession) -> None:
    """Set the codegen method size limit these jobs need for performance, unless the session already sets it.

    Code generated for 42-feature rows has methods of several thousand bytes. The JVM JIT-compiles these late
    or never, and they run about four times slower until it does. This limit makes Spark split them.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, "2500")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the library's recommended defaults. Jobs also run in any user-supplied session."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a Python call site for every Column makes plans over 42 features slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("flowsieve").config(
        map=defaults | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark
