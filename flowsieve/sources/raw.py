"""Read raw files as input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.text import is_blank
from flowsieve.operators.ordering import with_running_totals
from flowsieve.schema import FEATURES, TABLE_SCHEMAS, TARGETS
from flowsieve.sources.captures import to_corpus, read_captured_flows
from flowsieve.sources.store import Store


def _received_at() -> Column:
    """Return the file modification time in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("_metadata.file_modification_time"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    ).alias("received_at")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with per-file line numbers. Large files are read and numbered per input split."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
        _received_at(),
    )
    return with_running_totals(
        lines_df,
        ["file_name"],
        ["position"],
        {"line_no": F.lit(1)},
        slice_by=F.col("split"),
    )


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled CSV files of any size as ``capture_lines``. Spark drops a file's leading byte order mark."""
    return _read_numbered_lines(spark, path).select("file_name", "line_no", "line_text")


def read_ingested_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid flows published to ``path`` by an ingestion job as the ``flows`` table."""
    corpus_df = to_corpus(read_captured_flows(Store(spark, path)))
    return corpus_df.select("id", "sensor_id", "source_set", *FEATURES, *TARGETS)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files submitted for scoring as ``uploads``, one row per file. Spark skips zero-byte files."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("upload_id"),
        _received_at(),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("csv_text"),
    )


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as ``requests``, with a null ``preset_id``."""
    return (
        _read_numbered_lines(spark, path)
        .where(~is_blank("line_text"))
        .select(
            F.xxhash64("file_name", "line_no").alias("request_id"),
            "received_at",
            F.lit(None).cast("long").alias("preset_id"),
            F.col("line_text").alias("json_text"),
        )
    )


def read_policy_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with the header ``family,severity,action`` as ``response_policy``."""
    schema = TABLE_SCHEMAS["response_policy"]
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
