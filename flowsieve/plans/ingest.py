"""Ingestion jobs for the raw labelled capture files."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources import captures
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_table


def capture_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each capture file's header and line structure to detect malformed exports before ingestion."""
    return captures.audit_files(read_table(spark, data_dir, "capture_lines"))


def ingest_capture_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the capture files into a typed flow table and quarantine invalid lines.

    Publishes both as ``captures``. Returns every data line with its status.
    """
    parsed = captures.parse_lines(
        read_table(spark, data_dir, "capture_lines", spread_by=["file_name", "line_no"])
    )
    return captures.publish_captures(Store(spark, out_dir), parsed).drop("line_text")
