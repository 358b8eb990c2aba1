"""Trigger configuration and lifecycle management for a job's streaming queries."""

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from flowsieve.schema import TABLE_SCHEMAS
from flowsieve.session import configure_codegen
from flowsieve.sources.store import Store
from flowsieve.sources.tables import table_location
from flowsieve.streaming.keyed_table import KeyedTable

# Deduplication state is unbounded and would outgrow the heap, so use RocksDB unless the session overrides it.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's default JSON timestamp format would drop the microseconds.
FILE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

# Readers of a live table have this many micro-batches to finish before their version expires.
RETAINED_VERSIONS = 50

POLL_SECONDS = 0.5
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Intake:
    """Trigger and rate limits for a streaming job. By default it processes all available input, then stops.

    ``max_files`` or ``max_bytes`` limits each micro-batch. With an ``interval`` such as '10 seconds'
    the job keeps running, one micro-batch per interval, until it is interrupted or ``stop_after``
    seconds have passed. To resume a stopped job, rerun it with the same ``out_dir``.

    There is no watermark: late rows are never dropped, and duplicates are detected however far apart
    they arrive. This requires one state entry per id.
    """

    max_files: int | None = None
    max_bytes: int | None = None
    interval: str | None = None
    stop_after: float | None = None


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys during query startup, when the query copies the session config."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamRun:
    """Context manager in which a job declares its sinks. On exit, it waits for the queries and stops them."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, intake: Intake
    ):
        configure_codegen(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.intake = intake
        self.store = Store(spark, out_dir, keep=RETAINED_VERSIONS)
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            for query in self._queries:
                query.stop()

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream, picking up every new file in its directory."""
        location = table_location(self.spark, self.data_dir, table)
        # The file source rejects a single file's path, but accepts a glob that matches only that file.
        path = (
            f"{location.uri[:-1]}[{location.uri[-1]}]"
            if location.is_file()
            else location.uri
        )
        limits = {
            "maxFilesPerTrigger": self.intake.max_files,
            "maxBytesPerTrigger": self.intake.max_bytes,
        }
        options = {name: limit for name, limit in limits.items() if limit}
        # With the default maxFileAge, Spark would skip files a week older than the newest it has seen.
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[table])
            .options(maxFileAge="36500d", **options)
            .parquet(path)
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> str:
        """Append the stream to a file sink with exactly-once semantics and return the output path."""
        path = (self.store.root / name).uri
        writer = df.writeStream.format(file_format).options(path=path, **FILE_OPTIONS)
        self._start(name, writer.partitionBy(*partition_by))
        return path

    def each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        """Call ``process_batch`` on each micro-batch's new or updated rows. A restart may replay a batch."""
        self._start(
            name,
            df.writeStream.outputMode("update").foreachBatch(
                lambda batch, _: process_batch(batch)
            ),
        )

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], merge_every: int = 1
    ) -> KeyedTable:
        """Upsert a streaming aggregate into a published table, writing only the changed rows."""
        table = KeyedTable(self.store, name, df.schema, keys, merge_every)
        self.each_batch(name, df, table.upsert)
        return table

    def progress(self) -> list[StreamingQueryProgress]:
        """Return progress reports for recent non-empty micro-batches."""
        return [
            batch
            for query in self._queries
            for batch in query.recentProgress
            if batch.numInputRows
        ]

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.intake.interval}
            if self.intake.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", (self.store.root / f"checkpoints/{name}").uri
        )
        with _temporary_conf_defaults(self.spark, STATE_STORE_SETTINGS):
            self._queries.append(writer.start())
        if not self.intake.interval:
            self._queries[-1].awaitTermination()

    def _wait(self) -> None:
        """Block until the timeout expires or a query stops, and raise if a query has failed."""
        start_time = time.monotonic()
        timeout = self.intake.stop_after
        while self._queries and all(query.isActive for query in self._queries):
            if timeout is not None and time.monotonic() - start_time >= timeout:
                return
            time.sleep(POLL_SECONDS)
        for query in self._queries:
            if error := query.exception():
                raise error
