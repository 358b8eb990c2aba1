"""Versioned storage for the tables, reports and models that a job publishes."""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.sources.files import Location
from flowsieve.workspace import create_temp_path, round_double_columns

log = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"
DOCUMENT_FILE = "document.json"

# Upserted rows are stored inside the table's version directory. Parquet readers skip names with a leading underscore.
CHANGES_DIR = "_changes"
CHANGED_KEYS_FILE = "_keys.json"

# For outputs with many small files. Tasks commit their own files instead of the driver moving them all, which is
# safe because a version is not read until it is marked published. Also disables checksum files on local file systems.
BULK_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Store:
    """A store of named outputs, each versioned under ``<root>/<name>/v<number>``.

    Publishing writes the next version and adds a commit marker once it is complete. Readers get the
    latest committed version, so a rerun supersedes the previous output without duplicating rows, and
    a failed run leaves it unchanged.

    Pre-existing files are never deleted. Streaming jobs, which publish indefinitely, pass ``keep``
    to retain only that many versions per output. Retention applies only to versions written by this instance.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, keep: int | None = None
    ):
        self.spark, self._keep = spark, keep
        self._written: dict[str, list[Location]] = defaultdict(list)
        self.root = Location(spark, root or create_temp_path(spark, "run"))

    def versions(self, name: str) -> Iterator[Location]:
        """Yield the published versions of an output, newest first."""
        output_dir = self.root / name
        for version in reversed(self._version_names(output_dir)):
            if (output_dir / f"{version}/{PUBLISHED_MARKER}").exists():
                yield output_dir / version

    def has(self, name: str) -> bool:
        return next(self.versions(name), None) is not None

    def current(self, name: str) -> Location:
        for version_dir in self.versions(name):
            return version_dir
        raise FileNotFoundError(
            f"Nothing has been published as '{name}' in {self.root.uri}."
        )

    @contextmanager
    def publishing(self, name: str) -> Iterator[Location]:
        """Yield the directory for the next version, and commit it if the block succeeds."""
        output_dir = self.root / name
        latest_version = max(
            (int(version[1:]) for version in self._version_names(output_dir)), default=0
        )
        version_dir = output_dir / f"v{latest_version + 1:08d}"
        yield version_dir
        (version_dir / PUBLISHED_MARKER).create()
        log.info("Published %s", version_dir.uri)
        if self._keep:
            self._written[name].append(version_dir)
            if len(self._written[name]) > self._keep:
                self._written[name].pop(0).remove()

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a Parquet table and return it read back from storage to avoid recomputation."""
        with self.publishing(name) as version_dir:
            df.write.partitionBy(*partition_by).parquet(version_dir.uri)
        return self.spark.read.schema(df.schema).parquet(version_dir.uri)

    def amend_table(
        self, name: str, updates_df: DataFrame, key_cols: Sequence[str]
    ) -> None:
        """Upsert rows by key into the current version of a table without rewriting it (merge-on-read)."""
        with Store(self.spark, self.current(name).uri).publishing(
            CHANGES_DIR
        ) as change_dir:
            updates_df.write.parquet(change_dir.uri)
            (change_dir / CHANGED_KEYS_FILE).create_json(key_cols)

    def amendments(self, version_dir: Location) -> list[Location]:
        """Return the change directories that ``amend_table`` has added to a version, newest first."""
        return list(Store(self.spark, version_dir.uri).versions(CHANGES_DIR))

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current version of a table with all upserts applied."""
        version_dir = self.current(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        base_df = reader.parquet(version_dir.uri)
        change_dirs = self.amendments(version_dir)
        if not change_dirs:
            return base_df
        dfs = [
            *(
                reader.schema(base_df.schema).parquet(change_dir.uri)
                for change_dir in change_dirs
            ),
            base_df,
        ]
        union_df = reduce(
            DataFrame.union,
            [df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs)],
        )
        latest_row = F.min_by(F.struct(*base_df.columns), "_age").alias("_row")
        return (
            union_df.groupBy(*(change_dirs[0] / CHANGED_KEYS_FILE).read_json())
            .agg(latest_row)
            .select("_row.*")
        )

    def write_csv(
        self,
        name: str,
        report_df: DataFrame,
        order_by: Sequence[str],
        decimals: int | None = 6,
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Publish a report as a single sorted CSV file. Intended for reports whose size does not grow with the data."""
        if decimals is not None:
            double_cols = [col for col, dtype in report_df.dtypes if dtype == "double"]
            report_df = report_df.withColumns(
                {
                    col: F.col(col).try_cast(f"decimal(38,{decimals})")
                    for col in double_cols
                }
            )
        sorted_df = (
            report_df.repartition(1).sortWithinPartitions(*order_by).select(*columns)
        )
        with self.publishing(name) as version_dir:
            sorted_df.write.csv(version_dir.uri, header=True, escape='"')

    def write_json(self, name: str, df: DataFrame, decimals: int | None = 6) -> None:
        """Publish a DataFrame as JSON Lines, one object per row."""
        with self.publishing(name) as version_dir:
            round_double_columns(df, decimals).write.json(
                version_dir.uri, ignoreNullFields=False
            )

    def write_text(self, name: str, lines_df: DataFrame) -> None:
        """Publish a single-column DataFrame as UTF-8 text."""
        with self.publishing(name) as version_dir:
            lines_df.write.text(version_dir.uri)

    def write_csv_lines(
        self, name: str, lines_df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Publish preformatted CSV lines verbatim to files with a ``.csv`` extension."""
        with self.publishing(name) as version_dir:
            lines_df.write.options(**BULK_WRITE_OPTIONS).partitionBy(
                *partition_by
            ).text(version_dir.uri)
            version_dir.change_extensions(
                "*/" * len(partition_by) + "part-*.txt", ".csv"
            )

    def write_document(self, name: str, document: dict | list) -> None:
        """Publish a single JSON document."""
        with self.publishing(name) as version_dir:
            (version_dir / DOCUMENT_FILE).create_json(document)

    def read_document(self, name: str) -> dict | list:
        return (self.current(name) / DOCUMENT_FILE).read_json()

    @staticmethod
    def _version_names(output_dir: Location) -> list[str]:
        return [
            name
            for name in output_dir.names()
            if name.startswith("v") and name[1:].isdigit()
        ]
