"""Feature preprocessing fitted on training flows only: one-hot encoding and robust scaling."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.functions.numbers import (
    collection_literal,
    finite_or_null,
    is_finite,
    clipped_log1p,
)
from flowsieve.operators.defaults import most_frequent_value
from flowsieve.operators.joins import fits_broadcast, lookup_join
from flowsieve.operators.scaling import scale_statistics
from flowsieve.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    describe_columns,
    fit_vocabulary,
)
from flowsieve.schema import (
    FEATURES,
    HEAVY_TAILED_FEATURES,
    SCALED_FEATURES,
    TEXT_FEATURES,
)
from flowsieve.sources.files import Location
from flowsieve.workspace import run_concurrently, create_small_dataframe

RATIO_FEATURES = ("byte_ratio", "pkt_ratio", "dur_per_pkt", "ttl_pair", "bytes_per_s")
SLOT_COLUMNS = {name: f"{name}_slot" for name in TEXT_FEATURES}

# Spark map literal lookups are linear scans, so only inline a vocabulary within these entry and byte limits.
INLINE_WORDS = 256
MAX_INLINE_BYTES = 16 << 10


def with_ratios(flows: DataFrame) -> DataFrame:
    """Add the engineered ratio features. A ratio is null if any of its inputs is missing, infinite or negative."""
    sbytes, dbytes, spkts, dpkts, dur, sttl, dttl = (
        F.when(F.col(name) >= 0, finite_or_null(F.col(name)))
        for name in ("sbytes", "dbytes", "spkts", "dpkts", "dur", "sttl", "dttl")
    )
    return flows.withColumns(
        {
            "byte_ratio": F.log1p(sbytes) - F.log1p(dbytes),
            "pkt_ratio": F.log1p(spkts) - F.log1p(dpkts),
            "dur_per_pkt": dur / (spkts + dpkts + 1),
            "ttl_pair": 1000 * sttl + dttl,
            "bytes_per_s": F.log1p((sbytes + dbytes) / (dur + 1e-6)),
        }
    )


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state, fitted on the training flows, that converts flows to model input.

    The vocabulary grows with the data, so it stays a DataFrame. The other fields hold one entry per feature.
    """

    vocabulary: DataFrame
    values_per_feature: Mapping[str, int]
    numeric: Sequence[str]
    centres: Sequence[float | None]
    spreads: Sequence[float | None]
    defaults: Mapping[str, str | float | None]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        extra_features: Sequence[str] = (),
        statistics: Callable[[], DataFrame] | None = None,
    ) -> "Preparation":
        """Fit on flows whose text columns are trimmed. ``extra_features`` are additional numeric columns to scale.

        Pass a ``statistics`` callable to supply ``scale_statistics`` from a shared computation.
        """
        numeric_features = [*SCALED_FEATURES, *extra_features]

        def fit_categorical() -> tuple[DataFrame, list[Row]]:
            vocabulary = fit_vocabulary(train_df)
            summary = vocabulary.groupBy("feature").agg(
                F.count("*").alias("values"), most_frequent_value("training_flows")
            )
            return vocabulary, summary.collect()

        def fit_numeric() -> list[Row]:
            return (
                statistics()
                if statistics
                else scale_statistics(train_df, numeric_features)
            ).collect()

        (vocabulary, text_stats), numeric_stats = run_concurrently(
            train_df.sparkSession, fit_categorical, fit_numeric
        )
        numeric_stats.sort(key=lambda row: numeric_features.index(row.feature))
        defaults = {row.feature: row.text_default for row in text_stats} | {
            row.feature: row.raw_median for row in numeric_stats
        }
        return cls(
            vocabulary,
            values_per_feature=dict.fromkeys(TEXT_FEATURES, 0)
            | {row.feature: row["values"] for row in text_stats},
            numeric=numeric_features,
            centres=[row.centre for row in numeric_stats],
            spreads=[row.spread for row in numeric_stats],
            defaults={name: defaults.get(name) for name in FEATURES},
        )

    def without_extras(self) -> "Preparation":
        """Return a copy equivalent to fitting on the same flows without ``extra_features``."""
        base = slice(len(SCALED_FEATURES))
        return replace(
            self,
            numeric=self.numeric[base],
            centres=self.centres[base],
            spreads=self.spreads[base],
        )

    @property
    def words(self) -> int:
        return sum(self.values_per_feature.values())

    @property
    def width(self) -> int:
        return self.words + len(self.numeric)

    @cached_property
    def _vocabulary_is_small(self) -> bool:
        return fits_broadcast(self.vocabulary)

    @cached_property
    def _inline_slots(self) -> dict[str, Column] | None:
        """Slot lookups as map literals, or None if not inlinable. A join would reload the vocabulary every micro-batch."""
        if self.words > INLINE_WORDS or not self._vocabulary_is_small:
            return None
        entries = sorted(
            self.vocabulary.collect(),
            key=lambda entry: (-entry.training_flows, entry.slot),
        )
        if sum(len(entry.value.encode()) for entry in entries) > MAX_INLINE_BYTES:
            return None
        # Invalid UTF-8 bytes are decoded as the replacement character in Python and would no longer match.
        if any("\ufffd" in entry.value for entry in entries):
            return None
        slot_maps = {
            name: {
                entry.value: entry.slot for entry in entries if entry.feature == name
            }
            for name in SLOT_COLUMNS
        }
        return {
            slot: collection_literal(slot_maps[name], "map<string,int>")[F.col(name)]
            for name, slot in SLOT_COLUMNS.items()
        }

    def statistics(self) -> DataFrame:
        rows = zip(self.numeric, self.centres, self.spreads)
        return create_small_dataframe(
            self.vocabulary.sparkSession,
            rows,
            "feature string, centre double, spread double",
        )

    def catalog(self) -> DataFrame:
        return describe_columns(self.vocabulary, self.words, self.numeric)

    def transform(self, flows: DataFrame) -> DataFrame:
        """Add ``hot`` (one-hot indices of known categories) and ``scaled`` (scaled numeric features).

        Missing or infinite numeric values are imputed with 0, the training median after scaling.
        """
        indices = F.concat(
            *[
                F.when(F.isnull(slot), F.array()).otherwise(F.array(slot))
                for slot in SLOT_COLUMNS.values()
            ]
        )
        return (
            self._with_slots(flows)
            .withColumns({"hot": indices, "scaled": self._scaled})
            .drop(*SLOT_COLUMNS.values())
        )

    def tabulate(self, flows: DataFrame) -> DataFrame:
        """Add ``inputs`` as packed doubles: the category indices (``words`` if unseen), then the scaled numeric features.

        Spark stores, reads and transfers one binary column much faster than one column per feature.
        """

        @F.arrow_udf("binary")
        def pack_doubles(batch: pa.Array) -> pa.Array:
            values = np.ascontiguousarray(batch.flatten().to_numpy())
            binary_type = pa.binary(values.nbytes // len(batch))
            return pa.Array.from_buffers(
                binary_type, len(batch), [None, pa.py_buffer(values)]
            ).cast(pa.binary())

        slots = [
            F.coalesce(slot, F.lit(self.words)).cast("double")
            for slot in SLOT_COLUMNS.values()
        ]
        inputs = pack_doubles(F.array(*slots, *self._numbers))
        return (
            self._with_slots(flows)
            .withColumn("inputs", inputs)
            .drop(*SLOT_COLUMNS.values())
        )

    def vectorize(self, flows: DataFrame) -> DataFrame:
        """Add ``features``, a Spark ML vector of the one-hot encoded and scaled features."""
        df = self._with_slots(flows).withColumn(
            "numbers", array_to_vector(self._scaled)
        )
        encoded_cols = []
        offset = 0
        for name, slot in SLOT_COLUMNS.items():
            if cardinality := self.values_per_feature[name]:
                # Unseen categories get one extra index, which the encoder maps to all zeros.
                metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}}
                df = df.withColumn(
                    slot, F.coalesce(F.col(slot) - offset, F.lit(cardinality))
                ).withMetadata(slot, metadata)
                df = (
                    OneHotEncoder(inputCol=slot, outputCol=f"{name}_hot")
                    .fit(df)
                    .transform(df)
                )
                encoded_cols.append(f"{name}_hot")
                offset += cardinality
        sized_df = df.withMetadata(
            "numbers", {"ml_attr": {"num_attrs": len(self.numeric)}}
        )
        assembled_df = VectorAssembler(
            inputCols=[*encoded_cols, "numbers"], outputCol="features"
        ).transform(sized_df)
        # VectorAssembler names every vector element in the metadata, which would bloat each plan and task.
        size_metadata = {"ml_attr": {"num_attrs": self.width}}
        return assembled_df.drop(
            *encoded_cols, "numbers", *SLOT_COLUMNS.values()
        ).withMetadata("features", size_metadata)

    def _with_slots(self, flows: DataFrame) -> DataFrame:
        if self._inline_slots:
            return flows.withColumns(self._inline_slots)
        for name, slot in SLOT_COLUMNS.items():
            feature_vocabulary = self.vocabulary.where(F.col("feature") == name)
            lookup_df = feature_vocabulary.selectExpr(
                f"value AS {name}", f"slot AS {slot}", "training_flows"
            )
            flows = lookup_join(
                flows, lookup_df, [name], self._vocabulary_is_small, "training_flows"
            ).drop("training_flows")
        return flows

    @cached_property
    def _numbers(self) -> list[Column]:
        def scale(name: str, centre: float | None, spread: float | None) -> Column:
            value = (
                clipped_log1p(F.col(name))
                if name in HEAVY_TAILED_FEATURES
                else F.col(name)
            )
            return (
                F.lit(0.0)
                if centre is None
                else F.when(is_finite(name), (value - centre) / spread).otherwise(0.0)
            )

        return list(map(scale, self.numeric, self.centres, self.spreads))

    @cached_property
    def _scaled(self) -> Column:
        return F.array(*self._numbers)

    def save(self, directory: Location) -> None:
        self.vocabulary.write.parquet((directory / "vocabulary").uri)
        field_names = (
            "values_per_feature",
            "numeric",
            "centres",
            "spreads",
            "defaults",
        )
        (directory / "statistics.json").create_json(
            {name: getattr(self, name) for name in field_names}
        )

    @classmethod
    def load(cls, directory: Location) -> "Preparation":
        vocabulary = directory.spark.read.schema(VOCABULARY_SCHEMA).parquet(
            (directory / "vocabulary").uri
        )
        return cls(vocabulary, **(directory / "statistics.json").read_json())
