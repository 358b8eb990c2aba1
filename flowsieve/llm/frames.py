"""Helpers for applying vectorised kernels to blocks of texts in a document DataFrame."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.llm.texts import iter_blocks

Kernel = Callable[[pa.Array], Mapping]

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Both the executor and its Python workers hold each batch off-heap, where Spark does not track it.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def valid_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def annotate(docs: DataFrame, kernel: Kernel, schema_ddl: str) -> DataFrame:
    """Add the columns in ``schema_ddl`` without a shuffle. ``kernel`` returns them by name for each block of texts."""
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def apply_kernel(block: pa.Array) -> pa.StructArray:
        outputs = kernel(block)
        return pa.StructArray.from_arrays(
            [pa.array(outputs[field.name], field.type) for field in fields],
            fields=fields,
        )

    @F.arrow_udf(schema)
    def annotations(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(apply_kernel, iter_blocks(texts)), pa.struct(fields)
        ).combine_chunks()

    # Mark the UDF as non-deterministic so that a downstream filter reuses the result instead of recomputing it.
    struct_col = unique_column_name(docs, "annotations")
    annotated_df = docs.withColumn(
        struct_col, annotations.asNondeterministic()(valid_text())
    )
    return annotated_df.withColumns(
        {field: F.col(struct_col)[field] for field in schema.names}
    ).drop(struct_col)


def share[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of arrays and return a function that reconstructs it inside a task."""
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)
