"""Detect benchmark items in a corpus by greedy string tiling, even when their passages are reordered.

Corpus seeds (short token n-grams) are joined to benchmark seeds. Only pairs whose shared seeds could
cover enough of the item are tiled, since no other pair can match. The strategy depends on benchmark
size: a small benchmark's index is broadcast to avoid shuffling the corpus, while a larger one
uses ``seed_join``. Both strategies give the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import annotate, share, unique_column_name, valid_text
from flowsieve.llm.seed_index import (
    FINDING_SCHEMA,
    INDEX_BYTES_PER_BYTE,
    TILES_SCHEMA,
    ContaminationRule,
    SeedIndex,
)
from flowsieve.llm.seed_join import find_leaks
from flowsieve.operators.joins import bloom_lookup_join
from flowsieve.session import get_max_broadcast_bytes
from flowsieve.workspace import materialize


def _with_finding(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, finding_col: str
) -> DataFrame:
    """Add ``finding_col`` as a ``FINDING_SCHEMA`` struct that is null for clean documents."""
    deduplicated_df = benchmark.groupBy(valid_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    spark = docs.sparkSession
    items_df = materialize(deduplicated_df)
    benchmark_bytes = items_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    if benchmark_bytes * INDEX_BYTES_PER_BYTE <= get_max_broadcast_bytes(spark):
        get_index = share(spark, SeedIndex.of(items_df.toArrow(), rule))
        return annotate(
            docs,
            lambda texts: {finding_col: list(get_index().search(texts))},
            f"{finding_col} {FINDING_SCHEMA}",
        )

    join_key = unique_column_name(docs, "text_digest")
    digest = F.unhex(F.sha2(valid_text(), 256))
    leaks_df = find_leaks(
        docs.select(digest.alias("digest"), valid_text().alias("text")), items_df, rule
    )
    return bloom_lookup_join(
        docs.withColumn(join_key, digest),
        materialize(leaks_df.toDF(join_key, finding_col)),
        [join_key],
    ).drop(join_key)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and match details for each document against ``benchmark`` (``item_id``, ``text``).

    ``n_items`` counts the leaked items, deduplicated by text. ``item_id`` is the item with the highest ``coverage``,
    with ties broken by lowest id. Each of its ``tiles`` holds the ``start`` and exclusive ``end`` in document code
    points, the token offset in the item, and the token count. Clean documents, including null or empty ones,
    get 0 items, a null ``item_id``, 0 coverage and no tiles. Null and empty items never match.
    """
    finding_col = unique_column_name(docs, "finding")
    finding = F.col(finding_col)
    columns = {
        "contaminated": finding.isNotNull(),
        "n_items": F.coalesce(finding["n_items"], F.lit(0)),
        "item_id": finding["item_id"],
        "coverage": F.coalesce(finding["coverage"], F.lit(0.0)),
        "tiles": F.coalesce(finding["tiles"], F.array().cast(TILES_SCHEMA)),
    }
    return (
        _with_finding(docs, benchmark, rule, finding_col)
        .withColumns(columns)
        .drop(finding_col)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, leaving all other rows unchanged."""
    finding_col = unique_column_name(docs, "finding")
    return (
        _with_finding(docs, benchmark, rule, finding_col)
        .where(F.col(finding_col).isNull())
        .drop(finding_col)
    )
