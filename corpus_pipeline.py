"""Build a training mix from raw documents in five stages.

Each stage consumes the full output of the previous one. Between stages the corpus is checkpointed as Parquet
under ``spark.checkpoint.dir``, so losing an executor only requires recomputing part of one stage.

The first stage drops texts that are null or contain no letters, and the second removes duplicate rows. Extra
columns pass through all five stages, except one named ``copy``. An empty corpus produces an empty mix.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.cli import build_session_parser, start_session
from flowsieve.llm.decontamination import decontaminate
from flowsieve.llm.frames import unique_column_name
from flowsieve.llm.jobs import read
from flowsieve.llm.language import LanguageModel, filter_by_language
from flowsieve.llm.mixing import mix_sources
from flowsieve.llm.secret_scan import Scanner, redact_secrets
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.sources.store import Store
from flowsieve.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop the documents it cannot classify.

    Dropped texts have no letters, are mostly in a script that no trained language uses, or are ambiguous.
    A null ``lang`` alone does not drop a document, but a corpus with no ``lang`` labels yields an empty result.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, and recompute ``n_chars`` where the text length changes."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_secrets(
        docs.withColumn(original_length_col, F.length("text")), Scanner.fit(docs)
    )
    n_chars = F.when(
        F.length("text") != F.col(original_length_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size, numbering each document's copies in ``copy``."""
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read(spark, sf_dir)
    for name, transform in STAGES[:-1]:
        docs = stage(transform(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description=__doc__.splitlines()[0], parents=[build_session_parser()]
    )
    parser.add_argument(
        "--out-dir", required=True, help="where to publish the table training_mix"
    )
    args = parser.parse_args(argv)
    spark = start_session(args)
    Store(spark, args.out_dir).write_table("training_mix", run(spark, args.data_dir))


if __name__ == "__main__":
    main()
