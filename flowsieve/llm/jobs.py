"""Jobs that run each operator on a data directory's ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import warc
from flowsieve.llm.decontamination import find_contamination
from flowsieve.llm.language import LanguageModel, identify_language
from flowsieve.llm.licenses import scan_licenses
from flowsieve.llm.line_quality import LineModel, score_quality
from flowsieve.llm.mixing import plan_mix
from flowsieve.llm.quality_rules import QualityRules, apply_quality_rules
from flowsieve.llm.secret_scan import CREDENTIAL, Scanner, find_secrets
from flowsieve.llm.simhash import find_near_duplicate_groups
from flowsieve.llm.toxicity import ToxicityModel, score_toxicity
from flowsieve.sources.store import Store
from flowsieve.sources.tables import table_location


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_location(spark, data_dir, table).uri)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in the holdout fold. A null id gives null, excluding it from training and holdout."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _build_report(scored_df: DataFrame, held_out: Column, *columns: str) -> DataFrame:
    return scored_df.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licences declared in each document, most restrictive first."""
    return scan_licenses(read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 5, 2, 1 and a total budget of 150%."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(read(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the pages as deduplicated WARC files with an index, and return the record metadata read back."""
    store = Store(spark, out_dir)
    with store.publishing("archives") as archive_dir:
        warc.write_archives(
            warc.assign_revisits(
                warc.pages_to_captures(read(spark, data_dir, "pages"))
            ),
            archive_dir.uri,
        )
    index_df = store.write_table(
        "archive_index",
        warc.read_archives(spark, archive_dir.uri).drop("http_head", "payload"),
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
    return warc.resolve_revisits(index_df).select(*columns)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read(spark, data_dir)
    held_out = _in_fold(0, 5)
    return _build_report(
        identify_language(docs, LanguageModel.fit(docs.where(~held_out))),
        held_out,
        "lang_pred",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = ToxicityModel.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    return _build_report(score_toxicity(docs, model), held_out, "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model, holding out a third of the labels from training."""
    docs = read(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = LineModel.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    return _build_report(score_quality(docs, model), held_out, "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the boosted-tree filter."""
    docs = read(spark, data_dir)
    scored_df = apply_quality_rules(
        docs, QualityRules.fit(docs, read(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching passages."""
    docs = read(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read(spark, data_dir, "benchmark")).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list their spans as ``kind:start:end``."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    base_secrets = F.filter("secrets", lambda secret: secret["kind"] != CREDENTIAL)
    docs = read(spark, data_dir)
    return find_secrets(docs, Scanner.fit(docs)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(CREDENTIAL),
    )
