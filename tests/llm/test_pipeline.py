from pyspark.sql import functions as F

import corpus_pipeline
from flowsieve.workspace import create_small_dataframe, stage
from tests.llm.support import DOCUMENTS_SCHEMA, prose, table

BENCHMARK_ITEM = prose("item", 30)

# The token is a fake test value.
TEXT_WITH_SECRET = f"{prose(7)} token = 9f3c07be51d2a8460c"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = prose(1, 50_000)
    rows = [
        (1, long_text, "aa", "web", len(long_text)),
        (2, f"{long_text} ka", "aa", "web", None),
        (3, None, "aa", "web", None),
        (4, "", None, None, 0),
        (5, "1234 5678", "bb", "web", 9),
        (6, f"{prose(6)} {BENCHMARK_ITEM}", "aa", "books", None),
        (7, TEXT_WITH_SECRET, "aa", "books", len(TEXT_WITH_SECRET)),
        (8, prose(8, 60, "bb"), "bb", None, 1),
        (8, prose(8, 60, "bb"), "bb", None, 1),
        (None, prose(9), None, "books", None),
    ]
    passthrough_columns = dict.fromkeys(
        "score fingerprint member finding redacted size length_before".split(),
        F.lit("own"),
    )
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        passthrough_columns
    )
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    rows_by_stage, input_dtypes = {}, docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(tmp_path)), name)
        rows_by_stage[name] = docs.orderBy(F.asc_nulls_last("doc_id")).collect()
        assert all(
            row[column] == "own"
            for row in rows_by_stage[name]
            for column in passthrough_columns
        )

    ids_by_stage = {
        name: [row.doc_id for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids_by_stage["language_id"] == [1, 2, 6, 7, 8, 8, None]
    assert ids_by_stage["near_dedup"] == [1, 6, 7, 8, None]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["secret_scan"]
        == [1, 7, 8, None]
    )
    redacted_text = f"{prose(7)} token = [REDACTED]"
    assert [row[:5] for row in rows_by_stage["secret_scan"]] == [
        rows[0],
        (7, redacted_text, "aa", "books", len(redacted_text)),
        *rows[-2:],
    ]
    assert [doc_id for doc_id in ids_by_stage["source_mixing"] if doc_id != 1] == [
        7,
        7,
        8,
        8,
        None,
        None,
    ]


def test_empty_corpus_returns_empty_result(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
