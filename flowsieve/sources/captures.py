"""Ingest raw labelled capture files: unquoted CSV stored as one row per line, with a header per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.csv import fields_at, positions_of
from flowsieve.functions.numbers import collection_literal, parse_decimals
from flowsieve.functions.text import (
    BYTE_ORDER_MARK,
    column_name,
    is_blank,
    trim_whitespace,
)
from flowsieve.operators.joins import lookup_join
from flowsieve.schema import FEATURES, NUMERIC_FEATURES, TARGETS, TEXT_FEATURES
from flowsieve.sources.store import Store
from flowsieve.workspace import materialize

CAPTURE_COLUMNS = ("id", *FEATURES, *TARGETS)
_PADDED_COMMA = r"\p{IsWhite_Space}*+,\p{IsWhite_Space}*+"
_STRING_COLUMNS = ("id", *TEXT_FEATURES, *TARGETS)


def _parse_column_names(line: Column) -> Column:
    return F.transform(F.split(line, ","), column_name)


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    header_lines_df = lines_df.where(F.col("line_no") == 1)
    return materialize(
        header_lines_df.select(
            "file_name", _parse_column_names(F.col("line_text")).alias("header")
        )
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's missing and unknown columns, and count its blank lines, ragged lines and repeated headers."""
    line = F.col("line_text")
    header = F.coalesce("header", F.array(F.lit("")))
    is_body = F.col("line_no") > 1
    is_data = is_body & ~is_blank(line)
    field_count = F.size(F.split(line, ","))
    # Checking the first column name short-circuits the full comparison for nearly all lines.
    is_repeated_header = (column_name(F.substring_index(line, ",", 1)) == header[0]) & (
        _parse_column_names(line) == header
    )
    headers_df = _extract_headers(lines_df)
    counts_df = (
        lookup_join(lines_df, headers_df, ["file_name"])
        .groupBy("file_name")
        .agg(
            F.bool_or((F.col("line_no") == 1) & line.contains(BYTE_ORDER_MARK)).alias(
                "has_bom"
            ),
            F.count_if(is_body & is_blank(line)).alias("blank_lines"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (field_count != F.size(header))).alias("ragged_lines"),
            F.count_if(is_data & is_repeated_header).alias("repeated_headers"),
        )
    )
    expected_cols = collection_literal(CAPTURE_COLUMNS, "array<string>")
    return counts_df.join(headers_df, "file_name", "left").select(
        "file_name",
        "has_bom",
        F.size(header).alias("header_fields"),
        F.sort_array(F.array_except(expected_cols, header)).alias("missing_columns"),
        F.sort_array(F.array_except(header, expected_cols)).alias("unknown_columns"),
        "blank_lines",
        "data_lines",
        "ragged_lines",
        "repeated_headers",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed columns using its file's header, and add a validation ``status``.

    Lines with status 'ok' have the capture columns populated. Invalid lines keep their raw ``line_text``
    and report the first failed check: 'field_count', 'bad_id', 'bad_target' or 'bad_number'.
    """
    layouts_df = _extract_headers(lines_df).select(
        "file_name",
        F.size("header").alias("width"),
        positions_of(_STRING_COLUMNS, F.col("header")).alias("words_at"),
        positions_of(NUMERIC_FEATURES, F.col("header")).alias("numerals_at"),
    )
    data_lines_df = lines_df.where((F.col("line_no") > 1) & ~is_blank("line_text"))

    def extract_fields(positions_col: str) -> Column:
        return F.transform(
            fields_at(F.col(positions_col), F.col("fields")),
            lambda field: F.when(field != "", field),
        )

    def get_string_field(name: str) -> Column:
        return F.col("words")[_STRING_COLUMNS.index(name)]

    def fails_check(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    status = (
        F.when(fails_check(F.size("fields") == F.col("width")), "field_count")
        .when(fails_check(get_string_field("id").rlike(r"\A[0-9]{1,18}\z")), "bad_id")
        .when(
            fails_check(
                get_string_field("label").isin("0", "1")
                & get_string_field("attack_cat").isNotNull()
            ),
            "bad_target",
        )
        .when(
            F.size(F.array_compact("numbers")) < F.size(F.array_compact("numerals")),
            "bad_number",
        )
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    parsed_df = (
        lookup_join(data_lines_df, layouts_df, ["file_name"])
        .withColumn("fields", F.split(trim_whitespace("line_text"), _PADDED_COMMA))
        .withColumns(
            {
                "words": extract_fields("words_at"),
                "numerals": extract_fields("numerals_at"),
            }
        )
        .withColumn("numbers", parse_decimals("numerals"))
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_valid, F.col(name)) for name in ("words", "numbers")}
        )
        .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    )
    typed_exprs = {
        name: f"numbers[{index}]" for index, name in enumerate(NUMERIC_FEATURES)
    }
    typed_exprs |= {
        name: f"words[{index}]" for index, name in enumerate(_STRING_COLUMNS)
    }
    typed_exprs |= {
        "id": f"bigint({typed_exprs['id']})",
        "label": f"int({typed_exprs['label']})",
    }
    select_exprs = [f"{typed_exprs[name]} AS {name}" for name in CAPTURE_COLUMNS]
    return parsed_df.selectExpr(
        "file_name", "line_no", "status", *select_exprs, "line_text"
    )


def publish_captures(store: Store, parsed_df: DataFrame) -> DataFrame:
    """Publish valid flows and quarantined lines in one pass, as two partitions of the same table version."""
    partition_value = F.when(F.col("status") == "ok", "flows").otherwise("quarantine")
    return store.write_table(
        "captures", parsed_df.withColumn("part", partition_value), ["part"]
    ).drop("part")


def read_captured_flows(store: Store) -> DataFrame:
    """Read the parsed flows with their source file name and line number."""
    return (
        store.read_table("captures")
        .where(F.col("part") == "flows")
        .select("file_name", "line_no", *CAPTURE_COLUMNS)
    )


def to_corpus(captured_df: DataFrame) -> DataFrame:
    """Derive the corpus columns ``id``, ``sensor_id`` and ``source_set`` for captured flows.

    Source ids restart at 1 in each file, so ``id`` is a surrogate key hashed from file name and line number.
    Each file is treated as one sensor, and belongs to the test set if its name contains 'testing'.
    """
    is_testing = F.substring_index("file_name", "/", -1).contains("testing")
    return captured_df.withColumns(
        {
            "id": F.xxhash64("file_name", "line_no"),
            "sensor_id": F.xxhash64("file_name"),
            "source_set": F.when(is_testing, "testing").otherwise("training"),
        }
    )


def read_quarantine(store: Store) -> DataFrame:
    """Read the lines that failed validation, with their raw text and error status."""
    quarantine_df = store.read_table("captures").where(F.col("part") == "quarantine")
    return quarantine_df.select("file_name", "line_no", "status", "line_text")
