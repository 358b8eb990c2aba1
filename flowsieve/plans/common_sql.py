"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from flowsieve.schema import (
    FAMILIES,
    FEATURES,
    HEAVY_TAILED_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END)"


def list_literal(values) -> str:
    return f"[{', '.join(map(repr, values))}]"


def unpivot(table: str, features, id_columns: str) -> str:
    """Build a subquery that unpivots the table to one row per input row and feature, including nulls."""
    unnest_exprs = f"unnest({list_literal(features)}) AS feature, unnest([{', '.join(features)}]) AS value"
    return f"(SELECT {id_columns}, {unnest_exprs} FROM {table})"


def wilson_bound(sign: str) -> str:
    """Build the standard Wilson score interval bound from the ``recall`` and ``support`` columns."""
    margin = (
        "1.96 * sqrt(recall * (1 - recall) / support + 1.96 ^ 2 / (4 * support ^ 2))"
    )
    return f"(recall + 1.96 ^ 2 / (2 * support) {sign} {margin}) / (1 + 1.96 ^ 2 / support)"


FEATURE_COLUMNS = ", ".join(FEATURES)
FAMILY_LIST = list_literal(FAMILIES)
IS_HEAVY = f"list_contains({list_literal(HEAVY_TAILED_FEATURES)}, feature)"
MODEL_SCALE_VALUE = f"(CASE WHEN isfinite(value) THEN if({IS_HEAVY}, ln(1 + greatest(value, 0)), value) END)"

_TRIMMED_TEXT_COLUMNS = ", ".join(f"{trim(name)} AS {name}" for name in TEXT_FEATURES)
# Avoid isnan: DuckDB can optimise it away using Parquet statistics, which do not account for NaN.
_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isfinite({name}) OR isinf({name}), {name}, NULL) AS {name}"
    for name in NUMERIC_FEATURES
)

FLOWS = f"(SELECT * REPLACE ({_TRIMMED_TEXT_COLUMNS}, {trim('attack_cat')} AS attack_cat) FROM flows)"
TRAINING = f"(SELECT * FROM {FLOWS} WHERE source_set = 'training')"
NORMALIZED_FLOWS = f"(SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM {FLOWS})"
FEED = f"(SELECT DISTINCT * REPLACE ({_TRIMMED_TEXT_COLUMNS}) FROM flow_feed)"
EVENTS = "(SELECT DISTINCT *, p_attack >= tau AS alert FROM detector_events)"

RECALL_BOUNDS = (
    f"""if(recall = 0, 0, {wilson_bound("-")}) AS ci_lo, {wilson_bound("+")} AS ci_hi"""
)
