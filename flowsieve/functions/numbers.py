"""Column expressions for cleaning numeric values and building literals."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def is_finite(number: Column | str) -> Column:
    """Return whether the value is finite, or null for null. NaN is false because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def _try_cast_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. A plain cast would also accept '7d' and 'inf'."""
    return finite_or_null(_try_cast_decimal(text))


def parse_decimals(texts: Column | str) -> Column:
    """Apply ``parse_decimal`` to an array. Uses two transforms because one lambda would evaluate the cast twice."""
    return F.transform(F.transform(texts, _try_cast_decimal), finite_or_null)


def not_below_zero(number: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(number <= 0, 0.0).otherwise(number)


def clipped_log1p(number: Column) -> Column:
    """Compute ln(1 + max(x, 0)) to compress a heavy-tailed distribution."""
    return F.log1p(not_below_zero(number))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a single literal from a list or dictionary of any size. Catalyst constant-folds the JSON parsing."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
