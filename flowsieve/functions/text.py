"""Column expressions for cleaning and formatting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    return trim_whitespace(text) == ""


def column_name(field: Column) -> Column:
    """Convert a header field to a column name by removing byte order marks and surrounding whitespace."""
    return trim_whitespace(F.replace(field, F.lit(BYTE_ORDER_MARK)))


def signature() -> Column:
    """Format a flow's signature as ``proto/service/state``."""
    return F.concat_ws(
        "/", *[fill_unknown(F.col(name)) for name in ("proto", "service", "state")]
    )


def fill_unknown(text: Column) -> Column:
    return F.coalesce(text, F.lit("?"))


def format_timestamp_millis(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating to milliseconds.

    ``date_format`` would convert TIMESTAMP_NTZ values through the session time zone and shift those
    in a daylight saving gap, so this casts to string and pads or truncates the result instead.
    """
    text = timestamp.cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 23, "0"
    )
