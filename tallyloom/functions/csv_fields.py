"""Column expressions for strict parsing of individual CSV lines.

Spark's CSV reader tolerates stray quotes and assumes one header for a whole directory. Reseller files
each have their own header, and malformed lines must be rejected rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, TimestampNTZType

# A field is either quoted (inner quotes doubled) or has no quotes. Possessive quantifiers keep matching time linear.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"

# Required formats for integer and timestamp fields.
TYPE_PATTERNS = {
    LongType(): r"\A[+-]?[0-9]+\z",
    TimestampNTZType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def split_lines(text: Column, limit: int = -1) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(text, r"\r?\n", limit)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Empty or incorrectly quoted lines yield an empty array."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return (
        F.when(line == "", F.array())
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(VALID_LINE_PATTERN), F.transform(raw_fields, _unquote))
        .otherwise(F.array())
    )


def is_malformed(field: Column, data_type: DataType) -> Column:
    """Flag non-null fields that are invalid for ``data_type`` (64-bit integer or ``yyyy-MM-ddTHH:mm:ss`` timestamp)."""
    return field.isNotNull() & (
        ~field.rlike(TYPE_PATTERNS[data_type]) | field.try_cast(data_type).isNull()
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
