"""Strict parsing and quoting of individual CSV lines, for uploads that require line-level validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    when,
)

from roomtide.functions.clock import ColumnLike, as_column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long malformed lines.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
INTEGER_PATTERN = r"\A-?[0-9]++\z"


def split_fields(line: ColumnLike, num_fields: int) -> Column:
    """Split a line into unquoted fields, or return null unless it has exactly ``num_fields`` well-formed fields.

    A well-formed field either has no commas or double quotes, or is double-quoted with embedded quotes doubled.
    """
    line = as_column(line)
    pattern = r"\A" + ",".join([FIELD_PATTERN] * num_fields) + r"\z"
    plain = split(line, ",", num_fields + 1)
    quoted = array(
        *(
            _unquote(regexp_extract(line, pattern, group + 1))
            for group in range(num_fields)
        )
    )
    return when(~line.contains('"'), when(size(plain) == num_fields, plain)).when(
        line.rlike(pattern), quoted
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def quote_field(text: ColumnLike) -> Column:
    """Format ``text`` as a CSV field, quoting it only if it is empty or has a comma, double quote or line break."""
    text = as_column(text)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when((text == "") | text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def parse_strict_timestamp(text: ColumnLike) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with a space or ``T`` separator, or return null if invalid."""
    return when(
        as_column(text).rlike(TIMESTAMP_PATTERN),
        as_column(text).try_cast("timestamp_ntz"),
    )


def parse_strict_int(text: ColumnLike) -> Column:
    """Parse ASCII digits with an optional minus sign as a 32-bit integer, or return null if invalid or out of range."""
    return when(as_column(text).rlike(INTEGER_PATTERN), as_column(text).try_cast("int"))
