"""Strict parsing of CSV lines and fields.

Spark's casts trim whitespace and accept many formats, and its CSV parser repairs malformed quotes.
The loader needs the stricter rules below to report exactly why a line is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and non-recursive, regardless of line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Captures a field without its enclosing quotes. Expects a valid line with a trailing comma appended.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'

# The only accepted number and timestamp formats.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]",
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, with empty fields as null. Malformed quoting returns null."""
    return F.transform(split_raw_fields(line), field_text)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Malformed quoting returns null.

    When the schema is known, apply `field_text` to each field: that supports codegen, while `split_fields` is
    interpreted.
    """
    # Fast path: most lines quote all fields or none, with no embedded commas or quotes, so a plain split is enough.
    unquoted = F.replace(line, F.lit('"'))
    all_quoted = F.concat(
        F.lit('"'), F.replace(unquoted, F.lit(","), F.lit('","')), F.lit('"')
    )
    is_simple = ~line.contains('"') | (line == all_quoted)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(is_simple, F.split(unquoted, ",", -1)).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unescape the quotes in a field from `split_raw_fields`, or return null if it is empty."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))


def parse_field(text: Column, sql_type: str, subseconds: bool = False) -> Column:
    """Parse `text` as `sql_type`, returning null if it is malformed or out of range.

    Set `subseconds` to allow fractional seconds in timestamps.
    """
    if sql_type == "string":
        return text
    if sql_type == "boolean":
        return F.when(text.isin("0", "1"), text == "1")
    fraction_pattern = (
        r"(?:\.[0-9]{1,6})?" if subseconds and sql_type == "timestamp_ntz" else ""
    )
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[sql_type]}{fraction_pattern}\z"),
        text.try_cast(sql_type),
    )


def has_type_mismatch(text: Column, sql_type: str) -> Column:
    """Check whether `text` is non-null but cannot be parsed as `sql_type`."""
    return text.isNotNull() & parse_field(text, sql_type).isNull()
