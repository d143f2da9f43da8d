"""Strict string parsers. Invalid values become null, regardless of ANSI mode.

Spark's built-in casts are too lenient for raw files: they accept ``NaN`` and ``1d`` as numbers and
``2025-3`` as a date. These parsers validate the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    try_url_decode,
    when,
)

PLAIN_NUMBER_PATTERN = r"[+-]?+\d{1,300}+(?:\.\d*+)?+"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INTEGER_PATTERN = r"[+-]?\d+"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Matches a comma and the following field. An unterminated quote consumes the rest of the line.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'

# Common formats of a quoted-CSV field, by type. A match is either empty or guaranteed to parse.
MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
FAST_PATH_PATTERNS = {
    "bigint": r"\d{0,18}+",
    "double": f"(?:{PLAIN_NUMBER_PATTERN})?+",
    "date": rf"(?:[12]\d{{3}}-(?:{MONTH_DAY_PATTERN}))?+",
    "string": r'(?:"[^"]*+"|[^",]*+)',
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def to_double(text: Column) -> Column:
    """Parse a finite double. Plain decimals cannot overflow, so most values avoid a second cast."""
    number = text.try_cast("double")
    is_finite = is_full_match(text, PLAIN_NUMBER_PATTERN) | (
        is_full_match(text, NUMBER_PATTERN) & (F.abs(number) < float("inf"))
    )
    return when(is_finite, number)


def parse_coordinate(col_name: str) -> Column:
    """Parse a raw latitude or longitude, which may be padded with spaces."""
    return to_double(trim(col_name))


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(is_full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``string``, ``double``, ``date``, ``int`` or ``bigint``; null if empty or invalid."""
    if data_type in ("int", "bigint"):
        return when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))
    return {"string": non_empty, "double": to_double, "date": to_date}[data_type](text)


def split_lines(body: Column, skip: int = 0) -> Column:
    """Split text on LF or CRLF, dropping the first ``skip`` lines and any empty lines."""
    lines = split(coalesce(body, lit("")), r"\r?\n")
    return F.filter(lines, lambda line, index: (line != "") & (index >= skip))


def quoted_cells(line: Column) -> Column:
    """Split a CSV line into fields, handling double-quoted values."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def unescape_path(path: Column) -> Column:
    """Percent-decode a file path, preserving literal plus signs."""
    return try_url_decode(replace(path, lit("+"), lit("%2B")))
