"""Strict parsers for numbers, dates, CSV fields and JSON in string columns.

Malformed input yields null and never fails a job, with or without ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlab.functions import Expr, to_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
CORRUPT_RECORD_FIELD = "_flaw"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Possessive quantifiers prevent a regex stack overflow on very long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _cast_if_matches(text: Expr, pattern: str, data_type: str) -> Column:
    text = to_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text).try_cast(data_type)


def to_number(text: Expr, data_type: str = "bigint") -> Column:
    """Parse a digits-only string as ``data_type``; return null if invalid or out of range."""
    return _cast_if_matches(text, "[0-9]+", data_type)


def to_count(text: Expr) -> Column:
    """Parse a team sheet count of up to nine digits, defaulting to 0 for any other input."""
    return F.coalesce(_cast_if_matches(text, "[0-9]{1,9}", "int"), F.lit(0))


def to_day(text: Expr) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format; return null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def to_moment(text: Expr) -> Column:
    """Parse a ``timestamp_ntz`` in exactly ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def split_csv_line(line: Expr) -> Column:
    """Split a CSV line into unquoted fields, preserving whitespace.

    ``from_csv`` requires the field count in advance, but it varies between files.
    """

    def unquote(field: Column) -> Column:
        content = F.regexp_extract(field, r'(?s)\A"(.*)"\z', 1)
        return F.when(
            field.startswith('"'), F.regexp_replace(content, '""', '"')
        ).otherwise(field)

    terminated_line = F.concat(to_column(line), F.lit(","))
    return F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_PATTERN)), unquote
    )


def parse_strict_json(text: Expr, schema: str) -> Column:
    """Parse strict JSON, setting ``CORRUPT_RECORD_FIELD`` on malformed input or a type mismatch."""
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    return F.from_json(
        to_column(text), f"{schema}, {CORRUPT_RECORD_FIELD} string", options
    )


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse a strict JSON object; return null for any other JSON value."""
    return F.when(
        text.startswith("{"), F.from_json(text, data_type, STRICT_JSON_OPTIONS)
    )


def json_keys(text: Expr) -> Column:
    """Return a JSON object's top-level keys, or null for malformed JSON and non-object values."""
    return F.map_keys(
        F.from_json(to_column(text), "map<string, string>", STRICT_JSON_OPTIONS)
    )


def json_integer(variant: Expr) -> Column:
    """Extract a 32-bit JSON integer from a variant; other values (``"8"``, ``8.0``) yield null."""
    variant = to_column(variant)
    return F.when(
        F.schema_of_variant(variant) == "BIGINT", F.try_variant_get(variant, "$", "int")
    )
