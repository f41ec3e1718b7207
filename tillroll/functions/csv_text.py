"""Strict CSV parsing with column expressions.

Spark's CSV reader applies one header to all files and tolerates stray quotes. Input files differ in
column order and malformed lines must be detected, so these expressions are used instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Matches a field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def split_into_lines(text: Column) -> Column:
    """Strip the byte-order mark from a file's text and split it on LF or CRLF line endings."""
    body = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def first_line(text: Column) -> Column:
    """Return the first element of ``split_into_lines`` without splitting the whole text."""
    return get(split_into_lines(regexp_extract(text, r"\A[^\n]*+\n?", 0)), 0)


def _extract_raw_fields(line: Column) -> Column:
    """Extract a line's fields with quotes intact, stopping at the first field with a stray or unclosed quote."""
    matched_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def _is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check that the raw fields cover the entire line, which means its quoting is valid."""
    return ~line.contains('"') | (array_join(fields, ",") == line)


def _unquote_fields(fields: Column, line: Column) -> Column:
    """Strip the enclosing quotes from raw fields and unescape doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    return when(line.contains('"'), transform(fields, unquote)).otherwise(fields)


def split_line(df: DataFrame, line_col: str, output_col: str) -> DataFrame:
    """Parse ``line_col`` into an array of fields in ``output_col``, which is null if the quoting is malformed."""
    line, raw_fields = col(line_col), col("_raw")
    parsed_fields = when(
        _is_fully_parsed(raw_fields, line), _unquote_fields(raw_fields, line)
    )
    return (
        df.withColumn("_raw", _extract_raw_fields(line))
        .withColumn(output_col, parsed_fields)
        .drop("_raw")
    )


def find_header_indices(
    header_col: str, headers_by_column: Mapping[str, str]
) -> Column:
    """Return a struct with each column's zero-based index in the ``header_col`` array, or -1 if it is missing."""
    indices = {
        name: array_position(header_col, header).cast("int") - 1
        for name, header in headers_by_column.items()
    }
    return struct(*[index.alias(name) for name, index in indices.items()])
