"""Parse CSV text into typed values. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from shelfcast.functions.numeric import finite

_BYTE_ORDER_MARK = "\ufeff"
_FIRST_LINE_PATTERN = r"\A\ufeff?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
# A quoted or unquoted field and its trailing comma. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_SCIENTIFIC_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_INTEGER_PATTERN = r"\A(-?[0-9]+)(\.0+)?\z"


def text_lines(text: Column) -> Column:
    """Split text into non-empty lines, stripping line endings and any leading byte-order mark."""
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def first_line(text: Column) -> Column:
    """Return the first line of :func:`text_lines` without splitting the whole text.

    Returns an empty string if there are no lines.
    """
    return regexp_extract(text, _FIRST_LINE_PATTERN, 1)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of raw fields, preserving quotes."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote each one."""
    return transform(split_csv_line(line), unquote)


def parse_value(text: Column, data_type: str, exponents: bool = False) -> Column:
    """Parse a field as ``string``, ``date``, ``double`` or ``bigint`` without trimming it.

    Returns null for empty text, dates that are not valid ``yyyy-MM-dd``, numbers that are not plain
    decimals (such as decimal commas or ``NaN``), and ``bigint`` values with a nonzero fraction.
    Set ``exponents`` to allow scientific notation for doubles.
    """
    if data_type == "string":
        return when(text != "", text)
    if data_type == "date":
        return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    if data_type == "double":
        is_number = text.rlike(_SCIENTIFIC_PATTERN if exponents else _DECIMAL_PATTERN)
        return when(is_number, finite(text.try_cast("double")))
    if data_type == "bigint":
        return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")
    raise ValueError(f"cannot parse CSV text as {data_type}")
