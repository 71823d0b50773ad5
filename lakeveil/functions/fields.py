"""Parse and format comma-separated lines, either plain (every comma is a delimiter) or quoted."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeveil.functions.names import fold_name
from lakeveil.functions.text import ascii_lower

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers avoid backtracking and stack overflow on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_WELL_QUOTED_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
# What most CSV readers accept: a quoted part, then an unquoted part in which quotes are literal.
_QUOTED_PART_PATTERN = r'(?:"((?:[^"]++|"")*+)")?+'
_LENIENT_FIELD_PATTERN = rf"{_QUOTED_PART_PATTERN}([^,]*+),"
_CR_TERMINATED_RECORD_PATTERN = (
    rf"({_QUOTED_PART_PATTERN}[^,\r]*+(?:,{_QUOTED_PART_PATTERN}[^,\r]*+)*+)\r"
)


def split_unquoted(line: Column) -> Column:
    """Split a line on every comma, keeping empty and trailing fields; quotes are literal."""
    return F.split(line, ",", -1)


def split_quoted(line: Column) -> Column:
    """Split a line into fields and unquote them; return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted_fields = F.when(
        line.rlike(_WELL_QUOTED_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(split_unquoted(line))


def split_record(record: Column) -> Column:
    """Split a record into fields and unquote them; a quote that doesn't open a field is literal."""
    terminated_record = F.concat(record, F.lit(","))
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(terminated_record, F.lit(_LENIENT_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    unquoted_fields = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda inner, rest: F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(record.contains('"'), unquoted_fields).otherwise(
        split_unquoted(record)
    )


def split_on_carriage_returns(text: Column) -> Column:
    """Split text into records on each unquoted CR. The text must not end inside quotes."""
    records = F.regexp_extract_all(
        F.concat(text, F.lit("\r")), F.lit(_CR_TERMINATED_RECORD_PATTERN), 1
    )
    return F.when(text.contains("\r"), records).otherwise(F.array(text))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def join_unquoted(cells: Sequence[Column], null_value: str) -> Column:
    """Join string cells with commas, without escaping, writing nulls as ``null_value``."""
    return F.array_join(F.array(*cells), ",", null_value)


def join_quoted(cells: Sequence[Column], null_value: str = "") -> Column:
    """Join string cells with commas, quoting every non-null cell."""
    quote, escaped_quote = F.lit('"'), F.lit('""')
    quoted_cells = [
        F.concat(quote, F.replace(cell, quote, escaped_quote), quote) for cell in cells
    ]
    return join_unquoted(quoted_cells, null_value)


def parse_header(header_line: Column) -> Column:
    """Split a header line into lowercased column names for :func:`get_field_by_name`."""
    return split_unquoted(ascii_lower(header_line))


def get_field_by_name(fields: Column, header_names: Column, name: str) -> Column:
    """Return the field for the first matching header name, or null if either is missing."""
    return F.get(fields, F.array_position(header_names, fold_name(name)) - 1)
