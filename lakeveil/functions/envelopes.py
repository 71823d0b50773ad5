"""Encode and parse the JSON envelopes exchanged with the encryption service.

A request is ``{"RECORDS": [{"0": "Ada", ...}], "COLUMNS": [{"name": ..., "tablename": ...}],
"aid": ..., "tid": "0"}``. Key "i" of a record holds the cell of COLUMNS entry i. A response has the
same RECORDS and COLUMNS, with the cells protected and the records in request order.
"""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ENVELOPE_SCHEMA = """
    aid string,
    COLUMNS array<struct<name: string, tablename: string>>,
    RECORDS array<map<string, string>>,
    malformed string"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_JSON_PATTERN = rf"{_JSON_STRING_PATTERN}|[\s:,]++|-?[1-9]\d*+|0|true|false|null"
# Matches a single object with no trailing content, containing only cells that Spark reads verbatim.
_SIMPLE_BODY_PATTERN = rf"\A\s*+\{{(?:{_FLAT_JSON_PATTERN}|\[(?:\{{(?:{_FLAT_JSON_PATTERN})*+\}}|[\s,]++)*+\])*+\}}\s*+\z"
_JSON_TOKEN_PATTERN = rf'{_JSON_STRING_PATTERN}|[\[\]{{}}]|[^\s"\[\]{{}},:]+'
# Nesting depth of a cell: body object > array > record object.
_CELL_DEPTH = 3
_ORDINAL_KEY_PATTERN = r"\A(?:0|[1-9][0-9]*)\z"


def encode_record(cells: Sequence[Column]) -> Column:
    """Serialize string cells as a JSON object keyed by position. Null cells are omitted."""
    aliased_cells = [cell.alias(str(position)) for position, cell in enumerate(cells)]
    return F.to_json(F.struct(*aliased_cells), {"ignoreNullFields": "true"})


def quote_cells(body: str) -> str:
    """Convert each non-null, non-string cell in valid JSON to a string of its raw JSON text."""
    parts, copied_until, depth, start = [], 0, 0, 0
    for token in re.finditer(_JSON_TOKEN_PATTERN, body):
        first_char = token[0][0]
        if depth <= _CELL_DEPTH:
            start = token.start()
        ends_nested_cell = first_char in "]}" and depth == _CELL_DEPTH + 1
        is_unquoted_scalar = first_char not in '"[]{}n' and depth <= _CELL_DEPTH
        depth += (first_char in "[{") - (first_char in "]}")
        if ends_nested_cell or is_unquoted_scalar:
            parts += [body[copied_until:start], json.dumps(body[start : token.end()])]
            copied_until = token.end()
    return "".join([*parts, body[copied_until:]])


def parse_body(body: Column) -> Column:
    """Parse a request or response; pass the result to :func:`validate_envelope`.

    Spark would reformat ``1.50`` or ``{"k": 1}``, and ignores trailing content after an object. The
    few bodies that could be affected are first validated and have their cells quoted in Python.
    """

    @F.arrow_udf("string")
    def quote_cells_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(map(_quote_if_valid, bodies.to_pylist()), pa.string())

    complex_body = F.when(~body.rlike(_SIMPLE_BODY_PATTERN), body)
    return F.from_json(
        F.coalesce(quote_cells_udf(complex_body), body),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def validate_envelope(parsed: Column) -> Column:
    """Return a struct of ``aid``, ``COLUMNS`` and ``RECORDS``, with every cell as a string.

    Returns null unless the body is a single JSON object whose two lists are arrays of objects.
    """
    has_null_entry = F.exists(parsed["COLUMNS"], F.isnull) | F.exists(
        parsed["RECORDS"], F.isnull
    )
    return F.when(
        parsed["malformed"].isNull() & ~has_null_entry, parsed.dropFields("malformed")
    )


def get_cell(record: Column, position: Column) -> Column:
    """Return a record's cell for the column at the 0-based ``position``, or null if absent."""
    return F.try_element_at(record, position.cast("string"))


def get_ordered_values(record: Column) -> Column:
    """Return a record's values sorted by numeric key; other keys are ignored."""
    ordinal_entries = F.filter(
        F.map_entries(record), lambda entry: entry["key"].rlike(_ORDINAL_KEY_PATTERN)
    )
    # Keys have no leading zeros, so sorting by (length, key) gives numeric order at any length.
    sortable_entries = F.transform(
        ordinal_entries,
        lambda entry: F.struct(
            F.length(entry["key"]), entry["key"], entry["value"].alias("value")
        ),
    )
    return F.sort_array(sortable_entries)["value"]


def _quote_if_valid(body: str | None) -> str | None:
    """Return the body with its cells quoted, or an empty object if it isn't a JSON object."""
    if body is None:
        return None
    try:
        document = json.loads(body, parse_int=str, parse_constant=int)
    except (ValueError, RecursionError):
        return "{}"
    return quote_cells(body) if isinstance(document, dict) else "{}"
