"""Redaction of a row's own sensitive values from a free-text column copied as plaintext."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.functions.text import ascii_lower
from lakeveil.operators.columns import replace_columns, columns_as_strings

# Shorter values occur inside ordinary words too often to identify anyone.
MIN_VALUE_LENGTH = 3
MASK = "[*]"

_FOLDED, _FOUND = "__folded", "__found"


def redact_own_values(
    df: DataFrame, text_col: str, sensitive_columns: Sequence[str]
) -> DataFrame:
    """Mask each row's ``sensitive_columns`` values in its ``text_col``, without a shuffle.

    Values are trimmed and matched as substrings, ignoring ASCII case. If two matches start at the
    same position, the longer one is used, so an address is masked in full.
    """
    values = F.array(
        *(
            ascii_lower(F.trim(expr))
            for expr in columns_as_strings(df, sensitive_columns)
        )
    )
    matches = F.filter(
        values,
        lambda value: (F.length(value) >= MIN_VALUE_LENGTH)
        & F.col(_FOLDED).contains(value),
    )
    matches_df = df.withColumn(_FOLDED, ascii_lower(column(text_col))).withColumn(
        _FOUND, matches
    )

    # Sort descending so that a value is tried before any of its prefixes.
    escaped_values = F.transform(
        F.sort_array(_FOUND, asc=False),
        lambda value: F.regexp_replace(value, r"\p{Punct}", r"\\$0"),
    )
    pattern = F.concat(F.lit("(?i)"), F.array_join(escaped_values, "|"))
    # The regex is compiled per row, so build it only for the few rows that have a match.
    masked = F.when(
        F.size(_FOUND) > 0, F.regexp_replace(column(text_col), pattern, MASK)
    )
    return replace_columns(
        matches_df, {text_col: masked.otherwise(column(text_col))}
    ).drop(_FOLDED, _FOUND)
