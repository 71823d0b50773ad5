"""Helpers for column names, which may contain dots, spaces or backticks."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold_name(name: str) -> str:
    """Lowercase ASCII letters only, so that name matching is locale-independent."""
    return name.translate(_TO_LOWER)


def quote_name(name: str) -> str:
    """Quote and escape a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_name(name))
