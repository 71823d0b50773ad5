"""Lossless conversion of column values to and from strings, and normalization for matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from lakeveil.functions.times import ntz_to_timestamp, timestamp_to_ntz

_NESTED_TYPES = (StructType, ArrayType, MapType)

# Spark's JSON defaults truncate nested timestamps to milliseconds and use the session time zone.
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value of any type to a string that :func:`from_text` can parse.

    Nested values become JSON, binary values become hex, and timestamps are formatted in UTC.
    Nulls are preserved.
    """
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(value, _JSON_OPTIONS)
    if isinstance(data_type, BinaryType):
        return F.lower(F.hex(value))
    if isinstance(data_type, TimestampType):
        return timestamp_to_ntz(value).cast("string")
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse the output of :func:`to_text` as ``data_type``. Invalid input yields null."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, _NESTED_TYPES):
        return F.from_json(text, data_type, _JSON_OPTIONS)
    if isinstance(data_type, BinaryType):
        return F.unhex(text)
    if isinstance(data_type, TimestampType):
        return ntz_to_timestamp(text.try_cast("timestamp_ntz"))
    return text.try_cast(data_type)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, preserving string length and accented characters."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is several times faster than ``translate`` and equivalent on ASCII text.
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def normal_email(address: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it is blank."""
    return F.when(F.trim(address) != "", ascii_lower(F.trim(address)))


def normal_phone(phone: Column) -> Column:
    """Strip everything but the digits 0-9 from a phone number. Return null if none remain."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))
