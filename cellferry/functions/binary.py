"""Conversions between typed values and binary cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    expr,
    floor,
    java_method,
    length,
    lit,
    lpad,
    sha2,
    substring,
    try_validate_utf8,
    unhex,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_LONG_BYTES = 8
_SHA256_BYTES = 32


def long_to_bytes(value: Column, width: int = _LONG_BYTES) -> Column:
    """Return the ``width`` low-order bytes of an integer in big-endian two's complement."""
    encoded = unhex(lpad(F.hex(value.cast("long")), 2 * _LONG_BYTES, "0"))
    return (
        encoded
        if width == _LONG_BYTES
        else substring(encoded, _LONG_BYTES - width + 1, width)
    )


def bytes_to_long(value: Column) -> Column:
    """Decode a signed big-endian integer, returning null unless the value is exactly eight bytes."""
    return when(length(value) == _LONG_BYTES, conv(F.hex(value), 16, -10).cast("long"))


def bytes_to_text(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(value.cast("string"))


def to_bytes(value: Column, data_type: DataType) -> Column:
    """Encode a typed column as a binary cell value.

    Text becomes UTF-8, a boolean one byte, and integers and floats eight big-endian bytes. Dates
    and timestamps become epoch milliseconds; those without a time zone are treated as UTC.
    """
    match data_type:
        case BinaryType() | StringType():
            return value.cast("binary")
        case BooleanType():
            return long_to_bytes(-value.cast("long"), 1)
        case IntegralType():
            return long_to_bytes(value)
        case FloatType() | DoubleType():
            return long_to_bytes(_double_to_ieee_bits(value.cast("double")))
        case TimestampType():
            return long_to_bytes(unix_millis(value))
        case TimestampNTZType() | DateType():
            return long_to_bytes(_to_utc_millis(value.cast("timestamp_ntz")))
    raise TypeError(
        f"no byte encoding for {data_type.simpleString()}; cast the column first"
    )


def fingerprint(value: Column) -> Column:
    """Return a fingerprint for comparisons: the value itself if under 32 bytes, otherwise its SHA-256."""
    needs_hash = length(value) >= _SHA256_BYTES
    return when(needs_hash, unhex(sha2(value, 256))).otherwise(value)


def folder_name(text: Column) -> Column:
    """Encode text as a folder name that won't collide on any file system. Simple lowercase names are unchanged."""
    encoded = concat(lit("0x"), F.hex(fingerprint(text.cast("binary"))))
    return when(text.rlike(r"\A[a-z][a-z0-9._-]{0,63}\z"), text).otherwise(encoded)


def _double_to_ieee_bits(value: Column) -> Column:
    bits = java_method(lit("java.lang.Double"), lit("doubleToLongBits"), value)
    return when(value.isNotNull(), bits)


def _to_utc_millis(local_time: Column) -> Column:
    elapsed = local_time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return floor(elapsed.cast("interval second").cast("decimal(19,6)") * 1000)
