"""Row key salting: a short checksum prefix distributes adjacent keys across a table."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, crc32, length, lit, substr

from cellferry.functions.binary import long_to_bytes

# Salts are taken from a CRC-32, so they are one to four bytes wide.
SALT_WIDTHS = (1, 2, 3, 4)


def validate_salt_width(width: int) -> None:
    """Raise ``ValueError`` if ``width`` is not a supported salt width."""
    if width not in SALT_WIDTHS:
        raise ValueError(f"a salt has 1 to 4 bytes, not {width}")


def compute_salt(key: Column, width: int) -> Column:
    """Return the ``width`` low-order bytes of the key's CRC-32, big-endian."""
    validate_salt_width(width)
    return long_to_bytes(crc32(key), width)


def salted(key: Column, width: int) -> Column:
    """Prefix the key with its salt."""
    return concat(compute_salt(key, width), key)


def strip_salt(key: Column, width: int) -> Column:
    """Return the logical key by removing the salt prefix, without verifying the salt."""
    validate_salt_width(width)
    return substr(key, lit(width + 1))


def has_logical_key(key: Column, width: int) -> Column:
    """Return whether a stored key is longer than its salt prefix."""
    return length(key) > width
