"""Lookup key and checksum expressions for text stored in dictionary tables."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, crc32, lit, lower, right


def collate_binary(text: str | Column) -> Column:
    """Apply binary collation so that text compares by code point regardless of the column's collation."""
    return collate(text, "UTF8_BINARY")


def lookup_key(text: str | Column, length: int | None = None) -> Column:
    """Take the last ``length`` code points (the full text by default), then lowercase them."""
    return lower(
        collate_binary(text)
        if length is None
        else right(collate_binary(text), lit(length))
    )


def checksum(text: str | Column) -> Column:
    """Return the unsigned CRC-32 of the full UTF-8 text, without case normalization."""
    return crc32(collate_binary(text).cast("binary"))


def is_mixed_case(text: str | Column) -> Column:
    """Return whether lowercasing would change the text, or null for null input."""
    return lower(collate_binary(text)) != collate_binary(text)
