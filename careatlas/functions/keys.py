"""County key normalization and zero-padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_LENGTH = 5


def normal_key(text: str) -> Column:
    """Normalize a trimmed key for landing: map empty to null and strip leading zeros if numeric.

    Zero-padding is inconsistent across files and would otherwise split a county over several rows.
    """
    return F.expr(
        rf"CASE WHEN {text} <> '' THEN regexp_replace({text}, r'^0+(?=[0-9]+\z)', '') END"
    )


def has_county_code(key: str) -> Column:
    """Check whether a key can be padded to a county code; false if null, empty or too long."""
    return F.expr(
        f"{key} IS NOT NULL AND {key} <> '' AND length({key}) <= {CODE_LENGTH}"
    )


def padded_key(key: str) -> Column:
    """Left-pad a key with zeros to five characters, truncating longer keys to the first five."""
    return F.expr(f"lpad({key}, {CODE_LENGTH}, '0')")


def county_code(key: str) -> Column:
    """Convert a key to a five-character county code, or null if the key is invalid."""
    return F.when(has_county_code(key), padded_key(key))


def get_key_variants(key: str) -> list[str]:
    """Return all equivalent forms of a county key, with and without leading zeros."""
    if not 0 < len(key) <= CODE_LENGTH:
        return [key]
    code = key.rjust(CODE_LENGTH, "0")
    return [code[start:] for start in range(CODE_LENGTH) if not code[:start].strip("0")]
