"""Deterministic keys derived only from column values, so they are stable across runs and tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key serialization format. Stored keys depend on it, so it must never change.
SEPARATOR = "||"
NULL_PLACEHOLDER = "<null>"


def key_text(*cols: Column) -> Column:
    """Concatenate the values into a delimited string, with a placeholder for nulls.

    Values are not escaped, so the literal string ``<null>`` is indistinguishable from a null.
    """
    return F.array_join(
        F.array(*(col.cast("string") for col in cols)), SEPARATOR, NULL_PLACEHOLDER
    )


def fingerprint(*cols: Column) -> Column:
    """Return the hex SHA-256 of :func:`key_text`. Null positions are preserved."""
    return _sha256(key_text(*cols))


def hash_key(*cols: Column | str) -> Column:
    """Return the hex SHA-256 of a natural key. Nulls are skipped along with their separators."""
    return _sha256(F.concat_ws(SEPARATOR, *cols))


def mark_non_nullable(key: Column, default: str | int) -> Column:
    """Mark a null-free key as non-nullable when Spark cannot infer it, so ``default`` goes unused.

    This lets an upsert check for null keys from the schema instead of scanning the data.
    """
    return F.coalesce(key, F.lit(default))


def _sha256(text: Column) -> Column:
    return mark_non_nullable(F.sha2(text, 256), "")
