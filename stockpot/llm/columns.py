"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    translate,
    xxhash64,
)

_FRACTION_BITS = 53


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Split text on ASCII whitespace (space, and tab through carriage return)."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def row_key() -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``text``."""
    return struct(col("doc_id").alias("id"), xxhash64(text_or_empty()).alias("digest"))


def tie_breaker(documents: DataFrame) -> Column:
    """Build a sort key from all columns except ``text`` to order rows with the same ``row_key``."""
    escaped_names = [name.replace("`", "``") for name in documents.drop("text").columns]
    return to_json(struct(*(f"`{name}`" for name in escaped_names)))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of ``doc_id`` as text, mod ``n_folds``, is ``fold``; false for null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def random_fraction(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    digest = xxhash64(lit(seed).cast("bigint"), *cols)
    return shiftrightunsigned(digest, 64 - _FRACTION_BITS) / float(1 << _FRACTION_BITS)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that collides with no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
