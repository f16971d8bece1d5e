"""Hashes of package names and device ids, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def package_hash(name: Column | str) -> Column:
    """Integer of the first 15 hex digits of the MD5 of the UTF-8 text.

    This is the hash behind the installed-app keys and the app dictionaries,
    so running package names hash into the same key space. 15 hex digits are
    60 bits, so the value is a non-negative bigint. A null name gives null.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("bigint")


def salted_bucket(salt: str, key: Column | str, buckets: int) -> Column:
    """Deterministic bucket ``H(salt || key) mod buckets`` of a key.

    Used for reproducible sampling and hold-out splits: the bucket depends only
    on the key, never on partitioning or on the order of rows.
    """
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(package_hash(F.concat(F.lit(salt), c)), F.lit(buckets))


def xxhash_package(name: Column | str) -> Column:
    """Spark's 64-bit xxHash of the name (seed 42); a null name gives null."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(c.isNotNull(), F.xxhash64(c))


# Package hashes selectable by name (command line, configuration).
PACKAGE_HASHES = {"md5-60": package_hash, "xxhash64": xxhash_package}
