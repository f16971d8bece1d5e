"""Column expressions shared by the operators; all run inside the JVM."""

from likewise.functions.hashing import package_hash, salted_bucket
from likewise.functions.sets import merge_sets

__all__ = ["package_hash", "salted_bucket", "merge_sets"]
