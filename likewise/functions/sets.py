"""Set-valued columns: arrays kept ascending and distinct, and skew-safe set
aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups that a key's sets are merged in before the groups are merged.
MERGE_GROUPS = 32
# Parts of the devices of one day, each placed in one task.
DAY_PARTS = 32


def place_by_day(rows: DataFrame) -> DataFrame:
    """Rows with ``device_id`` and ``day`` placed by day and part of the devices (``_place``).

    Sets grouped by ``device_id, day, _place`` need no further shuffle, and since a
    task then holds few days, they can be stored by day in few files.
    """
    part = F.pmod(F.xxhash64("device_id"), F.lit(DAY_PARTS)).alias("_place")
    return rows.select("*", part).repartition("day", "_place")


def collect_sets(df: DataFrame, keys: Sequence[str], value: str, out: str = "items") -> DataFrame:
    """Ascending set of the non-null ``value``s per key; a key whose values are
    all null keeps an empty set.

    Each map task sends one partial set per key, so of a key holding a large
    share of all rows (a placeholder device id) no more than its distinct
    values leave any task.
    """
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(value)).alias(out))


def merge_sets(
    df: DataFrame, keys: Sequence[str], items: str = "items", groups: int = MERGE_GROUPS, placed: bool = False
) -> DataFrame:
    """Union of the set column ``items`` per key, as an ascending distinct array.

    Sets are shuffled whole and once: a row per item would repeat the key for every
    item. Where they arrive, a key's sets are first merged in ``groups`` groups, so that
    a key with very many sets never holds all their repeats at once. A key
    whose sets are all empty or null stays, with an empty set. Rows that are
    already ``placed`` by some of the keys stay where they are.
    """

    def merged(name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(name)))

    group = F.pmod(F.xxhash64(items), F.lit(groups)).alias("_group")
    rows = df.select(*keys, items)
    parts = (rows if placed else rows.repartition(*keys)).groupBy(*keys, group).agg(merged(items).alias("_part"))
    return parts.groupBy(*keys).agg(F.array_sort(F.array_compact(merged("_part"))).alias(items))
