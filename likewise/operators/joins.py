"""Joins against lookup sides whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.config import BROADCAST_MAX_ROWS


def fits_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``side`` has at most ``max_rows`` rows (counted, not estimated).

    Only ``max_rows + 1`` rows are ever counted, so a huge side stops early.
    """
    return side.limit(max_rows + 1).count() <= max_rows


def all_fit_broadcast(sides: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[bool]:
    """:func:`fits_broadcast` for several sides, counted together in one job."""
    if not sides:
        return []
    tagged = [s.limit(max_rows + 1).select(F.lit(i).alias("_side")) for i, s in enumerate(sides)]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)
    counts = {r["_side"]: r["count"] for r in stacked.groupBy("_side").count().collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(sides))]


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    small_fits: bool | None = None,
) -> DataFrame:
    """Join ``big`` to a lookup side, broadcasting it only when it is proven small.

    ``small_fits`` passes a size check made earlier (see
    :func:`all_fit_broadcast`); otherwise the side is counted here. Beyond
    ``max_rows`` the join is left to the planner (sort-merge with AQE's skew
    splitting), so a lookup side that grows with the data never has to fit in
    one executor's memory.
    """
    fits = fits_broadcast(small, max_rows) if small_fits is None else small_fits
    if fits:
        small = F.broadcast(small)
    return big.join(small, on, how)
