"""Global positions (1..N) over a total order, without a single-partition window.

Spark's ``row_number()`` over an un-partitioned window moves every row into one
task. Here the rows are range-partitioned and sorted, each row takes its
in-partition offset from ``monotonically_increasing_id`` (partition index in
the high bits, record number in the low 33), and per-partition row counts --
one row per partition -- give each partition's starting position. The sorted
rows are checkpointed first, so both passes see the same placement even if an
executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.config import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position (bigint) of each row in ``order``.

    ``order`` must be a total order (break ties with a key) for the positions
    to be reproducible. The result keeps the sorted placement: reading its
    partitions in index order gives the rows in position order.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    starts = (
        tagged.groupBy("_part")
        .agg(F.count("*").alias("_n"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_start")
    )
    out = tagged.join(F.broadcast(starts), "_part").withColumn(
        name, (F.col("_start") + F.col("_local") + 1).cast("bigint")
    )
    return out.drop("_mid", "_part", "_local", "_start")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own best ``k`` and only those are merged, so the ranking window afterwards
    sees at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
