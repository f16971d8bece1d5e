"""Connected components of a large link table, as rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.config import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it can reach.

    Each round takes the smallest label among an id's neighbours and then the
    label of that label, so the distance covered doubles from round to round.
    Minima are combined before the shuffle and each round is checkpointed. Ids
    must not be null; an empty table has no components.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("id"))
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("_near"))
        )
        closer = labels.join(near, "id").select(
            "id", F.col("component").alias("_old"), F.least("component", "_near").alias("_mid")
        )
        hop = labels.select(F.col("id").alias("_mid"), F.col("component").alias("_hop"))
        labels_next = closer.join(hop, "_mid").select("id", "_old", F.least("_mid", "_hop").alias("component")).checkpoint()
        moved = labels_next.filter("component != _old").limit(1).count()
        labels = labels_next.select("id", "component")
        if not moved:
            return labels
