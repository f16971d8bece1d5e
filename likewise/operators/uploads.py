"""Following every identifier of an uploaded list towards the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.operators.joins import lookup_join
from likewise.operators.seeds import filter_genuine_macs


def trace_identifiers(
    lines: DataFrame, prefixes: DataFrame, registry: DataFrame, features: DataFrame, column: str = "mac"
) -> DataFrame:
    """``value, lines, outcome, devices, with_features`` per distinct uploaded value.

    ``outcome`` tells where a value is lost: 'prefix' (no genuine vendor),
    'unregistered' (no device carries it), 'no_features' (its devices have no
    feature row), or 'matched'. ``devices`` counts the registered devices that
    carry it and ``with_features`` those among them with a feature row.
    """
    listed = lines.groupBy("value").agg(F.count("*").alias("lines"))
    genuine = filter_genuine_macs(listed.select("value"), prefixes).withColumn("_genuine", F.lit(True))
    owned = (
        registry.select(F.col("deviceId").alias("device_id"), F.explode(column).alias("_mac"))
        .where(F.col("_mac").isNotNull())
        .select("device_id", F.lower("_mac").alias("value"))
    )
    # Only pairs with an uploaded genuine value are shuffled and looked up.
    carried = lookup_join(owned, genuine.select("value"), "value", "left_semi").distinct()
    known = features.select("device_id", F.lit(1).alias("_known"))
    found = (
        carried.join(known, "device_id", "left")
        .groupBy("value")
        .agg(F.count("*").alias("devices"), F.count("_known").alias("with_features"))
    )
    outcome = (
        F.when(F.col("_genuine").isNull(), "prefix")
        .when(F.col("devices").isNull(), "unregistered")
        .when(F.col("with_features") == 0, "no_features")
        .otherwise("matched")
    )
    zero = F.lit(0).cast("bigint")
    return (
        listed.join(genuine, "value", "left")
        .join(found, "value", "left")
        .select(
            "value", "lines", outcome.alias("outcome"),
            F.coalesce("devices", zero).alias("devices"), F.coalesce("with_features", zero).alias("with_features"),
        )
    )
