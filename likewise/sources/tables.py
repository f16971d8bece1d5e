"""Readers for the raw logs and lists, each with its declared schema.

A dataset is either a Parquet folder (for example one directory per day,
``root/day=2026-05-01/...``) or a single Parquet file holding a ``day`` column.
Both read the same way; a ``where`` on ``day`` becomes partition pruning in the
first case and row-group skipping in the second.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likewise import schemas

DEVICE_SOURCES = ("ta", "ad", "ga")
Window = tuple[dt.date, dt.date]  # first and last day


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-split scan over the cluster's cores.

    A log stored as a few large, unsplittable files (one Parquet row group,
    a gzip file) gives fewer input splits than there are cores, and the
    per-row work (hashing every package name) would then run in a handful of
    tasks. Such a scan is repartitioned round-robin to the default
    parallelism; a scan that already has that many splits -- every log at
    production size -- is returned unchanged, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def day_folders(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """The ``day=...`` folders of a log by their day, empty for a log without any. Only names are listed."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/day=*")
    found = [str(f.getPath().toString()) for f in pattern.getFileSystem(conf).globStatus(pattern) or []]
    return {dt.date.fromisoformat(name.rsplit("=", 1)[1]): name for name in found}


def _read_log(spark: SparkSession, schema: T.StructType, path: str, window: Window | None) -> DataFrame:
    """A log, or only the days of ``window``: of a log in day folders, no others are opened or listed."""
    reader = spark.read.schema(schema)
    if window is None:
        return reader.parquet(path)
    folders = day_folders(spark, path)
    if not folders:
        return reader.parquet(path).where(F.col("day").between(F.lit(window[0]), F.lit(window[1])))
    wanted = [folder for day, folder in sorted(folders.items()) if window[0] <= day <= window[1]]
    return reader.option("basePath", path).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def read_device_log(spark: SparkSession, path: str | Mapping[str, str], window: Window | None = None) -> DataFrame:
    """The handset logs, or only their rows from the first to the last day of ``window``.

    ``path`` is either one dataset with a ``source`` column, or a mapping from
    source name (``ta``, ``ad``, ``ga``) to that source's own dataset; the
    sources are then stacked with UNION ALL and tagged with their name.
    """
    if isinstance(path, Mapping):
        parts = [_read_log(spark, schemas.DEVICE_LOG, p, window).withColumn("source", F.lit(name)) for name, p in path.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return spread(out)
    return spread(_read_log(spark, schemas.DEVICE_LOG, path, window))


def read_location_log(spark: SparkSession, path: str, window: Window | None = None) -> DataFrame:
    return spread(_read_log(spark, schemas.LOCATION_LOG, path, window))


def read_ad_events(spark: SparkSession, path: str, window: Window | None = None) -> DataFrame:
    return spread(_read_log(spark, schemas.AD_EVENTS, path, window))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DEVICE_REGISTRY).parquet(path)


def read_value_table(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded list already stored as a one-column ``value`` table."""
    return spark.read.schema(schemas.ID_LIST).parquet(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """A dictionary or weight file stored as ``(line_no, line)`` rows."""
    return spark.read.schema(schemas.NUMBERED_LINES).parquet(path)
