"""Raw logs in bare date or hour folders: ``root/2026-05-01/...`` or ``root/2026/05/01/13/...``.

Such folders carry no ``day=`` names, so the day and hour of a row come from the
path of its file. A folder that still holds ``_temporary`` is being written and
is skipped until it is finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likewise import schemas
from likewise.sources.window import window_bounds

DAILY = "%Y-%m-%d"
HOURLY = "%Y/%m/%d/%H"


def _names(till_day, num_days: int, layout: str) -> list[str]:
    first, _ = window_bounds(till_day, num_days)
    start = dt.datetime.combine(first, dt.time())
    step, n = (dt.timedelta(hours=1), 24 * num_days) if "%H" in layout else (dt.timedelta(days=1), num_days)
    return [(start + i * step).strftime(layout) for i in range(n)]


def finished_folders(spark: SparkSession, root: str, till_day, num_days: int, layout: str = DAILY) -> list[str]:
    """Paths of the window's folders that exist and are not being written any more.

    The driver lists folder names only: at most one per day or hour of the window.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def existing(pattern: str) -> set[str]:
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        return {str(s.getPath().toString()) for s in path.getFileSystem(conf).globStatus(path) or []}

    folders = f"{root.rstrip('/')}/{{{','.join(_names(till_day, num_days, layout))}}}"
    unfinished = {p.rsplit("/", 1)[0] for p in existing(f"{folders}/_temporary")}
    return sorted(existing(folders) - unfinished)


def read_folders(
    spark: SparkSession, root: str, schema: T.StructType, till_day, num_days: int, layout: str = DAILY
) -> DataFrame:
    """The window's rows with their ``day`` (and ``hour``); absent folders add nothing.

    ``schema`` is that of the whole log; what the folder names give is not read
    from the files.
    """
    named = [f for f in schema.fields if f.name in ("day", "hour")]
    stored = T.StructType([f for f in schema.fields if f not in named])
    paths = finished_folders(spark, root, till_day, num_days, layout)
    if not paths:
        return spark.createDataFrame([], schema)
    depth = layout.count("/")
    folder = F.regexp_extract(F.col("_metadata.file_path"), rf"/((?:[^/]+/){{{depth}}}[^/]+)/[^/]+$", 1)
    digits = F.regexp_replace(folder, "[^0-9]", "")
    columns = {"day": F.to_date(F.substring(digits, 1, 8), "yyyyMMdd"), "hour": F.substring(digits, 9, 2).cast("int")}
    rows = spark.read.schema(stored).parquet(*paths)
    return rows.withColumns({f.name: columns[f.name] for f in named}).select(*schema.fieldNames())


def read_device_folders(spark: SparkSession, roots: Mapping[str, str], till_day, num_days: int) -> DataFrame:
    """The handset logs, each source in a root of its own."""
    schema = T.StructType([f for f in schemas.DEVICE_LOG.fields if f.name != "source"])
    parts = [read_folders(spark, p, schema, till_day, num_days).withColumn("source", F.lit(s)) for s, p in roots.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_location_folders(spark: SparkSession, root: str, till_day, num_days: int) -> DataFrame:
    return read_folders(spark, root, schemas.LOCATION_LOG, till_day, num_days)


def read_ad_event_folders(spark: SparkSession, root: str, till_day, num_days: int) -> DataFrame:
    return read_folders(spark, root, schemas.AD_EVENTS, till_day, num_days, HOURLY)


def folder_report(
    spark: SparkSession,
    device_roots: Mapping[str, str],
    location_root: str,
    ad_event_root: str,
    till_day,
    num_days: int,
) -> DataFrame:
    """What each log's folders hold: ``log, day, records, devices, hours`` for every day of the window.

    An absent day counts 0. ``hours`` is the number of hour folders with rows,
    and null for the logs in date folders.
    """
    logs = read_device_folders(spark, device_roots, till_day, num_days).select(
        F.col("source").alias("log"), "day", F.col("deviceId").alias("_id"), F.lit(None).cast("int").alias("hour")
    )
    places = read_location_folders(spark, location_root, till_day, num_days)
    ads = read_ad_event_folders(spark, ad_event_root, till_day, num_days)
    logs = logs.union(places.select(F.lit("location"), "day", "tdid", F.lit(None).cast("int")))
    logs = logs.union(ads.select(F.lit("ad_events"), "day", "tdid", "hour"))
    per_device = logs.groupBy("log", "day", "_id").agg(
        F.count("*").alias("_n"), F.bit_or(F.call_function("shiftleft", F.lit(1), "hour")).alias("_hours")
    )
    held = per_device.groupBy("log", "day").agg(
        F.sum("_n").alias("records"), F.count("_id").alias("devices"), F.bit_count(F.bit_or("_hours")).alias("hours")
    )
    first, _ = window_bounds(till_day, num_days)
    names = [*device_roots, "location", "ad_events"]
    days = spark.range(num_days).select(
        F.explode(F.array(*map(F.lit, names))).alias("log"), F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )
    return days.join(held, ["log", "day"], "left").select(
        "log",
        "day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "devices")],
        F.when(F.col("log") == "ad_events", F.coalesce("hours", F.lit(0))).cast("int").alias("hours"),
    )
