"""Picking documents out of a corpus by a table of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.config import checkpoint_root, run_dir

# Ids up to this many are sent to all executors (8 bytes each), so that texts need no shuffle.
BROADCAST_IDS = 2_000_000
# The column that tells rows apart where doc_id may be null or repeated.
ROW = "_row_of_the_corpus"

# Texts handed to a Python worker at once; Spark's default of 64 MB is held several times over.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Keep batches of long texts small, unless the session already has a smaller limit."""
    if int(str(spark.conf.get(_BATCH_SETTING)).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ROW, a number that no two rows share: the doc_id if all rows have one of their own.

    Otherwise, rows are numbered in the table's order and stored with their
    numbers, since a table that is read again may be split up in another way.
    """
    ids = docs.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.count("*").alias("_n"))
    if ids.filter("doc_id IS NULL OR _n > 1").limit(1).count() == 0:
        return docs.withColumn(ROW, F.col("doc_id").cast("bigint"))
    folder = run_dir(docs.sparkSession, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def select_documents(
    docs: DataFrame, ids: DataFrame, listed: bool = True, key: str = "doc_id", repeat: bool = False
) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is a doc_id in ``ids`` (or is not, if ``listed`` is false).

    With ``repeat``, a row comes back as often as ``ids`` lists it.
    The ids are stored and counted first; beyond BROADCAST_IDS the join is left to a shuffle.
    """
    checkpoint_root(docs.sparkSession)
    ids = ids.select(F.col("doc_id").cast("bigint").alias(key)).checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, key, "inner" if repeat else "left_semi" if listed else "left_anti").select(docs.columns)
