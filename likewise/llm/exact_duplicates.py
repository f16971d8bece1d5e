"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size. Equal blocks at one place get the same
integer name, the smallest doc_id that has the block there; then adjacent names
are paired and the pairs named in the same way, until each document has a
single name: the smallest doc_id with the same text. Names are compared by
content, never by hash, so different texts cannot share one. Everything is a
DataFrame aggregation or join; a block that very many documents share is
reduced to one row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.config import checkpoint_root

BLOCK_CHARS = 4096
# Runs of white space other than a single space, which needs no change.
_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replace ``content`` by a name: the smallest doc_id with this content in a text of this length and place."""
    place = ["n_chars", "block", *content]
    names = rows.groupBy(*place).agg(F.min("doc_id").alias("name"))
    return rows.join(names, place).select("doc_id", "text_sha256", "n_chars", "block", "name").checkpoint()


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find documents whose texts are equal once every run of white space is one space.

    ``docs`` needs doc_id and text; other columns are ignored, and a null text
    counts as empty. Returns doc_id, keep_id (the smallest doc_id with that
    text), group_size (documents with it), kept (doc_id = keep_id) and
    text_sha256 of the normalised text. doc_id must identify a text: rows
    repeated with both come back once. Rows without a doc_id cannot be named;
    each comes back with a null keep_id, group_size 1 and kept = true.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.regexp_replace(F.coalesce("text", F.lit("")), _RUNS, " ").alias("text"),
    )
    blocks = (
        texts.filter("doc_id IS NOT NULL")
        .select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.length("text").alias("n_chars"),
            F.posexplode_outer(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))),
        )
        .select("doc_id", "text_sha256", "n_chars", F.coalesce("pos", F.lit(0)).alias("block"),
                F.coalesce("col", F.lit("")).alias("content"))
    )
    level = _named(blocks, ["content"])
    done = level.filter(F.col("n_chars") <= block_chars)
    level = level.filter(F.col("n_chars") > block_chars)
    last = level.agg(F.max("block")).first()[0] or 0
    while last > 0:
        pairs = (
            level.groupBy("doc_id", "text_sha256", "n_chars", F.expr("block div 2").cast("int").alias("block_pair"))
            # Texts of one length have a right neighbour at the same places, so 0 for none is no clash.
            .agg(F.max(F.when(F.col("block") % 2 == 0, F.col("name"))).alias("left_name"),
                 F.coalesce(F.max(F.when(F.col("block") % 2 == 1, F.col("name"))), F.lit(0)).alias("right_name"))
            .withColumnRenamed("block_pair", "block")
        )
        level = _named(pairs, ["left_name", "right_name"])
        last //= 2
    named = done.union(level).select("doc_id", "text_sha256", F.col("name").alias("keep_id")).distinct()
    sizes = named.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    nameless = texts.filter("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("bigint").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), F.sha2("text", 256).alias("text_sha256"),
    )
    return (
        named.join(sizes, "keep_id")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
        .union(nameless)
    )


def document_copies(spark, data_dir: str) -> DataFrame:
    """Exact duplicates in the documents table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
