"""From raw documents to training sequences.

Each stage is a function of the session, the documents that its predecessor
kept and the folder of source tables. ``run`` applies all of them and stores
every stage's result before the next one reads it, so a lost executor costs one
stage at most. All stages but the last return documents. They decide on each row
by itself, so a doc_id may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.config import run_dir
from likewise.llm.exact_duplicates import exact_duplicates
from likewise.llm.languages import UNKNOWN, identify_languages, learn_languages
from likewise.llm.mixture import mix_sources
from likewise.llm.near_duplicates import near_duplicate_groups
from likewise.llm.packing import pack_documents, tokenizer_file
from likewise.llm.selection import ROW, number_rows, select_documents


def _by_row(docs: DataFrame) -> DataFrame:
    """Numbered rows with their number as doc_id."""
    return docs.withColumn("doc_id", F.col(ROW)).drop(ROW)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter. A null lang becomes the predicted one."""
    whole = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    # Without a single labelled document every language is unknown, which says nothing about the texts.
    found = identify_languages(whole, learn_languages(docs), ["text", "others"]).filter(
        (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")
    )
    columns = {c: F.col("text" if c == "text" else f"others.`{c}`") for c in docs.columns}
    columns["lang"] = F.coalesce(columns["lang"], F.nullif("lang_pred", F.lit(UNKNOWN)))
    return found.select(*[column.alias(c) for c, column in columns.items()])


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all rows with the same text: the smallest doc_id, or the first row if ids are null or repeated."""
    rows = number_rows(docs)
    return select_documents(rows, exact_duplicates(_by_row(rows)).filter("NOT kept"), listed=False, key=ROW).drop(ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group."""
    rows = number_rows(docs)
    return select_documents(rows, near_duplicate_groups(_by_row(rows)).filter("NOT kept"), listed=False, key=ROW).drop(ROW)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose nine tenths as many words as there are, English with the weight of three other languages.

    Sources over their share are thinned out; documents of scarce ones come up to four times.
    """
    rows = number_rows(docs)
    chosen = mix_sources(_by_row(rows), ["lang", "source"], {("en",): 3.0}, share=0.9, max_epochs=4)
    return select_documents(rows, chosen, key=ROW, repeat=True).drop(ROW)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_identified),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
