"""Document fingerprints: quartile digests of hashed byte triplets.

Triplets within a sliding window of five bytes are hashed into 256 buckets. The
digest has one byte for the logarithm of the length and two bits per bucket:
the quartile that its count falls in. Texts that share most of their content
keep most quartiles, so digests are compared by a bounded sum of quartile steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.llm.selection import limit_batches
from likewise.llm.words import mix, slices, text_bytes

BUCKETS = 256
# Documents per range when neighbours are looked up.
RANGE_ROWS = 4000
# One row per range is sent to all executors; larger tables get longer ranges.
MAX_RANGES = 1_000_000
# Places of a triplet's bytes in the window, each kind with its own table of random bytes.
_TRIPLETS = [(0, 1, 2), (0, 1, 3), (0, 2, 4)]
_TABLES = (mix(np.arange(9 * 256)) >> np.uint64(56)).astype(np.uint8).reshape(3, 3, 256)
# Steps between unrelated digests: two random quartiles are 1.25 apart on average.
_UNRELATED = 1.25 * BUCKETS
_LENGTH_STEPS = 8  # per doubling


def digests(column: pa.Array) -> np.ndarray:
    """One row of bytes per text: its length code, then four quartiles to a byte."""
    data, bounds = text_bytes(column)
    n = len(column)
    rows = np.repeat(np.arange(n, dtype=np.int32), np.diff(bounds))
    counts = np.zeros(n * BUCKETS, np.int64)
    for places, tables in zip(_TRIPLETS, _TABLES, strict=True):
        size = max(0, len(data) - places[-1])
        whole = rows[:size] == rows[len(rows) - size :]
        bucket = np.zeros(size, np.uint8)
        for place, table in zip(places, tables, strict=True):
            bucket ^= table[data[place : place + size]]
        counts += np.bincount((rows[:size] * BUCKETS + bucket)[whole], minlength=n * BUCKETS)
    counts = counts.reshape(n, BUCKETS)
    ordered = np.sort(counts, axis=1)
    quartiles = sum((counts > ordered[:, BUCKETS * k // 4 - 1, None]).astype(np.uint8) for k in (1, 2, 3))
    packed = np.bitwise_or.reduce(quartiles.reshape(n, -1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=2)
    length = np.round(np.log2(1 + np.diff(bounds)) * _LENGTH_STEPS).clip(0, 255).astype(np.uint8)
    return np.hstack([length[:, None], packed])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for those as far apart as unrelated ones, or further."""
    steps = np.abs(a[:, :1].astype(int) - b[:, :1]).sum(axis=1)
    for shift in (0, 2, 4, 6):
        steps += np.abs((a[:, 1:] >> shift & 3).astype(int) - (b[:, 1:] >> shift & 3)).sum(axis=1)
    return np.clip(1 - steps / _UNRELATED, 0, 1)


def _edited(text: str, following: str) -> str:
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hexed(rows: np.ndarray, there: np.ndarray | None = None) -> pa.Array:
        return pa.array([r.tobytes().hex() for r in rows], pa.string(), mask=None if there is None else ~there)

    for whole in batches:
        for batch in slices(whole):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            following = batch.column("following").to_pylist()
            there = np.array([t is not None for t in following], bool)
            edited = [_edited(t, f or "") for t, f in zip(texts, following, strict=True)]
            own = digests(pa.array(texts, pa.large_string()))
            other = digests(pa.array(edited, pa.large_string()))
            # The following text is mostly the next row's; only the others are digested again.
            ahead = np.roll(own, -1, axis=0)
            again = [i for i, f in enumerate(following) if i + 1 == len(texts) or f != texts[i + 1]]
            if again:
                ahead[again] = digests(pa.array([following[i] or "" for i in again], pa.large_string()))
            hashes = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(hashes, pa.string(), mask=~there),
                    hexed(own),
                    hexed(other, there),
                    pa.array(likeness(own, other), mask=~there),
                    pa.array(likeness(own, ahead), mask=~there),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def _range_of(column: Column, bounds: list[int], first: int = 0) -> Column:
    """How many bounds are at most the value, by bisection."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    below = _range_of(column, bounds[:middle], first)
    return F.when(column < bounds[middle], below).otherwise(_range_of(column, bounds[middle + 1 :], first + middle + 1))


def with_following(docs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add each document's next text in ascending doc_id (``following``; after the last comes the first).

    Texts are shuffled once, by ranges of doc_id: quantiles, split evenly where
    there are many rows. The first document of a range is also sent to the range
    before it. Every doc_id must be set; rows that repeat one follow each other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = [i / 128 for i in range(129)]
    n, found = docs.agg(F.count("*"), F.percentile_approx("doc_id", cuts, 10_000)).first()
    found = sorted(set(found or [0]))
    splits = max(1, min(-(-n // (range_rows * len(found))), MAX_RANGES // len(found)))
    quantile = _range_of(F.col("doc_id"), found[1:])
    lows = F.array(*map(F.lit, found))
    widths = F.array(*[F.lit(float(max(1, b - a))) for a, b in zip(found, [*found[1:], found[-1] + 1], strict=True)])
    part = (F.col("doc_id").cast("double") - F.get(lows, quantile)) / F.get(widths, quantile) * splits
    at = quantile * splits + F.least(F.greatest(F.floor(part), F.lit(0)), F.lit(splits - 1))
    ranged = docs.withColumn("range", at.cast("int"))
    # One row per range, with the range before it. Before the first of a quantile comes the last of
    # the quantile before, and before the very first the very last.
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id")).withColumn("quantile", F.floor(F.col("range") / splits))
    ends = firsts.groupBy("quantile").agg(F.max("range").alias("end"))
    earlier = F.coalesce(F.lag("end").over(Window.orderBy("quantile")), F.max("end").over(Window.partitionBy(F.lit(0))))
    ends = ends.select("quantile", earlier.alias("earlier"))
    before = F.lag("range").over(Window.partitionBy("quantile").orderBy("range"))
    firsts = firsts.join(F.broadcast(ends), "quantile").select("doc_id", F.coalesce(before, "earlier").alias("before"))
    sent = (
        ranged.join(F.broadcast(firsts), "doc_id", "left")
        .select("doc_id", "text", F.explode(F.array_compact(F.array(
            F.struct(F.col("range"), F.lit(False).alias("copied")),
            F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(True).alias("copied"))),
        ))).alias("to"))
        .select("doc_id", "text", "to.range", "to.copied")
    )
    by_id = Window.partitionBy("range").orderBy("copied", "doc_id", "text")
    return sent.withColumn("following", F.lead("text").over(by_id)).filter("NOT copied").select("doc_id", "text", "following")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint whole texts, and show how the digest bears an edit.

    ``docs`` needs doc_id and text (null: empty). Returns doc_id, n_chars (code
    points), fingerprint, and the same of an edited text, whose last quarter is
    replaced by the start of the next document: edited_sha256,
    edited_fingerprint, near_edited, and near_next, the likeness to the next
    document itself. Equal texts have equal fingerprints. Rows without a doc_id
    have no next document; their edited columns are null.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    limit_batches(docs.sparkSession)
    lone = docs.filter("doc_id IS NULL").withColumn("following", F.lit(None).cast("string"))
    return with_following(docs.filter("doc_id IS NOT NULL")).union(lone).mapInArrow(
        _digest_rows,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of the documents table."""
    return fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
