"""Near-duplicate groups by a multi-index Hamming join over b-bit MinHash signatures.

A signature has ``POSITIONS`` MinHash values of 16 bits each. It is split into
``POSITIONS / WIDTH`` chunks; by the pigeonhole principle, two signatures that
differ in fewer than two positions per chunk on average agree in some chunk but
for one position at most. Enumerating the position that may be wrong gives
``WIDTH`` keys per chunk, so an equi-join on keys finds every pair of
signatures up to distance 2 * chunks - 1. Candidates are confirmed on the full
shingle sets.

Groups of copies never become all their pairs. Equal sets are folded first.
Each bucket then links its members to the one with the most keys in common with
others, and only members that are still in different components afterwards are
compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.config import checkpoint_root
from likewise.llm.components import components
from likewise.llm.selection import limit_batches, select_documents
from likewise.llm.words import mix, shingle_sets, slices

# At a similarity of 0.8, a chunk of 6 positions has one error at most with
# probability 0.655, so all 10 chunks fail for 1 pair in 40,000; more similar
# pairs are missed far more rarely.
POSITIONS = 60
WIDTH = 6
# The low bits of all positions are kept as planes of 60 bits each. Two texts at a
# similarity of 0.8 differ there in 10.5 positions on average (deviation 2.9); more
# than 24 happens to fewer than 1 pair in 100,000.
PLANES = 3
MAX_APART = 24

# Bits of a set's parity sketch. Every shingle turns one bit over, so two sketches differ in
# no more bits than the sets have shingles apart: a bound that never leaves out a link. It tells
# sets of up to about 2,000 shingles apart; longer ones are compared in full.
PARITY_BITS = 1024
_ODD = [f"odd_{i}" for i in range(PARITY_BITS // 64)]

_FACTORS = mix(np.arange(1000, 1000 + POSITIONS)) | np.uint64(1)
_SALTS = mix(np.arange(2000, 2000 + POSITIONS))
_MARK = [*(f"plane_{i}" for i in range(PLANES)), "size"]
_SIZE_STEPS = 64  # set sizes are compared in steps of 2^(1/64)

_SIGNED = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
     ("planes", pa.list_(pa.int64())), ("odd", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))]
)


def _signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 16-bit MinHash values per non-empty set."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((len(starts), POSITIONS), np.uint64)
    for j in range(POSITIONS):
        out[:, j] = np.minimum.reduceat(sets * _FACTORS[j] ^ (sets >> np.uint64(32)), starts) if len(starts) else 0
    return mix(out) & np.uint64(0xFFFF)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """For each chunk and each position that may be wrong: a hash of the chunk's other positions."""
    terms = mix(signatures + _SALTS).reshape(len(signatures), -1, WIDTH)
    others = terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms
    return mix(others.reshape(len(signatures), POSITIONS) + _SALTS)


def _planes(signatures: np.ndarray) -> np.ndarray:
    """The lowest bits of all positions: one number for the first bits, one for the second, ..."""
    bits = signatures[:, None, :] >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.bitwise_or.reduce(bits << np.arange(POSITIONS, dtype=np.uint64), axis=2)


def _parities(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every non-empty set and each of PARITY_BITS classes of hashes, whether it holds an odd number of them."""
    sizes = np.diff(offsets)
    sizes = sizes[sizes > 0]
    ends, out = np.cumsum(sizes), []
    for first in range(0, len(sizes), 1024):  # bounds the counters
        some = sizes[first : first + 1024]
        start = ends[first] - sizes[first]
        place = (mix(sets[start : start + some.sum()]) >> np.uint64(32)).astype(np.int64) % PARITY_BITS
        counts = np.bincount(place + np.repeat(np.arange(len(some)) * PARITY_BITS, some), minlength=len(some) * PARITY_BITS)
        out.append(np.packbits((counts & 1).astype(bool)).view(np.uint64).reshape(len(some), -1))
    return np.concatenate(out) if out else np.zeros((0, len(_ODD)), np.uint64)


def _lists(full: np.ndarray, values: np.ndarray) -> pa.Array:
    """A list column with a row of ``values`` for every full row and empty lists for the others."""
    ends = np.concatenate([[0], np.cumsum(full * values.shape[1])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64).ravel()))


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                sets, offsets = shingle_sets(batch.column("text"), size)
                n = np.diff(offsets)
                full = n > 0
                signatures = _signatures(sets, offsets)
                folded = np.zeros((2, len(n)), np.uint64)
                if full.any():
                    starts = offsets[:-1][full]
                    folded[0, full] = np.add.reduceat(mix(sets), starts)
                    folded[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5DEECE66D)), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64())]
                    + [pa.array(x.view(np.int64)) for x in folded]
                    + [_lists(full, x) for x in (_planes(signatures), _parities(sets, offsets), _keys(signatures))],
                    schema=_SIGNED,
                )

    return run


def _similar(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for half in slices(whole, "text_a"):
                for batch in slices(half, "text_b"):
                    left, a = shingle_sets(batch.column("text_a"), size)
                    right, b = shingle_sets(batch.column("text_b"), size)
                    keep = np.zeros(batch.num_rows, bool)
                    for i in range(batch.num_rows):
                        x, y = left[a[i] : a[i + 1]], right[b[i] : b[i + 1]]
                        both = np.concatenate([x, y])
                        both.sort()
                        shared = int((both[1:] == both[:-1]).sum())
                        keep[i] = shared > 0 and 100 * shared >= percent * (len(both) - shared)
                    yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose full shingle sets are similar enough.

    Only texts of documents in a pair are shuffled: their ids are broadcast if
    they are few enough (counted first), else joined by a shuffle.
    """
    texts = select_documents(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_similar(size, percent), "a bigint, b bigint")
    )


def _close(percent: int, left: str, right: str) -> Column:
    """What every similar pair fulfils (but for rare signatures): few positions apart, sizes within the threshold."""
    apart = F.lit(0).cast("bigint")
    for p in _MARK[:PLANES]:
        apart = apart.bitwiseOR(F.col(f"{left}{p}").bitwiseXOR(F.col(f"{right}{p}")))
    small = F.least(f"{left}size", f"{right}size")
    return (F.bit_count(apart) <= MAX_APART) & (
        F.greatest(f"{left}size", f"{right}size") - small <= math.ceil(_SIZE_STEPS * math.log2(100 / percent)) + 1
    )


def _may_be_similar(percent: int, left: str, right: str) -> Column:
    """What every similar pair fulfils without exception: no more odd bits apart than the threshold allows shingles."""
    apart = sum(F.bit_count(F.col(f"{left}{c}").bitwiseXOR(F.col(f"{right}{c}"))) for c in _ODD)
    return apart * (100 + percent) <= (F.col(f"{left}n_shingles") + F.col(f"{right}n_shingles")) * (100 - percent)


def _mixed(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Buckets with members in several components; ``main`` is the component with most of them."""
    labels = components(links).withColumnRenamed("id", "doc_id")
    placed = shared.join(labels, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id")).drop("component", "ties")
    parts = placed.groupBy("key", "part").agg(F.count("*").alias("_n"))
    several = parts.groupBy("key").agg(F.count("*").alias("_parts"), F.max_by("part", "_n").alias("main")).filter("_parts > 1")
    return placed.join(several.drop("_parts"), "key").checkpoint()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per document: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (doc_id = component_id). A document without words, or
    with a null text, is linked with nothing. A row without a doc_id comes back
    alone with a null component_id and kept = true. Rows that repeat a doc_id
    count as one document for links; each comes back.
    """
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = docs.mapInArrow(
        _sign(shingle_words), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, planes array<bigint>, odd array<bigint>, keys array<bigint>"
    ).checkpoint()
    named = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets become one: its smallest document stands for all.
    same = ["n_shingles", "set_a", "set_b"]
    smallest = named.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("_copies"))
    copies = (
        named.select("doc_id", *same)
        .join(smallest.filter("_copies > 1").drop("_copies"), same)
        .filter("doc_id != first_id")
        .select("doc_id", "first_id")
        .distinct()
        .checkpoint()
    )
    distinct = named.join(copies, "doc_id", "left_anti")
    members = distinct.select("doc_id", F.explode("keys").alias("key"))
    repeated = members.groupBy("key").agg(F.count("*").alias("_n")).filter("_n > 1")
    shared = members.join(repeated, "key").checkpoint()
    # The original of a group of copies shares the most keys: the best hub of its buckets.
    ties = shared.groupBy("doc_id").agg((F.sum("_n") * 1024 + F.pmod(F.hash("doc_id"), F.lit(1024))).alias("ties"))
    size = F.floor(F.log2("n_shingles") * _SIZE_STEPS).cast("int").alias("size")
    marks = distinct.select("doc_id", *[F.get("planes", F.lit(i)).alias(f"plane_{i}") for i in range(PLANES)], size)
    shared = shared.drop("_n").join(marks.join(ties, "doc_id"), "doc_id").checkpoint()
    hubs = shared.groupBy("key").agg(*[F.max_by(c, "ties").alias(f"hub_{c}") for c in ("doc_id", *_MARK)])
    near = _close(percent, "", "hub_") & (F.col("doc_id") != F.col("hub_doc_id"))
    pairs = (
        shared.join(hubs, "key")
        .filter(near)
        .select(F.least("doc_id", "hub_doc_id").alias("a"), F.greatest("doc_id", "hub_doc_id").alias("b"))
        .distinct()
        .checkpoint()
    )
    links = confirmed(pairs, docs, shingle_words, percent).checkpoint()

    # Members outside their bucket's main component are compared with all in other components.
    parities = distinct.select("doc_id", "n_shingles", *[F.get("odd", F.lit(i)).alias(c) for i, c in enumerate(_ODD)])
    mixed = _mixed(shared, links).join(parities.distinct(), "doc_id")
    columns = ("doc_id", *_MARK, "part", "main", "n_shingles", *_ODD)
    sides = [mixed.select("key", *[F.col(c).alias(f"{s}_{c}") for c in columns]) for s in "lr"]
    across = (
        sides[0].filter("l_part != l_main")
        .join(sides[1], "key")
        .filter((F.col("l_part") != F.col("r_part")) & _close(percent, "l_", "r_") & _may_be_similar(percent, "l_", "r_"))
        .select(F.least("l_doc_id", "r_doc_id").alias("a"), F.greatest("l_doc_id", "r_doc_id").alias("b"))
        .distinct()
        .join(pairs, ["a", "b"], "left_anti")
        .checkpoint()
    )
    links = links.union(confirmed(across, docs, shingle_words, percent)).union(
        copies.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    )
    groups = components(links).withColumnRenamed("id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles")
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on pairs of words."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
