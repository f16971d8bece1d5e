"""The trie of all conversation prefixes, without building any conversation.

A run of turns has a fingerprint, a pair of products modulo 2^64, and the
fingerprint of two runs in a row follows from theirs. A conversation that opens
with another one's turns is therefore known by combining that head with its own
tail; no text is copied. Prefixes with one fingerprint are a node of the trie,
once they also agree on the digest of their last turn.

Every node belongs to its smallest member. A conversation then owns one unbroken
stretch of its own path, so sums over subtrees are sums over members and need
no walk from level to level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from likewise.config import run_dir
from likewise.llm.selection import limit_batches

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_INVERSES = tuple(pow(b, -1, 1 << 64) for b in _BASES)
_KEY = ["depth", "a", "b"]
# Ids joined to one text before a node's ids are hashed in order.
_CHUNK = 4096


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _fingerprint_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of sorted conversations and multiply up each one's whole run and its run after the head."""
    conv, place = None, 0
    whole = tail = power = (0, 0)
    for batch in batches:
        places, out = [], []
        for conv_id, head, role, text in zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True):
            if conv_id != conv:
                conv, place, whole, tail, power = conv_id, 0, (0, 0), (0, 0), (1, 1)
            place += 1
            digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            turn = int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little")
            whole = tuple((w * base + t) & 0xFFFFFFFFFFFFFFFF for w, base, t in zip(whole, _BASES, turn, strict=True))
            if place > head:
                tail = tuple((w * base + t) & 0xFFFFFFFFFFFFFFFF for w, base, t in zip(tail, _BASES, turn, strict=True))
                power = tuple(p * base & 0xFFFFFFFFFFFFFFFF for p, base in zip(power, _BASES, strict=True))
            places.append((place, len(text)))
            out.append((*turn, *whole, *tail, *power))
        if places:
            counts = [pa.array(c, pa.int64()) for c in zip(*places, strict=True)]
            columns = [batch.column(0), batch.column(1), batch.column(4), *counts, *[_signed(c) for c in zip(*out, strict=True)]]
            yield pa.RecordBatch.from_arrays(columns, _TURN_COLUMNS)


_TURN_COLUMNS = "conv_id head base place n_chars turn_a turn_b whole_a whole_b tail_a tail_b power_a power_b".split()


@F.pandas_udf(LongType())
def _combine(head: pd.Series, power: pd.Series, tail: pd.Series) -> pd.Series:
    """The product of a head and a tail; ``power`` belongs to the tail's length."""
    return pd.Series(head.to_numpy(np.int64) * power.to_numpy(np.int64) + tail.to_numpy(np.int64))


def _without_last(lane: int):
    inverse = np.uint64(_INVERSES[lane]).astype(np.int64)

    @F.pandas_udf(LongType())
    def shorter(product: pd.Series, turn: pd.Series) -> pd.Series:
        return pd.Series((product.to_numpy(np.int64) - turn.to_numpy(np.int64)) * inverse)

    return shorter


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's sorted texts joined by commas, one text at a time."""
    key, digest = None, None

    def row() -> pa.RecordBatch:
        columns = [pa.array([v], pa.int64()) for v in key]
        return pa.RecordBatch.from_arrays([*columns, pa.array([digest.hexdigest()])], [*_KEY, "ends_sha256"])

    for batch in batches:
        done = []
        for *found, text in zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True):
            if found == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append(row())
                key, digest = found, hashlib.sha256()
            digest.update(text.encode())
        yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
    if key is not None:
        yield row()


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: conv_id, its key, its last turn, and where that turn is stored."""
    found = ["conv_id", "depth", "a", "b", "turn_a", "turn_b", "n_chars", "turn_conv_id", "turn_place"]
    convs = turns.where("place = 1").select("conv_id", "head", "base")
    zero = F.lit(0).cast("bigint")
    roots = convs.select("conv_id", *[zero.alias(c) for c in found[1:7]], *[F.lit(None).cast("bigint").alias(c) for c in found[7:]])
    opening = turns.select(
        F.col("conv_id").alias("turn_conv_id"), F.col("place").alias("depth"), F.col("whole_a").alias("a"), F.col("whole_b").alias("b"),
        "turn_a", "turn_b", "n_chars", F.col("place").alias("turn_place"),
    )
    heads = convs.join(opening, (F.col("base") == F.col("turn_conv_id")) & (F.col("depth") <= F.col("head"))).select(found)
    longest = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("_head"))
    tails = turns.where("place > head").join(longest, "conv_id", "left")
    product = [_combine(F.coalesce(f"_head.{k}", zero), f"power_{k}", f"tail_{k}").alias(k) for k in "ab"]
    depth = F.coalesce("_head.depth", zero) + F.col("place") - F.col("head")
    own = tails.select(
        "conv_id", depth.alias("depth"), *product, "turn_a", "turn_b", "n_chars",
        F.col("conv_id").alias("turn_conv_id"), F.col("place").alias("turn_place"),
    )
    return roots.union(heads).union(own)


def prefix_trie(conversations: DataFrame, base: Column | None = None, head: Column | int = 0) -> DataFrame:
    """Build the trie of conversations (conv_id, turn, role, text).

    Turns are taken in the order of turn (null first), then role and text; a null
    role or text is empty, rows repeated exactly are turns of their own, and rows
    without a conv_id are left out. Conversation c may open with another one's
    turns: its first ``head`` turns are replaced by those of conversation
    ``base`` (both expressions of conv_id), as far as there are any.

    Returns one row per distinct prefix, the empty one included: conv_id (the
    smallest conversation that starts with it), depth, parent_conv_id, n_convs
    (how many do), n_children, n_leaves, saved_tokens (characters that need no
    second copy in its subtree), ends_sha256 (of the ids of the conversations that
    end there, ascending and joined by commas), and turn_conv_id and turn_place, where its
    last turn is stored. An empty table has no prefix. One long conversation is read as a
    stream by one task, and so are the ids that end at one prefix.
    """
    spark = conversations.sparkSession
    limit_batches(spark)
    folder = run_dir(spark, "trie")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    head = F.lit(head) if isinstance(head, int) else head
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), head.cast("bigint").alias("head"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (F.col("conv_id") if base is None else base).cast("bigint").alias("base"), "turn",
    )
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = ", ".join(f"{c} bigint" for c in _TURN_COLUMNS)
    turns = stored(in_order.drop("turn").mapInArrow(_fingerprint_turns, schema), "turns")
    prefixes = stored(_prefixes(turns), "prefixes")

    same = (F.min("turn_a") == F.max("turn_a")) & (F.min("turn_b") == F.max("turn_b"))
    clash = F.raise_error(F.lit("different turns under one fingerprint")).cast("bigint")
    nodes = prefixes.groupBy(_KEY).agg(
        F.when(same, F.min("conv_id")).otherwise(clash).alias("conv_id"), F.count("*").alias("n_convs"),
        F.min("turn_a").alias("turn_a"), F.min("turn_b").alias("turn_b"),
        ((F.count("*") - 1) * F.max("n_chars")).alias("saved"),
        F.min(F.struct("turn_conv_id", "turn_place")).alias("turn"),
    )
    parent = [_without_last(i)(k, f"turn_{k}").alias(f"parent_{k}") for i, k in enumerate("ab")]
    nodes = stored(nodes.select(*_KEY, "conv_id", "n_convs", "saved", "turn", *parent), "nodes")

    up = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, _KEY, "left").fillna(0, ["n_children"]), "counted")
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("_saved"), F.count_if(F.col("n_children") == 0).alias("_leaves"))
    below = prefixes.select("conv_id", *_KEY).join(owned, "conv_id").groupBy(_KEY).agg(
        F.sum("_saved").alias("_saved"), F.sum("_leaves").alias("n_leaves")
    )
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("_end")).select("conv_id", "_end.*")
    ids = last.groupBy(*_KEY, F.expr(f"conv_id div {_CHUNK}").alias("_chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("_ids")
    )
    ends = ids.repartition(*_KEY).sortWithinPartitions(*_KEY, "_chunk").drop("_chunk").mapInArrow(
        _hash_lists, "depth bigint, a bigint, b bigint, ends_sha256 string"
    )
    # What the owner saves above a node is not in the node's subtree.
    above = F.sum("saved").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        nodes.withColumn("_above", F.coalesce(above, F.lit(0)))
        .join(below, _KEY)
        .join(ends, _KEY, "left")
        .join(parents, ["depth", "parent_a", "parent_b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("_saved") - F.col("_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "turn.turn_conv_id", "turn.turn_place",
        )
    )


def conversation_trie(spark, data_dir: str) -> DataFrame:
    """The prefixes of all conversations, most of which open with turns of the first in their hundred.

    Conversation c takes the first h turns of conversation c - c % 100; h is the
    CRC-32 of c as decimal text, modulo 6.
    """
    conv = F.col("conv_id")
    return prefix_trie(spark.read.parquet(f"{data_dir}/conversations.parquet"), conv - conv % 100, F.crc32(conv.cast("string")) % 6)
