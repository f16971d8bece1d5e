"""Language-model scores by context-tree weighting.

A text is its words, in lower case, each followed by a space, and an end mark.
Each byte is predicted from up to ``DEPTH`` bytes before it, as eight binary
decisions. In every context and decision the Krichevsky-Trofimov estimate of the
training texts is mixed with that of all longer contexts, weighted by how well
each explains the training texts.

Neither the contexts nor the vocabulary have to fit anywhere as a whole.
Documents are dealt into blocks. A block sends its distinct contexts and words
with counts to shards, and shards add the blocks up. Trees (contexts that share
their last two bytes) first report how well they explain their counts, which
weighs the shorter contexts, and then turn counts into probabilities. Each block
gets back values for just what its own texts contain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.config import checkpoint_root
from likewise.llm.words import slices, word_hashes

DEPTH = 5
TOP = 2  # bytes of context that name a tree
BLOCK_BYTES = 16 << 20

_START = b"\n" * DEPTH
_WORD = np.uint64(1 << 62)  # word keys have this bit, context keys are below 2^48
_END = np.array([_WORD | np.uint64(1)])
_ROWS = 4096


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x up by 4 to make it exact to 9 digits."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


# Most counts are small: their log gamma values are looked up.
_HALVES, _WHOLES = _log_gamma(np.arange(4096) + 0.5), _log_gamma(np.arange(4096) + 1.0)


def _kt(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a zeros and b ones."""
    n = a + b
    small = np.minimum(n, 4095).astype(np.int64)
    out = _HALVES[np.minimum(a, small).astype(np.int64)] + _HALVES[np.minimum(b, small).astype(np.int64)] - _WHOLES[small]
    large = np.flatnonzero(n > 4095)
    if len(large):
        out[large] = _log_gamma(a[large] + 0.5) + _log_gamma(b[large] + 0.5) - _log_gamma(n[large] + 1)
    return out - np.log(np.pi)


def _levels(keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> list[tuple]:
    """Keys, counts and places in the next shorter level for contexts of ``top`` to ``depth`` bytes.

    A key holds the context, latest byte first, then the byte to predict; keys ascend.
    """
    levels = [(keys, counts.astype(float), None)]
    for _ in range(depth - top):
        k, n, _ = levels[0]
        shorter, parent = np.unique(k >> np.uint64(16) << np.uint64(8) | k & np.uint64(255), return_inverse=True)
        levels[0] = (k, n, parent)
        levels.insert(0, (shorter, np.bincount(parent, n, len(shorter)), None))
    return levels


def _weigh(levels: list[tuple], bit: int, deepest: np.ndarray | None = None) -> tuple[list[tuple], list[np.ndarray], np.ndarray]:
    """Nodes of one bit by level, the weight of each node's own estimate, and the evidence of the shortest contexts.

    Evidence is the log probability that a context and all longer ones give to the
    counts; ``deepest`` has that of the longest contexts where they have longer ones.
    """
    found = []
    for k, n, _ in levels:
        first = np.ones(len(k), bool)
        first[1:] = k[1:] >> np.uint64(8 - bit) != k[:-1] >> np.uint64(8 - bit)
        node = np.cumsum(first) - 1
        half = np.ones(len(k), bool)
        half[1:] = k[1:] >> np.uint64(7 - bit) != k[:-1] >> np.uint64(7 - bit)
        branch = np.cumsum(half) - 1
        total, taken = np.bincount(node, n), np.bincount(branch, n)[branch]
        found.append((node, first, total, taken, _kt(taken[first], total - taken[first])))
    own = found[-1][4] if deepest is None else deepest[found[-1][1], bit]
    weights = [np.ones(len(own))]
    for i in range(len(levels) - 2, -1, -1):
        deeper = found[i + 1]
        below = np.bincount(found[i][0][levels[i + 1][2]][deeper[1]], own, len(found[i][4]))
        weights.insert(0, 1 / (1 + np.exp(np.clip(below - found[i][4], -500, 500))))
        own = np.logaddexp(found[i][4], below) - np.log(2)
    return found, weights, own


def evidence(keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys cut to ``top`` bytes of context, and the evidence of each one's node for every bit."""
    levels = _levels(keys, counts, depth, top)
    values = np.zeros((len(levels[0][0]), 8))
    for bit in range(8):
        found, _, own = _weigh(levels, bit)
        values[:, bit] = own[found[0][0]]
    return levels[0][0], values


def mixtures(
    keys: np.ndarray, counts: np.ndarray, depth: int, top: int, stop: int,
    start: tuple | None = None, deepest: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates of contexts of ``top`` to ``stop`` bytes for every key.

    Keys share their first ``top`` context bytes. Returns three arrays (keys x 8
    bits): the mixed probability so far of each bit, the weight left for longer
    contexts, and the estimate of the longest context that training met. ``start``
    has these for the shorter contexts, ``deepest`` the evidence of the keys if
    their contexts have longer ones.
    """
    levels = _levels(keys, counts, depth, top)
    start = start or (np.zeros((len(keys), 8)), np.ones((len(keys), 8)), np.full((len(keys), 8), 0.5))
    done, left, last = (x.copy() for x in start)
    at = [np.arange(len(keys))]
    for _, _, parent in levels[:0:-1]:
        at.insert(0, parent[at[0]])
    for bit in range(8):
        found, weights, _ = _weigh(levels, bit, deepest)
        for i in range(stop - top + 1):
            node, _, total, taken, _ = found[i]
            here = node[at[i]]
            met = total[here] > 0
            last[:, bit] = np.where(met, (taken[at[i]] + 0.5) / (total[here] + 1), last[:, bit])
            weight = np.where(met, weights[i][here], 0)
            done[:, bit] += left[:, bit] * weight * last[:, bit]
            left[:, bit] *= 1 - weight
    return done, left, last


def _log10(done: np.ndarray, left: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Log probability of whole bytes; contexts that training never met leave their weight to the longest it met."""
    return np.log10(done + left * last).sum(axis=1)


def _streams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Context keys of all bytes to predict, and the row of each."""
    parts = [b" ".join((t or "").encode().lower().split()) for t in texts]
    parts = [_START + p + b" \n" if p else _START + b"\n" for p in parts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    wide = data.astype(np.uint64)
    keys = wide.copy()
    for j in range(1, DEPTH + 1):
        keys[j:] |= wide[:-j] << np.uint64(8 * (DEPTH - j + 1))
    scored = np.ones(len(data), bool)
    begins = np.cumsum(sizes) - sizes
    scored[(begins[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[scored], np.repeat(np.arange(len(texts)), sizes - DEPTH)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and end marks, and the row of each."""
    words, bounds = word_hashes(column)
    n = len(column)
    return (
        np.concatenate([words >> np.uint64(2) | _WORD, np.repeat(_END, n)]),
        np.concatenate([np.repeat(np.arange(n), np.diff(bounds)), np.arange(n)]),
    )


def _occurrences(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    """Small batches of a block, each with its contexts and its words.

    Both come as distinct ascending keys, where the occurrences of each begin, and
    the rows of all occurrences.
    """
    for whole in table.combine_chunks().to_batches():
        for part in slices(whole):
            for i in range(0, part.num_rows, _ROWS):
                batch = part.slice(i, _ROWS)
                keys, rows = _streams(batch.column("text").to_pylist())
                packed = keys << np.uint64(12) | rows.astype(np.uint64)  # sorted with its row in the low bits
                packed.sort()
                words, word_rows = _words(batch.column("text"))
                order = np.argsort(words)
                found = []
                for keys, rows in (
                    (packed >> np.uint64(12), (packed & np.uint64(_ROWS - 1)).astype(np.int16)),
                    (words[order], word_rows[order].astype(np.int16)),
                ):
                    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                    found.append((keys[first], first, rows))
                yield batch, found


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with summed counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """An array, compressed; sorted by place in the item first, since most high bytes are zero."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, which are small."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _counting(shards: int):
    """A block's distinct keys by shard, with their counts in its training documents."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch, found in _occurrences(table):
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for own, first, rows in found:
                keys.append(own)
                counts.append(np.add.reduceat(learn[rows], first, dtype=np.int64))
        keys, counts = _added(keys, counts)
        shard = _shard(keys, shards)
        rows = [(s, key[0].as_py(), _pack_keys(keys[shard == s]), _pack(counts[shard == s])) for s in np.unique(shard).tolist()]
        return pa.table(dict(zip(("shard", "block", "keys", "counts"), map(list, zip(*rows, strict=True)), strict=True)))

    return run


def _adding(key: tuple, table: pa.Table) -> pa.Table:
    """Counts over all blocks: the words of a shard in one row, its contexts in a row per tree."""
    keys, counts = _added(
        [_unpack_keys(k) for k in table["keys"].to_pylist()],
        [_unpack(c, np.int64) for c in table["counts"].to_pylist()],
    )
    tree = np.where(keys < _WORD, keys >> np.uint64(8 * (DEPTH - TOP + 1)), np.uint64(1 << 32)).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], tree[1:] != tree[:-1], [True]])) if len(tree) else np.zeros(1, int)
    return pa.Table.from_pylist([
        {
            "tree": int(tree[a]), "shard": key[0].as_py(), "keys": _pack_keys(keys[a:b]), "counts": _pack(counts[a:b]),
            "tokens": int(counts[a:b].sum()), "types": int((counts[a:b] > 0).sum()),
        }
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
    ], schema=_ADDED)


_ADDED = pa.schema([
    ("tree", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("tokens", pa.int64()),
    ("types", pa.int64()),
])


def _tree_counts(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """A tree's keys by shard, and all of them with their counts."""
    packed = [_unpack_keys(k) for k in table["keys"].to_pylist()]
    return packed, *_added(packed, [_unpack(c, np.int64) for c in table["counts"].to_pylist()])


def _explaining(key: tuple, table: pa.Table) -> pa.Table:
    """How well a tree explains its counts: for each byte to predict, its count and the evidence of eight bits."""
    _, keys, counts = _tree_counts(table)
    shorter, values = evidence(keys, counts, DEPTH, TOP)
    totals = np.bincount((keys & np.uint64(255)).astype(int), counts, 256)[(shorter & np.uint64(255)).astype(int)]
    return pa.table({"keys": [shorter.tobytes()], "counts": [totals.tobytes()], "evidence": [values.tobytes()]})


def _weighing(tops):
    """Probabilities of one tree's contexts; ``tops`` has the mixtures of contexts shorter than a tree's."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        packed, keys, counts = _tree_counts(table)
        known, *shorter = tops.value
        at = np.searchsorted(known, np.uint64(key[0].as_py() << 8) | keys & np.uint64(255))
        scores = _log10(*mixtures(keys, counts, DEPTH, TOP, DEPTH, tuple(x[at] for x in shorter))).astype(np.float32)
        values = [_pack(scores[np.searchsorted(keys, k)]) for k in packed]
        return pa.table({"shard": table["shard"], "keys": table["keys"], "values": values})

    return run


def _answering(key: tuple, parts: pa.Table, values: pa.Table) -> pa.Table:
    """For each block of a shard, the values of its keys in their order: scores of contexts, counts of words."""
    keys = [_unpack_keys(k) for k in values["keys"].to_pylist()]
    kinds = [np.float32 if k[0] < _WORD else np.int64 for k in keys]
    found = [_unpack(v, t).astype(np.float64) for v, t in zip(values["values"].to_pylist(), kinds, strict=True)]
    keys, found = np.concatenate(keys), np.concatenate(found)
    order = np.argsort(keys)
    keys, found = keys[order], found[order]
    scores, counts = [], []
    for packed in parts["keys"].to_pylist():
        own = _unpack_keys(packed)
        value = found[np.searchsorted(keys, own)]
        scores.append(_pack(value[own < _WORD].astype(np.float32)))
        counts.append(_pack(value[own >= _WORD].astype(np.int64)))
    return pa.table({"block": parts["block"], "shard": parts["shard"], "scores": scores, "counts": counts})


def _scoring(shards: int):
    """Sum up the values of each document's contexts and words."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        batches = list(_occurrences(table))
        keys = np.unique(np.concatenate([own for _, found in batches for own, _, _ in found]))
        shard, value = _shard(keys, shards), np.zeros(len(keys))
        for s, scores, counts in zip(*(answers[c].to_pylist() for c in ("shard", "scores", "counts")), strict=True):
            value[shard == s] = np.concatenate([_unpack(scores, np.float32), _unpack(counts, np.int64)])
        out = []
        for batch, found in batches:
            n = batch.num_rows
            score, count = (
                np.repeat(value[np.searchsorted(keys, own)], np.diff(first, append=len(rows))) for own, first, rows in found
            )
            rows, words = (rows for _, _, rows in found)
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "learn": batch.column("learn"),
                "n_tokens": np.bincount(words, minlength=n), "n_known": np.bincount(words, count > 0, n).astype(np.int64),
                "log_counts": np.bincount(words, np.log10(count + 1), n), "score": np.bincount(rows, score, n),
                "n_bytes": np.bincount(rows, minlength=n),
            }))
        return pa.concat_tables(out)

    return run


def score_documents(docs: DataFrame, learn: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score whole texts with a model of those for which ``learn`` is true.

    ``docs`` needs doc_id and text (null: empty). Returns one row per row of it:
    doc_id, learn, n_tokens (words and the end mark), n_known (tokens that occur
    in training texts), train_tokens, base_score (log10 probability by token
    frequencies, one added to each), score (log10 probability by the context
    tree) and bits_per_byte (its code length; spaces and the end mark count). A null ``learn`` counts as false. If there is nothing to learn from,
    every bit has probability one half.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    shards = int(size // block_bytes) + 1
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards))).groupBy("block")
    parts = blocks.applyInArrow(_counting(shards), "shard bigint, block bigint, keys binary, counts binary").checkpoint()
    added = parts.groupBy("shard").applyInArrow(
        _adding,
        "tree bigint, shard bigint, keys binary, counts binary, tokens bigint, types bigint",
    ).checkpoint()
    is_word = F.col("tree") == 1 << 32
    total = added.filter(is_word).agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = total[0] or 0, total[1] or 0
    trees = added.filter(~is_word).groupBy("tree")
    # Two bytes of context and the next: at most 2^24 keys, some ten thousand in practice.
    tops = trees.applyInArrow(_explaining, "keys binary, counts binary, evidence binary").toArrow()
    known, counts, below = (
        np.frombuffer(b"".join(tops[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("counts", float), ("evidence", float))
    )
    order = np.argsort(known)
    known, counts, below = known[order], counts[order], below.reshape(-1, 8)[order]
    tops = docs.sparkSession.sparkContext.broadcast((known, *mixtures(known, counts, TOP, 0, TOP - 1, deepest=below)))
    scores = trees.applyInArrow(_weighing(tops), "shard bigint, keys binary, values binary")
    values = scores.union(added.filter(is_word).select("shard", "keys", F.col("counts").alias("values")))
    answers = parts.drop("counts").groupBy("shard").cogroup(values.groupBy("shard")).applyInArrow(
        _answering, "block bigint, shard bigint, scores binary, counts binary"
    )
    return (
        blocks.cogroup(answers.groupBy("block"))
        .applyInArrow(
            _scoring(shards),
            "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, log_counts double, score double, "
            "n_bytes bigint",
        )
        .select(
            "doc_id", "learn", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(tokens + types + 1)))).alias("base_score"), "score",
            (-F.col("score") / (math.log10(2) * F.col("n_bytes"))).alias("bits_per_byte"),
        )
    )


def document_scores(spark, data_dir: str) -> DataFrame:
    """Scores of the documents table, learned from six sevenths of it; the rest is marked as held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(docs, ~held_out).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte",
    )
