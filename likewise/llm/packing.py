"""Packing tokenised documents into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of documents) and
loss-bearing tokens. Sequences are filled one by one. Of the waiting pieces that
fit, the next is the one whose demand has the largest dot product with what the
sequence has left. When none fits, one is cut to fill the gap.

Each task packs its own documents as they stream by, so nothing is shuffled and
at most one sequence per task is left part-full.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from likewise.llm.selection import limit_batches
from likewise.llm.words import slices

SEQUENCE_TOKENS = 1024
MAX_SEGMENTS = 64
# Pieces that wait for a sequence; a larger choice fills sequences with fewer cuts.
WAITING = 128

# How byte-level tokenizers cut a text: contractions, letters, digits, other signs, white space.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """The tokens' bytes and ids, or None unless byte pairs merge in the order of their ids."""
    model, cut = config["model"], config.get("pre_tokenizer") or {}
    if config.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if model.get("dropout") or merged != sorted(merged):
        return None
    # The file writes a printable byte as its own character and the others as those from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in config.get("added_tokens", [])}
    return {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids, as little-endian unsigned 32-bit numbers.

    tiktoken gives the ids of byte-level tokenizers in a quarter of the time.
    Texts that hold a special token, and texts for other kinds of tokenizers,
    are encoded by the tokenizer itself.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    special = [t["content"] for t in config.get("added_tokens", [])]
    ranks = _byte_ranks(config)
    fast = ranks and tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        if fast and not any(s in text for s in special):
            return fast.encode_to_numpy(text).tobytes()
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return lambda texts: [encode(t) for t in texts]


class Packer:
    """Fills sequences with pieces (item, start, length); ``masked`` leading tokens of an item bear no loss."""

    def __init__(self, tokens: int, segments: int, loss: int, waiting: int = WAITING) -> None:
        self.limits = np.array([tokens, segments, loss], float)
        self.waiting, self.items, self.sequence = waiting, [], 0

    def add(self, item, length: int, masked: int = 0) -> Iterator[tuple]:
        """Take an item in; yields (item, start, length, sequence, offset) of pieces that have found their place."""
        start = 0
        while length - start >= self.limits[0] and (full := self._piece(start, length, masked)) == self.limits[0]:
            yield item, start, full, self.sequence, 0
            self.sequence += 1
            start += full
        if start < length:
            self.items.append((item, start, length, masked))
        while len(self.items) >= self.waiting:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        while self.items:
            yield from self._fill()

    def _loss(self, start: int, end: int, masked: int) -> int:
        return max(0, end - max(start, masked))

    def _piece(self, start: int, end: int, masked: int, room: np.ndarray | None = None) -> int:
        """Length of the longest piece from ``start`` that the room allows."""
        tokens, _, loss = self.limits if room is None else room
        return int(min(end - start, tokens, max(0, masked - start) + loss))

    def _fill(self) -> Iterator[tuple]:
        room, offset = self.limits.copy(), 0
        need = np.array([(e - s, 1, self._loss(s, e, m)) for _, s, e, m in self.items], float)
        there = np.ones(len(need), bool)
        rest = []
        while there.any() and (room[:2] > 0).all():
            fits = there & (need <= room).all(axis=1)
            if fits.any():
                k = int(np.where(fits, (need / self.limits**2) @ room, -1).argmax())
            else:
                k = int(np.where(there, need[:, 0], -1).argmax())
            item, start, end, masked = self.items[k]
            length = self._piece(start, end, masked, room)
            if not length:
                break
            yield item, start, length, self.sequence, offset
            there[k] = False
            if start + length < end:
                rest.append((item, start + length, end, masked))
            room -= (length, 1, self._loss(start, start + length, masked))
            offset += length
        self.items = [x for x, t in zip(self.items, there, strict=True) if t] + rest
        self.sequence += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int = 0,
    tokens: int = SEQUENCE_TOKENS,
    segments: int = MAX_SEGMENTS,
    loss_tokens: int | None = None,
    masked: str | None = None,
) -> DataFrame:
    """Tokenise whole documents, close each with ``end_id`` and pack them into sequences.

    ``docs`` needs doc_id and text; a null text is empty, and rows without or
    with a repeated doc_id are packed like any other. ``masked`` may name a
    column with the number of a document's leading tokens that bear no loss
    (null: none). Returns one row per piece: doc_id, start (the document's
    tokens before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id and offset in the sequence.
    """
    if min(tokens, segments, tokens if loss_tokens is None else loss_tokens) < 1:
        raise ValueError("limits must be positive")
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # the tokenizer's file, of fixed size
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        packer = Packer(tokens, segments, tokens if loss_tokens is None else loss_tokens)
        first = TaskContext.get().partitionId() << 40

        def table(placed: list[tuple]) -> pa.RecordBatch:
            rows = [
                (i, s, n, zlib.crc32(memoryview(ids)[4 * s : 4 * (s + n)]), len(ids) // 4, first + q, o)
                for (i, ids), s, n, q, o in placed
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

        for whole in batches:
            for batch in slices(whole):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                skipped = batch.column("masked").to_pylist()
                placed = []
                for i, ids, skip in zip(batch.column("doc_id").to_pylist(), encode(texts), skipped, strict=True):
                    placed += packer.add((i, ids + end), len(ids) // 4 + 1, skip or 0)
                yield table(placed)
        yield table(list(packer.finish()))

    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "text", f"CAST({masked or 0} AS bigint) AS masked"
    ).mapInArrow(
        run,
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_sequences(spark, data_dir: str) -> DataFrame:
    """The documents table packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
