"""Byte-pair encoding and decoding of whole documents, exactly as a tokenizer file says.

Texts are cut into words with array operations on their UTF-8 bytes. The corpus'
frequent words are looked up in a transducer (:mod:`likewise.llm.transducer`),
compiled once and mapped into memory by every worker. All other words are merged
pair by pair, so the ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import heapq
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from likewise.config import run_dir
from likewise.llm.packing import tokenizer_file
from likewise.llm.selection import limit_batches
from likewise.llm.transducer import Lexicon, compile_lexicon
from likewise.llm.words import text_bytes

# Size of the lexicon. Rarer words are merged; this bounds memory, never the result.
LEXICON_WORDS = 100_000
LONGEST_WORD = 64
# Text cut up at once; the working arrays take about 60 bytes per byte of text.
PIECE_BYTES = 1 << 20
# Merged words that a worker remembers, and words it counts before it hands them on.
REMEMBERED = 200_000

_LETTER, _NUMBER, _BLANK, _OTHER, _NONE = range(5)
_SPACE, _APOSTROPHE = 32, 39


class ByteRules:
    """The merges, token bytes and special tokens of a byte-level tokenizer file.

    Files with a normalizer, another pre-tokenizer, dropout or special tokens that
    take in blanks are refused with a ValueError.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model, cut, added = config["model"], config.get("pre_tokenizer") or {}, config.get("added_tokens", [])
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        if not plain or config.get("normalizer") or any(model.get(k) for k in ("dropout", "ignore_merges", "byte_fallback")):
            raise ValueError("not a plain byte-level tokenizer")
        if any(t[k] for t in added for k in ("lstrip", "rstrip", "single_word", "normalized")) or any(" " in t["content"] for t in added):
            raise ValueError("special tokens with blanks or normalization are not supported")
        # The file writes a printable byte as its own character and the others as those from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = sorted(set(range(256)).difference(printable))
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = model["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in added}
        self.bytes = {i: bytes(map(byte.__getitem__, token)) for token, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.single = [ids[c] for c in sorted(byte, key=byte.get)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # Rank and merged id in one number, so that the smallest number is the next merge.
        self.merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}

    def merge(self, word: bytes) -> list[int]:
        """A word's ids: the pair that the file lists first is merged, the leftmost of equal ones, until none is left."""
        ids = [self.single[b] for b in word]
        if len(ids) > LONGEST_WORD:
            return self._merge_long(ids)
        find, none = self.merges.get, 1 << 62
        found = list(map(find, zip(ids, ids[1:], strict=False), repeat(none)))
        while found and (best := min(found)) < none:
            i = found.index(best)
            ids[i : i + 2] = [best & 0xFFFFFFFF]
            del found[i]
            if i:
                found[i - 1] = find((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = find((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for words of any length, with the pairs in a heap."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = []

        def look(i: int) -> None:
            if i >= 0 and after[i] < len(ids) and (found := self.merges.get((ids[i], ids[after[i]]))):
                heapq.heappush(waiting, (found, i, ids[i], ids[after[i]]))

        for i in range(len(ids) - 1):
            look(i)
        while waiting:
            found, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = found & 0xFFFFFFFF, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            look(before[i])
            look(i)
        return [i for i in ids if i >= 0]


def character_classes(tokenizer_json: str) -> np.ndarray:
    """For every code point, whether the tokenizer takes it for a letter, a number, a blank or another sign.

    The tokenizer itself is asked, since libraries differ in their Unicode version:
    neighbouring code points of one class come back as one word.
    """
    cut = Tokenizer.from_str(tokenizer_json).pre_tokenizer
    points = np.array([p for p in range(0x110000) if not 0xD800 <= p < 0xE000 and p not in (_SPACE, _APOSTROPHE)])
    runs = [span for _, span in cut.pre_tokenize_str("".join(map(chr, points)))]
    classes = np.full(0x110000, _OTHER, np.uint8)
    for first, last in runs:
        sign = chr(points[first])
        joined = [len(cut.pre_tokenize_str(known + sign)) == 1 for known in "a1!"]
        classes[points[first:last]] = [_LETTER, _NUMBER, _OTHER, _BLANK][joined.index(True) if any(joined) else 3]
    classes[_SPACE] = _BLANK
    return classes


def _code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that start at ``lead``."""
    head = data[lead]
    points = head.astype(np.int64)
    for low, high, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        wide = np.flatnonzero((head >= low) & (head < high))
        value = head[wide].astype(np.int64) & (0x7F >> size)
        for k in range(1, size):
            value = value << 6 | data[lead[wide] + k] & 0x3F
        points[wide] = value
    return points


def cut_words(data: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some texts starts in their bytes, and its length.

    ``rows`` holds where each text starts. A word is a contraction such as ``'ll``, or a run of
    letters, of numbers or of other signs with the space before it. Of a run of blanks, the last one
    stands alone or goes with what follows.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(lead):
        return lead, lead
    n = len(lead)
    sign = np.append(data[lead], [0, 0, 0])
    kind = np.append(classes[_code_points(data, lead)], [_NONE] * 3)
    first = np.zeros(n + 3, bool)
    first[np.searchsorted(lead, rows[rows < len(data)])] = first[0] = first[n:] = True
    before = np.append(_NONE, kind[:-1])
    before[first] = _NONE
    after_space = np.append(False, sign[:-1] == _SPACE) & ~first
    blank = kind == _BLANK
    starts = np.where(blank, before != _BLANK, (before != kind) & ~after_space)
    starts[:-1] |= blank[:-1] & ~blank[1:] & ~first[1:]  # the last of a run of blanks
    marks = np.flatnonzero(starts[:n] & (sign[:n] == _APOSTROPHE))
    a, b = np.where(first[marks + 1], 0, sign[marks + 1]), np.where(first[marks + 1] | first[marks + 2], 0, sign[marks + 2])
    short = marks[np.isin(a, list(b"stmd"))]
    long = marks[((a == ord("r")) & (b == ord("e"))) | ((a == ord("v")) & (b == ord("e"))) | ((a == ord("l")) & (b == ord("l")))]
    starts[short + 1] = starts[long + 1] = False
    starts[short + 2] = starts[long + 3] = True
    start = lead[starts[:n]]
    return start, np.diff(start, append=len(data))


def _pieces(column: pa.Array, special: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a column's texts into pieces of about PIECE_BYTES: (first row, bytes, starts of texts and special tokens, ids).

    The ids are those of special tokens, -1 elsewhere. A long text is cut before a space between two
    visible ASCII signs, where a word starts whatever stands around it; one without such a place stays whole.
    """
    data, bounds = text_bytes(column)
    at, row = 0, 0
    while row < len(bounds) - 1:
        end = int(np.searchsorted(bounds, at + PIECE_BYTES, "right")) - 1
        stop = int(bounds[end]) if end > row else int(bounds[row + 1])
        if end <= row:
            near = at + PIECE_BYTES
            while near < stop:
                part = data[near : near + 4096]
                visible = (part > 32) & (part < 127)
                places = np.flatnonzero((part[1:-1] == _SPACE) & visible[:-2] & visible[2:])
                if len(places):
                    stop = min(stop, near + 1 + int(places[0]))
                    break
                near += 4094
        rows = bounds[row : int(np.searchsorted(bounds, stop, "left")) + 1]
        starts = np.unique(np.clip(rows, at, stop))
        ids = np.full(len(starts), -1)
        text = data[at:stop]
        whole = text.tobytes() if special else b""
        if any(token in whole for token in special):
            starts, ids = _mark_special(whole, starts - at, special)
            starts += at
        yield row, text, starts - at, ids
        at = stop
        row = int(np.searchsorted(bounds, stop, "right")) - 1 if stop < bounds[-1] else len(bounds) - 1


def _mark_special(text: bytes, starts: np.ndarray, special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Add the places of special tokens, and those after them, to the starts."""
    marks = dict.fromkeys(starts.tolist(), -1)
    for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(text)], strict=True):
        at = first
        while found := min(((i, -len(t), t) for t in special if (i := text.find(t, at, last)) >= 0), default=None):
            at = found[0] - found[1]
            marks[found[0]] = special[found[2]]
            marks.setdefault(at, -1)
    places = np.array(sorted(marks))
    return places, np.array([marks[p] for p in places.tolist()])


def count_words(docs: DataFrame, special: dict[bytes, int], classes: np.ndarray, text: str = "text") -> DataFrame:
    """How often each word of up to LONGEST_WORD bytes occurs in all texts: (word binary, n)."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)  # one byte per code point

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for _, data, starts, _ in _pieces(batch.column(0), special):
                start, length = cut_words(data, starts, shared.value)
                short = length <= LONGEST_WORD
                raw = data.tobytes()
                counts.update([raw[a:b] for a, b in zip(start[short].tolist(), (start + length)[short].tolist(), strict=True)])
                if len(counts) > REMEMBERED:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return docs.select(text).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, tokenizer_json: str, text: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of all texts; returns the name of the file that every executor gets.

    Words seen twice or more are listed down to the power of two at which there
    would be more than ``size`` of them. The file is written to the shared
    checkpoint folder, from where Spark copies it to each machine once.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    rules, classes = ByteRules(tokenizer_json), character_classes(tokenizer_json)
    folder = run_dir(spark, "lexicon")
    count_words(docs, rules.special, classes, text).where("n > 1").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    power = F.floor(F.log2("n")).cast("int")
    levels = words.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()  # 63 rows at most
    lowest, total = 63, 0
    for level in levels:
        total += level["count"]
        if total > size:
            break
        lowest = level.power
    frequent = [bytes(r.word) for r in words.where(power >= lowest).select("word").collect()]  # ``size`` at most
    array = compile_lexicon(frequent, rules.merge, classes)

    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(conf).create(path)
    out.write(bytearray(array.tobytes()))
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


@lru_cache(maxsize=2)
def _rules(tokenizer_json: str) -> ByteRules:
    return ByteRules(tokenizer_json)


def _gather(pool: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` end to end."""
    ends = np.cumsum(length)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)]


class Encoder:
    """Texts to ids, with a lexicon for the frequent words and merges for the rest."""

    def __init__(self, rules: ByteRules, lexicon: Lexicon) -> None:
        self.rules, self.lexicon, self.merged = rules, lexicon, {}

    def _merge(self, word: bytes) -> list[int]:
        if (ids := self.merged.get(word)) is None:
            ids = self.rules.merge(word)
            if len(self.merged) >= REMEMBERED:
                self.merged.clear()
            if len(word) <= LONGEST_WORD:
                self.merged[word] = ids
        return ids

    def __call__(self, column: pa.Array) -> pa.Array:
        """Encode a column of texts into one of id lists; null is empty."""
        lexicon, found, counts = self.lexicon, [], np.zeros(len(column) + 1, np.int64)
        _, bounds = text_bytes(column)
        done = 0
        for _, data, starts, special in _pieces(column, self.rules.special):
            start, length = cut_words(data, starts, lexicon.classes)
            place = lexicon.find(data, start, length)
            known = place >= 0
            at, size = lexicon.starts[place], np.where(known, lexicon.starts[place + 1] - lexicon.starts[place], 0)
            at = at.astype(np.int64)
            more: list[int] = []
            marked = dict(zip(starts[special >= 0].tolist(), special[special >= 0].tolist(), strict=True))
            raw = data.tobytes()
            rest = np.arange(len(start)) if marked else np.flatnonzero(~known)
            for i in rest.tolist():
                first = int(start[i])
                if first in marked:
                    ids = [marked[first]]
                elif known[i]:
                    continue
                else:
                    ids = self._merge(raw[first : first + int(length[i])])
                at[i], size[i] = len(lexicon.ids) + len(more), len(ids)
                more += ids
            if marked:  # a special token's own words are covered by its id
                ends = np.append(starts, len(data))
                inside = np.searchsorted(starts, start, "right") - 1
                size[(special[inside] >= 0) & (start != ends[inside])] = 0
            pool = np.concatenate([lexicon.ids, np.array(more, np.int32)])
            found.append(_gather(pool, at, size))
            counts += np.bincount(np.searchsorted(bounds, start + done, "right"), size, len(column) + 1).astype(np.int64)[: len(column) + 1]
            done += len(data)
        ids = np.concatenate(found) if found else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, lexicon: str) -> Encoder:
    """One encoder for all tasks of a worker, which so remembers the words it has merged."""
    return Encoder(_rules(tokenizer_json), Lexicon.open(SparkFiles.get(lexicon)))


def _map_column(docs: DataFrame, column: str, new: str, new_type: str, make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """Replace ``column`` by ``new``, computed from whole Arrow columns; the other columns stay as they are."""
    others = [f for f in docs.schema.fields if f.name not in (column, new)]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in others], f"`{new}` {new_type}"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = make()
        for batch in batches:
            columns = [batch.column(i) for i in range(len(others))]
            yield pa.RecordBatch.from_arrays([*columns, change(batch.column(len(others)))], [*[f.name for f in others], new])

    return docs.select(*[f"`{f.name}`" for f in others], f"`{column}`").mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer_json: str, lexicon: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by the tokenizer's ids of the whole text, without special tokens added.

    ``lexicon`` comes from :func:`build_lexicon`; that of another corpus gives the
    same ids, more slowly. The strings of special tokens in a text become their
    ids. A null text counts as empty and has no ids. Other columns and repeated rows stay.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # the tokenizer's file, of fixed size
    return _map_column(docs, text, ids, "array<int>", lambda: _encoder(shared.value, lexicon))


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace a column of id arrays by the texts they stand for.

    Ids outside the vocabulary are left out, bytes that are no UTF-8 become U+FFFD, and null is an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make() -> Callable[[pa.Array], pa.Array]:
        tokens = _rules(shared.value).bytes
        length = np.zeros(max(tokens) + 2, np.int64)
        length[list(tokens)] = [len(t) for t in tokens.values()]
        start = np.cumsum(length) - length
        pool = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

        def decode(column: pa.Array) -> pa.Array:
            column = column.fill_null([])
            flat = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            flat = np.where((flat < 0) | (flat >= len(length)), len(length) - 1, flat)
            sizes = np.append(0, np.cumsum(length[flat]))
            offsets = column.offsets.to_numpy()
            bounds = sizes[offsets - offsets[0]]
            data = _gather(pool, start[flat], length[flat])
            texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
            try:
                texts.validate(full=True)
            except pa.ArrowInvalid:
                raw = data.tobytes()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                return pa.array(texts, pa.string())
            return texts.cast(pa.string())

        return decode

    return _map_column(docs, ids, text, "string", make)


def document_encodings(spark, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokenizer_json = tokenizer_file()
    encoded = encode_texts(docs, tokenizer_json, build_lexicon(docs, tokenizer_json)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_ids(encoded, tokenizer_json).withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")
