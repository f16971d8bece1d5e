"""Context-tree weighting against a direct recursion over plain dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from likewise.llm.context_tree import DEPTH, score_documents


def _stream(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return words, b"".join(w + b" " for w in words) + b"\n"


def _model(texts):
    """Counts of both bits for each context (latest byte first) and bit prefix."""
    counts = defaultdict(lambda: [0, 0])
    for t in texts:
        data = b"\n" * DEPTH + _stream(t)[1]
        for i in range(DEPTH, len(data)):
            bits = f"{data[i]:08b}"
            for d in range(DEPTH + 1):
                for k in range(8):
                    counts[data[i - d : i][::-1], bits[:k]][int(bits[k])] += 1
    children = defaultdict(list)
    for context, prefix in list(counts):
        if context:
            children[context[:-1], prefix].append(context)
    weight = {}
    evidence = {}
    for context, prefix in sorted(counts, key=lambda x: -len(x[0])):
        a, b = counts[context, prefix]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == DEPTH:
            evidence[context, prefix], weight[context, prefix] = own, 1.0
            continue
        below = sum(evidence[c, prefix] for c in children[context, prefix])
        high = max(own, below)
        evidence[context, prefix] = high + math.log((math.exp(own - high) + math.exp(below - high)) / 2)
        weight[context, prefix] = 1 / (1 + math.exp(min(500, below - own)))
    return counts, weight


def _score(model, text):
    counts, weight = model
    data, out = b"\n" * DEPTH + _stream(text)[1], 0.0
    for i in range(DEPTH, len(data)):
        bits = f"{data[i]:08b}"
        for k in range(8):
            p, left, last = 0.0, 1.0, 0.5
            for d in range(DEPTH + 1):
                node = data[i - d : i][::-1], bits[:k]
                if node not in counts:
                    break
                last = (counts[node][int(bits[k])] + 0.5) / (sum(counts[node]) + 1)
                p += left * weight[node] * last
                left *= 1 - weight[node]
            out += math.log10(p + left * last)
    return out


@pytest.mark.parametrize("block_bytes", [2000, 1 << 24])
def test_equals_direct_recursion(documents, block_bytes):
    rng = random.Random(9)
    syllables = ["ka", "lo", "mi", "É", "str", "en"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " \n", "Zq unseen \x00 ~", "a  b\tA"]
    rows = list(enumerate(texts))
    train = [t for i, t in rows if i % 3]
    got = {r.doc_id: r for r in score_documents(documents(rows), F.col("doc_id") % 3 != 0, block_bytes).collect()}
    tokens = Counter(w for t in train for w in [*_stream(t)[0], None])
    total, model = sum(tokens.values()), _model(train)
    assert len(got) == len(rows)
    for i, t in rows:
        own = [*_stream(t)[0], None]
        base = sum(math.log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in own)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(tokens[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(_score(model, t), rel=1e-5)
        assert r.bits_per_byte == pytest.approx(-r.score / math.log10(2) / len(_stream(t)[1]))


def test_odd_tables(documents):
    assert score_documents(documents([]), F.lit(True)).collect() == []
    got = score_documents(documents([(None, "ab"), (2, "ab"), (2, "ab")]), F.lit(None).cast("boolean")).collect()
    assert len(got) == 3 and all(r.score == pytest.approx(32 * math.log10(0.5)) and r.base_score == 0 for r in got)
