"""The scan must find invented credentials and leave look-alikes alone; none of these strings is real."""

from __future__ import annotations

import hashlib
import random

from likewise.llm.secrets import candidates, learn_secrets, scan_documents


def _finding(rng, i):
    code = hashlib.sha256(str(i).encode()).hexdigest()
    words = " ".join(rng.choices(["some", "plain", "words", "2024"], k=4))
    if i % 2:
        return f'{words} {rng.choice(["token = ", "password=", "api_key: "])}"{code[: rng.randint(18, 40)]}" {words}', 1
    return f"{words} {rng.choice(['commit ', 'checksum: ', 'order-number-'])}{code[: rng.randint(12, 40)]} {words}", 0


def test_held_out_findings(spark, documents):
    rng = random.Random(2)
    train = [(i, *_finding(rng, i), "src") for i in range(600)]
    model = learn_secrets(spark.createDataFrame(train, "doc_id bigint, text string, label int, source string"))
    test = [(i, *_finding(rng, i)) for i in range(1000, 1400)]
    odd = [(1, None), (2, ""), (None, test[1][1]), (3, "w " * 50_000 + test[1][1])]
    got = scan_documents(documents([t[:2] for t in test] + odd), model).collect()
    found = {r.doc_id for r in got}
    assert sum((i in found) == bool(y) for i, _, y in test) >= 0.97 * len(test)
    assert {None, 3} <= found and not {1, 2} & found
    texts = {i: t for i, t, _ in test}
    for r in got:
        if r.doc_id in texts:
            secret = texts[r.doc_id][r.start - 1 : r.start - 1 + r.length]
            assert hashlib.sha256(secret.encode()).hexdigest() == r.secret_sha256
    assert scan_documents(documents([]), model).collect() == []


def test_every_occurrence_is_judged(spark, documents):
    rng = random.Random(3)
    train = [(i, *_finding(rng, i), "src") for i in range(600)]
    model = learn_secrets(spark.createDataFrame(train, "doc_id bigint, text string, label int, source string"))
    code = hashlib.sha256(b"made up").hexdigest()[:30]
    text = f'some plain words commit {code} é😀 plain words token = "{code}" plain words 2024 ' + f'password="{code}" words ' * 600
    found = {r.start for r in scan_documents(documents([text]), model).collect()}
    places = [i + 1 for i in range(len(text)) if text.startswith(code, i)]
    assert found == set(places[1:])


def test_values_of_credential_names_are_candidates(documents):
    made_up = {
        "password=correct-horse-battery": "correct-horse-battery",
        "so password=P@ss!w0rd#2024, then": "P@ss!w0rd#2024",
        "pwd: hunter2": "hunter2",
        'token = "qwertyuiopasdfghjklz"': "qwertyuiopasdfghjklz",
        '{"api_key": "a b, c", "n": 1}': "a b, c",
        "db://user:s3cr3tPw9@host": "s3cr3tPw9",
        "Plain: text = 12": None,
    }
    texts = list(made_up)
    got = {r.doc_id: (r.secret, r.start) for r in candidates(documents(texts)).collect()}
    assert got == {i: (s, t.index(s) + 1) for i, (t, s) in enumerate(made_up.items()) if s}
