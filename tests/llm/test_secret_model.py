"""The secret scan on invented credentials and on text that only looks like them."""

from __future__ import annotations

import random
import string

import pytest

from geotally.llm import secret_scan
from tests.llm.test_text_operators import table, words

ORDINARY = ['{"author": "J. Smith 2nd"}', 'tokenizer = "gpt2"', "Author: Smith2019 wrote it", 'secretary="Room 12, Main Street"',
            "private: 3rd floor", 'authors = "Kim, 4 others"', "authority: Level5", 'secretion = "2nd phase"']


def invented(seed, n):
    """Texts of all kinds with the credential in each, if it has one."""
    rng = random.Random(seed)

    def key(letters, size):
        return "".join(rng.choice(letters) for _ in range(size))

    mixed, texts = string.ascii_letters + string.digits, []
    for _ in range(n):
        a, b, c, d = key("0123456789abcdef", 40), key(mixed, 32), key(mixed, 14) + "7", key("0123456789abcdef", 64)
        texts += [(f'api_token = "{a}"', a), (f"password: '{c}'", c), (f"export SERVICE_SECRET={b}", b),
                  (f"postgres://app:{c}@db.example/x", c), (f'"accessKey": "{b}",', b),
                  (f"fixed in commit {a}", None), (f"sha256: {d}", None), (f'checksum = "{d}"', None),
                  ("/".join(rng.choices(["usr", "local", "share", "documents", "holidays"], k=6)), None),
                  ("".join(w.replace("w", "word") for w in words(4, rng.randrange(999))).translate(
                      {ord(x): "aeiou"[int(x) % 5] for x in string.digits}), None),
                  ("-" * 30, None)]
    rng.shuffle(texts)
    return [(f"{' '.join(words(9, rng.randrange(999)))} {text} {' '.join(words(9, rng.randrange(999)))}", secret)
            for text, secret in texts]


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.fit(table(spark, *[text for text, _ in invented(1, 60)]))


def test_precision_and_recall_on_findings_not_trained_on(spark, model):
    texts = invented(2, 40)
    rows = secret_scan.scan(table(spark, *[text for text, _ in texts]), model=model).where("is_secret").collect()
    found = {(r.doc_id, r.candidate) for r in rows}
    secrets = {(i, secret) for i, (_, secret) in enumerate(texts) if secret}
    precision, recall = len(found & secrets) / len(found), len(found & secrets) / len(secrets)
    print(f"precision {precision:.3f}, recall {recall:.3f}")
    assert precision >= 0.95 and recall >= 0.95


def test_ordinary_text_stays_as_it_is(spark, model):
    docs = table(spark, *ORDINARY)
    for fitted in (model, None):
        assert [r.text for r in secret_scan.redacted(docs, model=fitted).orderBy("doc_id").collect()] == ORDINARY


def test_a_model_gives_one_text_the_same_verdict_in_every_table(spark, model):
    text, secret = next(t for t in invented(3, 2) if t[1])
    alone = secret_scan.scan(table(spark, text), model=model).collect()
    among = secret_scan.scan(table(spark, text, *[t for t, _ in invented(4, 5)]), model=model).where("doc_id = 0").collect()
    assert alone == among and secret in {r.candidate for r in alone if r.is_secret}
