"""Licence statements in invented texts."""

from __future__ import annotations

import re
import warnings

import pytest
from hypothesis import strategies as st

from geotally.llm import license_scan, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_phrases(text):
    words = WORD.findall((text or "").translate(CAPITALS))
    found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    return [[(d.label, d.first, d.last) for d in found[i].detections] for i in range(len(texts))]


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return queries.document_licenses(spark, small_dir)


def test_phrases_of_the_stored_documents(spark, small_dir, stored):
    assert stored.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    for r in stored.collect():
        n, found = plain_phrases(texts[r.doc_id])
        places = [i for i, _ in found]
        assert tuple(r)[:6] == (r.doc_id, n, len(found), min(places, default=None), max(places, default=None),
                                ",".join(sorted({label for _, label in found})))
        assert {label for _, label in found} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == (r.labels != "")


def test_phrases_of_odd_texts(spark):
    texts = [None, "", " . ", "MIT\nLicense", "mit license" * 2, "mit license mit license", "xmit license", "mit licenses",
             "(CC-BY-CC BY) é cc_by", "GNU General -- Public License apache\x00license", "MİT License", "Klicense mit",
             "é" * 50_000 + " cc by", "mit license " * 3_000]
    docs = spark.createDataFrame([(t, i, 1, 2) for i, t in enumerate(texts + texts[:3])],
                                 "text string, doc_id int, phrases int, found int")
    rows = license_scan.scan(docs).collect()
    assert len(rows) == len(docs.collect()) and license_scan.scan(docs.limit(0)).count() == 0
    for r in rows:
        assert (r.n_words, sorted((p.word, p.label) for p in r.phrases)) == plain_phrases((texts + texts[:3])[r.doc_id])


def test_every_name_is_found_in_a_text_that_has_it(spark):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        names = [(label, st.from_regex(pattern, fullmatch=True).example()) for label, _, pattern, _ in license_scan.NAMES
                 if "(?=" not in pattern]
        names += [(label, st.from_regex(pattern, fullmatch=True).example()) for label, _, pattern in license_scan.TEXTS]
    got = labels(spark, [f"First words. {name.upper()}, and more." for _, name in names])
    missed = [(name, found) for name, found in zip(names, got) if name[0] not in {label for label, _, _ in found}]
    assert not missed


def test_versions_grants_and_contained_detections(spark):
    texts = {
        "Released under the GPLv3.": [("gpl-3.0", 0, 3)],
        "// SPDX-License-Identifier: GPL-2.0-only": [("gpl-2.0", 0, 6)],
        "Licensed under the terms of the Apache License, Version 2.0, see the Apache License": [
            ("apache-2.0", 0, 10), ("apache", 13, 14)],
        "GNU Lesser General Public License v2.1": [("lgpl-2.1", 0, 6)],
        "shared under CC BY-NC-SA 4.0 and CC0": [("cc-by-nc-sa-4.0", 0, 7), ("cc0", 9, 9)],
        "an example of simple rules for access by all": [],
        "the licence fee of the general store": [],
    }
    assert labels(spark, list(texts)) == list(texts.values())


def test_priorities_decide_between_overlapping_detections(spark):
    def rule(label, pattern, priority):
        return license_scan.Rule(label, "licen", rf"(?<![^ ])(?:{pattern})(?![^ ])", priority, 0.5)

    docs = spark.createDataFrame([(0, "one licence two three four")], "doc_id int, text string")
    rules = [rule("long", "one licence two three", 1), rule("inner", "licence two", 2), rule("part", "licence", 1),
             rule("across", "three four", 1), rule("same", "licence two", 2)]
    row = license_scan.scan(docs, of=rules).first()
    assert [(d.label, d.first, d.last) for d in row.detections] == [("long", 0, 3), ("inner", 1, 2), ("across", 3, 4)]
