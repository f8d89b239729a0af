"""Quality rules, SimHash groups, decontamination and secrets on invented rows.

All texts, credentials and test items here are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from geotally.llm import decontaminate, near_duplicates, quality_rules, secret_scan

DOCS = "doc_id long, text string, source string, measured int, `match` int, verdicts int"
TOKEN = "3f9a7c21b4e85d06f1a2c3b4d5e6f7a8b9c0d1e2"  # made up


def table(spark, *texts):
    return spark.createDataFrame([(i, t, "src/a.txt", 7, 8, 9) for i, t in enumerate(texts)], DOCS)


def words(n, seed=0, kinds=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


ODD = [None, "", " \t\n", "one", "one", "é" * 70_000, " ".join(words(30_000))]


def brute_repeats(ws):
    found = Counter(zip(ws, ws[1:], ws[2:]))
    return len({j for i in range(len(ws) - 2) if found[tuple(ws[i:i + 3])] > 1 for j in (i, i + 1, i + 2)})


def test_quality_measures():
    rng = random.Random(3)
    for _ in range(300):
        ws = [rng.choice("abc") for _ in range(rng.randrange(15))]
        assert quality_rules.repeated_words([w.encode() for w in ws]) == brute_repeats(ws)
    got = dict(zip(quality_rules.MEASURES, quality_rules.measure_text("Ab é#\n\nx\x0b%|\nx\x0b%| q")))
    assert got == {"n_words": 6, "word_chars": 12, "n_symbols": 5, "n_lines": 3, "n_dup_lines": 0,
                   "n_repeat_words": 0, "n_capitals": 1, "n_small_letters": 4,
                   "n_other_capitals": 0, "n_other_letters": 1}


def test_quality_ledger_policies_and_ablations(spark):
    good = " ".join(words(80))
    docs = table(spark, good, " ".join(["same old words"] * 30), "short", None, good.upper(), good + " ###" * 60)
    ledger = quality_rules.rule_ledger(docs)
    assert ledger.columns == ["doc_id", *quality_rules.MEASURES, "fail_bits"]
    bits = {r.doc_id: r.fail_bits for r in ledger.collect()}
    assert bits == {0: 0, 1: 2, 2: 1, 3: 1, 4: 32, 5: 8}
    kept = quality_rules.accepted(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    policy = quality_rules.STANDARD_POLICY
    got = {r.rule: (r.failing, r.only_this) for r in quality_rules.ablations(ledger, policy).collect()}
    for i, rule in enumerate(quality_rules.RULES):
        failing = [b for b in bits.values() if b >> i & 1]
        assert got[rule.name] == (len(failing), sum(b == 1 << i for b in failing))


def test_capitals_are_judged_among_the_letters_of_all_scripts(spark):
    texts = [" ".join(f"{word}{c}" for c in map(chr, range(start, start + 60))) + " DNA"
             for word, start in (("слово", 0x4E00), ("λέξη", 0x4E00), ("كلمة", 0x4E00), ("漢字", 0x4E00))]
    docs = table(spark, *texts, texts[0].replace("слово", "СЛОВО"))
    assert {r.doc_id for r in quality_rules.accepted(docs).collect()} == {0, 1, 2, 3}


def test_quality_odd_rows(spark):
    docs = table(spark, *ODD)
    assert quality_rules.rule_ledger(docs).count() == len(ODD)
    assert quality_rules.accepted(docs).count() == 1
    assert quality_rules.accepted(docs.limit(0)).count() == 0


def brute_groups(prints, bits):
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= bits:
                    group[i] = group[j] = min(group[i], group[j])
    return group


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("crowd", [2, 64])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, monkeypatch, max_bits, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rng = random.Random(max_bits)
    seeds = [rng.getrandbits(64) for _ in range(8)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for s in seeds for _ in range(12)})
    signed = np.array(prints, np.uint64).astype(np.int64).tolist()
    links = near_duplicates.close_links(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits).collect()
    group = list(range(len(signed)))
    for _ in signed:
        for link in links:
            a, b = signed.index(link.a), signed.index(link.b)
            group[a] = group[b] = min(group[a], group[b])
    assert group == brute_groups(prints, max_bits)


def test_part_thresholds_keep_the_pigeonhole_sum():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    for total in (10, 10**5, 10**10):
        for max_bits in (1, 2, 3):
            parts = near_duplicates.fit_parts(sample, total, max_bits)
            assert len({b for p in parts for b in p.bits}) == sum(len(p.bits) for p in parts)
            # Parts left out count as -1: flipping one bit more than allowed in each must exceed the limit.
            assert sum(p.threshold + 1 for p in parts) == max_bits + 1


def test_near_duplicates(spark):
    base = words(3000, 1)
    near = base[:1500] + ["changed"] + base[1501:]
    docs = table(spark, " ".join(base), " ".join(words(3000, 2)), " ".join(base).upper(), " ".join(near), *ODD)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got[2].component_id == 0 and got[1].component_id == 1
    assert got[4].fingerprint == "0" * 16 and {got[i].component_id for i in (4, 5, 6)} == {4}
    assert got[7].component_id == got[8].component_id == 7
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.component_id for r in got.values()}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
    keyless = docs.selectExpr("cast(null as long) doc_id", "text")
    assert near_duplicates.near_duplicate_groups(keyless).where("component_id IS NULL").count() == docs.count()


def test_one_row_stays_of_each_group(spark):
    a, b, c, d = (" ".join(words(300, seed)) for seed in (21, 22, 23, 24))
    # Repeated rows, a key shared by different texts, and null keys.
    rows = [(1, a), (1, a), (5, a), (5, b), (5, c), (6, c), (None, c), (None, d), (None, d), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS `row`", "2 AS stays")
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(1, a), (5, b), (5, c), (0, d), (7, "")])
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_automaton_against_all_windows():
    rng = random.Random(5)
    for _ in range(500):
        kinds, window = rng.choice([2, 3, 5]), rng.choice([2, 3, 4])
        items = [(str(i), [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(9))]) for i in range(rng.randrange(5))]
        doc = [b"%d" % rng.randrange(kinds + 1) for _ in range(rng.randrange(25))]
        spans, found = decontaminate.ItemAutomaton(items, window).scan(doc)
        hit, names = set(), set()
        for i, (_, ws) in enumerate(items):
            for run in [ws[j:j + window] for j in range(max(1, len(ws) - window + 1))] if ws else []:
                for j in range(len(doc) - len(run) + 1):
                    if doc[j:j + len(run)] == run:
                        hit |= set(range(j, j + len(run)))
                        names.add(i)
        assert ({p for a, b in spans for p in range(a, b)}, found) == (hit, names)


def test_decontamination(spark, monkeypatch):
    item, other = words(40, 7), ["Only", "Five", "Short", "Words", "Here"]
    items = spark.createDataFrame([("b", " ".join(item)), ("a", ", ".join(other)), (None, None), ("c", "")],
                                  "item_id string, text string")
    clean = words(900, 8)
    docs = table(spark, " ".join(clean), " ".join(clean[:400] + item[5:25] + clean[400:]),
                 " ".join(item), "x only-five SHORT words: here y " + " ".join(clean), *ODD)
    for block in (decontaminate.BLOCK_WORDS, 10):  # one automaton, and one for each item
        monkeypatch.setattr(decontaminate.automata, "__defaults__", (block,))
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, items).collect()}
        assert got[0] == (900, 0, []) and got[1] == (920, 20, ["b"]) and got[2] == (40, 40, ["b"])
        assert got[3][1:] == (5, ["a"]) and got[4] == got[5] == got[6] == (0, 0, [])
    left = decontaminate.decontaminated(docs, items)
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.columns == docs.columns and 2 not in texts and len(texts) == docs.count() - 1
    assert texts[0] == " ".join(clean) and texts[1].split() == clean and texts[3].startswith("x  y ")
    assert texts[4] is None and texts[5] == ""
    assert decontaminate.decontaminated(docs, items.limit(0)).count() == docs.count()


def test_secret_scan(spark):
    noise = ["see https://host.example/verylongpathsegmentwithletters now", "donaudampfschifffahrtsgesellschaft word",
             "commit " + TOKEN[::-1] + " fixed it", " ".join(words(50))] * 8
    rng = random.Random(4)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]  # made up
    docs = table(spark, *[f'some text token = "{k}" and more' for k in keys], *noise, *ODD,
                 f"twice {keys[0]} and {keys[0]}, then donaudampfschifffahrtsgesellschaft {TOKEN}.")
    found = secret_scan.scan(docs)
    assert found.columns == ["doc_id", "path", "position", "candidate", "before", "after", "score", "is_secret"]
    rows = found.collect()
    assert {r.candidate for r in rows if r.is_secret} >= set(keys)
    assert not [r for r in rows if r.is_secret and "schiff" in r.candidate]
    last = sorted((r.position, r.candidate) for r in rows if r.doc_id == docs.count() - 1)
    assert [c for _, c in last] == [keys[0], keys[0], "donaudampfschifffahrtsgesellschaft", TOKEN]
    clean = secret_scan.redacted(docs)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and len(texts) == docs.count()
    assert texts[0] == 'some text token = "[secret]" and more'
    assert texts[docs.count() - 1].startswith("twice [secret] and [secret], then donau")
    assert [texts[i] for i in range(62, 65)] == ODD[:3]


def test_rare_secrets_are_learned_among_many_other_findings(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAINING_FINDINGS", 200)
    rng = random.Random(6)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(6)]  # made up
    plain = [" ".join("".join(rng.choices("abcdefghijklmnop", k=24)) for _ in range(100)) for _ in range(200)]
    docs = table(spark, *[f'token = "{k}"' for k in keys[:5]], f"it was {keys[5]} then", *plain)
    found = secret_scan.scan(docs)
    assert {r.candidate for r in found.where("is_secret").collect()} == set(keys)


def test_short_and_punctuated_secrets(spark):
    texts = {  # all made up
        'password = "Tr0ub4dor&3x9" # x': 'password = "[secret]" # x',
        'db_passwd: "kF93hsLq02mzPw"': 'db_passwd: "[secret]"',
        "postgres://app:9fK2mQ7xL0@db/x": "postgres://app:[secret]@db/x",
        "{'pwd': 'it\"s 1 long pass, yes', 'n': ''}": "{'pwd': '[secret]', 'n': ''}",
        "spring_datasource_password='aB3$x'": "spring_datasource_password='[secret]'",
        "export main_db_password=Tr0ub4dor1xyz&3x9.": "export main_db_password=[secret].",
        'password = "", user = "me"': 'password = "", user = "me"',
        "The token: nothing to see": "The token: nothing to see",
    }
    noise = ["donaudampfschifffahrtsgesellschaft word", "=" * 70_000, "a=" * 40_000] * 3
    docs = table(spark, *texts, *noise)
    got = {r.doc_id: r.text for r in secret_scan.redacted(docs).collect()}
    assert [got[i] for i in range(len(got))] == [*texts.values(), *noise]


def test_secret_scan_without_examples(spark):
    docs = table(spark, None, "nothing here")
    assert secret_scan.scan(docs).count() == 0 and secret_scan.redacted(docs).count() == 2
    assert secret_scan.redacted(docs.limit(0)).count() == 0
    one = secret_scan.scan(table(spark, f'token = "{TOKEN}"')).collect()
    assert [(r.candidate, r.is_secret) for r in one] == [(TOKEN, True)]
