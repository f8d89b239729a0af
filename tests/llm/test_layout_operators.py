"""Packing, sharding, languages, pages, URLs and preference pairs on invented rows.

All texts, pages and chat turns here are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotally.llm import language_id, main_text, packing, preferences, sharding, url_filter
from geotally.llm.queries import tokenizer_json
from geotally.llm.tokens import TextIds


def table(spark, *texts):
    return spark.createDataFrame([(i, t, 5, 6) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard int, pieces int")


def fewest_bins(items, room):
    """The optimum, by trying everything."""
    best = [len(items)]

    def go(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for left in {b for b in bins if b >= items[i]}:
            rest = list(bins)
            rest[rest.index(left)] -= items[i]
            go(i + 1, rest)
        go(i + 1, [*bins, room - items[i]])

    go(0, [])
    return best[0]


def test_packing_is_optimal_on_small_inputs():
    rng = random.Random(2)
    for t in range(300):
        room = rng.choice([10, 20, 50])
        low, high = (1, room) if t % 2 else (room // 5, room // 2)
        items = sorted((rng.randint(low, high) for _ in range(rng.randrange(10))), reverse=True)
        packed = packing.pack_lengths(Counter(items), room)
        held = Counter()
        for times, lengths in packed:
            assert sum(lengths) <= room
            for length in lengths:
                held[length] += times
        assert held == Counter(items)
        assert sum(n for n, _ in packed) == fewest_bins(items, room)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return tokenizer_json()


TEXTS = [None, "", "Don't stop, it's 12.5!", "ÀÉ ﬁ İstanbul ΣΑΣ x²½ é", "a​b\u00a0c\x1cd\x85e 한글 <|endoftext|>",
         " ".join(f"Word{i}," for i in range(3000)), "same text", "same text"]


def test_cached_ids_are_those_of_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    plain, cached = Tokenizer.from_str(tokenizer), TextIds(tokenizer)
    for text in [*TEXTS, "a doc <|endoftext|> next", "one<|endoftext|>two <|startoftext|><|ENDOFTEXT|> <|endoftext|"]:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(cached(text), "<u4").tolist() == want, text


def test_packed_sequences(spark, tokenizer):
    docs, ids_of = table(spark, *TEXTS), TextIds(tokenizer)
    rows = packing.packed(docs, tokenizer, room=64).collect()
    by_doc = {i: sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece) for i in range(len(TEXTS))}
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(ids_of(text), "<u4").tolist() + [1]
        assert [t for r in by_doc[i] for t in r.ids] == ids
        assert [(r.piece, r.start) for r in by_doc[i]] == [(n, n * 64) for n in range(len(by_doc[i]))]
        assert all(r.length == len(r.ids) and r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) for r in by_doc[i])
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert packing.packed(docs.limit(0), tokenizer).count() == 0


def test_ranks_count_each_length_without_gaps(spark):
    rows = spark.range(5000).select("id", F.expr("if(id % 3 = 0, 7, id % 11)").alias("length"))
    ranked = packing.ranked(rows, ["id"], chunk_rows=100).groupBy("length").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")).collect()
    assert all(r.ranks == list(range(len(r.ranks))) for r in ranked) and sum(len(r.ranks) for r in ranked) == 5000


@pytest.mark.parametrize("rows", [0, 3, 40, 1003])
def test_shards(spark, tmp_path, rows):
    docs = table(spark, *[None if i % 9 == 0 else "x" * (i % 50) for i in range(rows)])
    placed = sharding.shuffled_shards(docs, "doc_id", 40, sharding.text_size(F.col("text")))
    got = placed.collect()
    assert sorted(r.doc_id for r in got) == list(range(rows)) and set(placed.columns) == set(docs.columns) | {"slot"}
    shards = {s: sorted(r.slot for r in got if r.shard == s) for s in range(40)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    if rows == 1003:
        order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
        assert abs(np.corrcoef(order, range(rows))[0, 1]) < 0.15
        sharding.write_shards(placed, f"{tmp_path}/shards")
        assert len(list((tmp_path / "shards").glob("shard=*"))) == 40
        assert spark.read.parquet(f"{tmp_path}/shards").count() == rows


def test_shards_of_repeated_rows(spark):
    docs = table(spark, "a").select("doc_id", "text").crossJoin(spark.range(500)).drop("id")
    placed = sharding.shuffled_shards(docs, "doc_id", 7, sharding.text_size(F.col("text")))
    assert len({(r.shard, r.slot) for r in placed.collect()}) == 500


def slow_code_length(trees_of, text):
    """Prediction by partial matching as its definition has it, byte by byte."""
    order, bits = language_id.ORDER, 0.0
    padded = bytes(order) + text
    for i in range(order, len(padded)):
        for size in range(order, -1, -1):
            follows = trees_of.get(padded[i - size:i], Counter())
            if padded[i] in follows:
                bits += np.log2((follows.total() + len(follows)) / follows[padded[i]])
                break
            bits += np.log2((follows.total() + len(follows)) / len(follows)) if follows else 0
        else:
            bits += 8
    return bits


def test_language_code_lengths(spark, monkeypatch):
    texts = {"x": ["abab abba", "baab"], "y": ["cdcd dccd a", "ddcc"]}
    docs = spark.createDataFrame([(t, k) for k, ts in texts.items() for t in ts] + [(None, "x"), ("zz", None)],
                                 "text string, lang string")
    trees = language_id.train(docs)
    assert list(trees.languages) == ["x", "y"]
    monkeypatch.setattr(language_id, "STRETCH", 4)
    for text in (b"abba", b"cdcd", b"a", b"zzz abq", b"abab abba cdcd"):
        want = []
        for name in ("x", "y"):
            follows = {}
            for t in texts[name]:
                padded = bytes(language_id.ORDER) + t.encode()
                for i in range(language_id.ORDER, len(padded)):
                    for size in range(language_id.ORDER + 1):
                        follows.setdefault(padded[i - size:i], Counter())[padded[i]] += 1
            want.append(slow_code_length(follows, text))
        assert np.allclose(trees.code_length(text), want, atol=1e-3)


def test_language_odd_rows(spark):
    docs = spark.createDataFrame([("the thing there", "en"), ("der die das", "de")], "text string, lang string")
    odd = table(spark, None, "", "12 34 !", "the", "the " * 90_000, "der die")
    got = odd.select("doc_id", language_id.language(F.col("text"), language_id.train(docs)).alias("l")).collect()
    assert [r.l.lang_pred for r in sorted(got)] == ["und", "und", "und", "en", "en", "de"]
    assert all(0 <= r.l.score <= 1 for r in got)
    none = odd.select(language_id.language(F.col("text"), language_id.train(docs.limit(0))).alias("l")).collect()
    assert {r.l.lang_pred for r in none} == {"und"}


def test_smallest_cut_against_all_labellings():
    rng = random.Random(6)
    for _ in range(400):
        n = rng.randrange(1, 8)
        odds = [rng.choice([-3, -1, -0.5, 0.5, 1, 2.5]) for _ in range(n)]
        edges = {(a, b): rng.choice([0.3, 1, 2]) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(kept):
            return sum(-o if k and o < 0 else o if not k and o > 0 else 0 for o, k in zip(odds, kept)) \
                + sum(w for (a, b), w in edges.items() if kept[a] != kept[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.smallest_cut(odds, edges)) == pytest.approx(best)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- x --><div class="ad banner">Buy now!</div>
<article><h1>Fish &amp; chips</h1><p><b>One
 two<br>three.<p>A <i>li</i>ne &lt;b&gt; 5 > 3.</p><form>Name <input name="a>b"></form></article>
<section id=comments><p>I was here first, says a reader.</p></section><footer>&copy; F</footer></body>"""


def test_main_text(spark):
    assert main_text.main_text(PAGE, {}) == "Fish & chips One two three. A line <b> 5 > 3."
    pages = table(spark, PAGE, None, "", "<p>", "plain words", "<script>only()", PAGE, "<p>x</p>" * 20_000)
    odds = main_text.trait_odds(pages, "text")
    got = [r.t for r in pages.orderBy("doc_id").select(main_text.extracted(F.col("text"), odds).alias("t")).collect()]
    assert got[0] == got[6] == main_text.main_text(PAGE, {}) and got[1:4] == ["", "", ""] and got[5] == ""
    known = main_text.trait_odds(pages.limit(0), "text")
    assert known["sentence True"] > 0 > known["links 4"] and set(known) == set(odds)


def test_names_of_the_layout_do_not_hide_the_article():
    text = "This is the article, and it has a sentence."
    for page in (f'<div class="layout has-sidebar"><article><p>{text}</p></article></div>',
                 f'<div class="site no-sidebar"><main><p>{text}</p></main></div>',
                 f'<article class="hentry tag-social"><p>{text}</p></article>',
                 f'<div class="sidebar"><article class="widget"><p>{text}</p><p class="share">Share</p></article></div>'):
        assert main_text.main_text(page, {}) == text
    for name in ("ad", "site-header", "comments-list", "menu_2", "x post-comments"):
        page = f'<article><p>{text}</p><div class="{name}"><p>Other words.</p></div></article>'
        assert main_text.main_text(page, {}) == text
    page = f'<article><p>{text}</p></article><div id="comments"><article><p>I agree.</p></article></div>'
    assert main_text.main_text(page, {}) == text


def test_main_text_without_an_article():
    text = " ".join(["A sentence of the story goes on for a while, as they do."] * 4)
    odds = {"length 8": 2.0, "length 3": -1.0, "links 4": -3.0, "links 0": 1.0}
    page = f"<div><a href=x>Homepage</a></div><div><p>{text}</p><p>Yes, so.</p><p>{text}</p></div><aside>{text}</aside>"
    assert main_text.main_text(page, odds) == f"{text} Yes, so. {text}"


def test_url_rules(spark):
    rules = [url_filter.UrlRule("block", "net"), url_filter.UrlRule("allow", "example.net", "/en/"),
             *[url_filter.UrlRule("block", f"host{i}.org", "/private/") for i in range(40)]]
    urls = {"http://a.NET/x": "net/", "http://example.net/en/1?q": "example.net/en/", "https://www.example.net/en": "net/",
            "http://badnet/x": None, "http://a.com/b.net/x": None, "http://net": None, "a.net/x": None, None: None, "": None,
            "x://host39.org/private/a#b": "host39.org/private/", "x://host39.org/Private/": None,
            "http://a.net/" + "long/" * 20_000: "net/", "http://é.net/ü": "net/", "http://b.com/x://a.net/": None}
    pages = spark.createDataFrame([(u, 1, 2) for u in urls], "url string, rule int, judged int")
    out = url_filter.judged(pages, rules)
    assert out.columns == ["url", "judged", "host", "path", "rule", "verdict"]
    got = {r.url: (r.rule, r.verdict) for r in out.collect()}
    assert got == {u: (r, "block" if r and r != "example.net/en/" else "allow") for u, r in urls.items()}
    assert url_filter.judged(pages.limit(0), rules).count() == 0 and url_filter.judged(pages, []).count() == len(urls)


def turn_rows(pair, side, *turns):
    return [(pair, side, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(turns)]


def test_preference_turns(spark):
    rows = (turn_rows(1, "chosen", "hi", "hello", "why", "because") + turn_rows(1, "rejected", "hi", "hello", "why", "no")
            + turn_rows(1, "chosen", "hi")  # a repeated row
            + turn_rows(2, "chosen", "a", "b") + turn_rows(2, "rejected", "a", "b")
            + turn_rows(3, "chosen", "a") + turn_rows(3, "rejected", "a", None)
            + turn_rows(None, "chosen", "x", "y") + turn_rows(None, "rejected", "x", "z"))
    schema = "pair_id long, side string, turn long, role string, text string"
    turns = spark.createDataFrame(rows, schema)
    out = preferences.preference_turns(turns, template="[{role}:{text}]")
    got = {(r.pair_id, r.part, r.turn): (r.text, r.trained) for r in out.collect()}
    assert got == {
        (1, "prompt", 0): ("[user:hi]", False), (1, "prompt", 1): ("[assistant:hello]", False),
        (1, "prompt", 2): ("[user:why]", False), (1, "chosen", 3): ("[assistant:because]", True),
        (1, "rejected", 3): ("[assistant:no]", True),
        (2, "prompt", 0): ("[user:a]", False), (2, "prompt", 1): ("[assistant:b]", False),
        (3, "prompt", 0): ("[user:a]", False), (3, "rejected", 1): ("[assistant:]", True),
        (None, "prompt", 0): ("[user:x]", False), (None, "chosen", 1): ("[assistant:y]", True),
        (None, "rejected", 1): ("[assistant:z]", True)}
    assert preferences.preference_turns(turns.limit(0)).count() == 0
