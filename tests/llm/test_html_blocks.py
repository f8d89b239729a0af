"""Reading of ordinary and malformed pages.  All pages are made up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from geotally.llm import html_blocks, main_text, queries

T = "This is the story, and it has a sentence that goes on."


@pytest.mark.parametrize("inside", [
    f'<svg-icon name="x"></svg-icon><p>{T}</p>',
    f"<template-x></template-x><p>{T}",
    f"<svg/><p>{T}<svg><path d=''><title>Arrow</title></svg>",
    f"<svg><path><p>{T}</p>",
    f"<p>{T}<aside><p>side note</p></aside>",
    f'<p>{T}</p><ul><li class="comment">first<ul><li>reply</li></ul>more</li></ul>',
    f'<p>{T}</p><table><tr class="ad"><td><table><tr><td>advert</td></tr></table>Buy</td></tr></table>',
    f'<script src="a.js" />var x=1;</script><p>{T}</p>',
    f'<script>if (a < b) "<p>no</p>"</SCRIPT ><p>{T}</p><style>p > a {{}}</style>',
    f"<!-- <p>no</p> --><p>{T}</p><!--><!doctype x><?php no ?></ >",
    f'<p title="a > b" data-x=\'"\'>{T}</p><button>Send',
    f"<p>{T}</p><textarea><b>no</b></textarea><select><option>One<option>Two</select>",
])
def test_articles_of_ordinary_pages(inside):
    page = f"<body><nav>Menu</nav><article>{inside}</article><footer>Foot</footer></body>"
    assert main_text.main_text(page, {}) == T


def test_quotes_outside_values_are_ordinary_characters():
    page = f"<article><p title='Bob's'>It is {T} <p>It's {T}</article>"
    assert main_text.main_text(page, {}) == f"It is {T} It's {T}"
    assert main_text.main_text(f'<article><p class="x>{T}</p><p>5 < 6 & a <b', {}) == f"{T} 5 < 6 & a <b"


def test_lists_and_tables_with_left_out_end_tags():
    page = "<main><table><tr><td>a<td>b<tr><th>c</table><p>d<ul><li>e<li>f<dl><dt>g<dd>h</dl></ul>i</main>"
    assert [b.text for b in html_blocks.blocks_of(page)] == list("abcdefghi")
    cells = html_blocks.blocks_of("<table><tr class=ad><td>x<tr><td>y</table>z")
    assert [(b.text, b.boilerplate) for b in cells] == [("x", True), ("y", False), ("z", False)]


def test_pages_without_an_article_element(spark, tmp_path):
    story = " ".join([T] * 4)
    page = (f'<body><div class="top-menu"><a href="/">Home</a></div><div><a href="/a">One link</a> <a href="/b">Another</a></div>'
            f'<div class="story"><p>{story}</p><p>{story}</p></div><div class="footer">Imprint</div></body>')
    pages = [(i, f"http://a/{i}", page) for i in range(50)] + [(50, None, None), (51, "", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.page_texts(spark, str(tmp_path))
    assert got.columns[:4] == ["page_id", "url", "text", "n_chars"]
    rows = {r.page_id: r for r in got.collect()}
    assert len(rows) == 52 and all(rows[i].text == f"{story} {story}" for i in range(50))
    assert [(rows[i].text, rows[i].n_chars) for i in (50, 51)] == [("", 0), ("", 0)]


def test_stored_pages_give_their_articles(spark, small_dir):
    """Every stored page marks its article; a plain reading of its tags finds the same text."""
    import html
    import re

    got = {r.page_id: r.text for r in queries.page_texts(spark, small_dir).collect()}
    for r in spark.read.parquet(f"{small_dir}/pages.parquet").where(F.col("html").isNotNull()).collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        article = re.sub(r"<(form|aside|script)\b.*?</\1>|<div class=\"?ad.*?</div>", " ", article, flags=re.S)
        plain = html.unescape(re.sub(r"</?(?:p|h\d|br|div|ul|li)\b[^>]*>", " ", article))
        assert got[r.page_id].split() == re.sub(r"</?[abi]\b[^>]*>", "", plain).split()


@pytest.mark.parametrize("page", [
    "<b>x<br>" * 125_000, '<a "b ' * 160_000, "<a b=\"" * 160_000 + ">", "<b><div>" * 125_000, "<p>x</p><script>" * 60_000,
    "<i><div>" + "<b>" * 200_000 + "</i>" * 100_000, "<!-- x" * 160_000, "<" * 1_000_000, "<li>" * 250_000, "<a ='" + "= " * 500_000,
])
def test_malformed_pages_take_time_in_proportion(page):
    def seconds(text):
        start = time.process_time()
        html_blocks.blocks_of(text)
        return time.process_time() - start

    seconds(page[:1000])
    assert seconds(page) < 12 * max(0.05, seconds(page[:len(page) // 4]))
