"""Markup of made-up pages, and the search for repeated runs against brute force."""

import os
import random
import re
import time

import pytest

from wedgeworks.llm import main_text
from wedgeworks.llm.main_text import extract_main_text, page_blocks, repeated_runs

SCHEMA = "page_id bigint, url string, html string"
KEPT = (main_text.ARTICLE, main_text.PLAIN)


def kept(html):
    return [text for text, zone in page_blocks(html) if zone in KEPT]


@pytest.mark.parametrize("html, texts", [
    ("<svg/><p>story</p>", ["story"]), ("<svg width=1/>story", ["story"]), ("<svg><p>no</p></svg>story", ["story"]),
    ("<svg-icon>a</svg-icon> story", ["a story"]), ("<title-bar>a</title-bar><p>story", ["a", "story"]),
    ("<SCRIPT>if (a<b) x='</p>'</SCRIPT\n>story", ["story"]), ("<script>never closed <p>no", []),
    ("<main><form><p>story</p></form></main>", ["story"]), ("<main><p>story</p><form>name?</form></main>", ["story"]),
    ("<form id=f><nav>n</nav><p>story</p></form>", ["story"]), ("<p>story</p><form>name?</form>", ["story"]),
    ("<div class='has-sidebar'>story</div>", ["story"]), ("<div class='sidebar'>no</div>story", ["story"]),
    ("<div class=sidebar><article>story</article></div>", ["story"]), ("<a title='a>b'>story</a>", ["story"]),
    ("a < b &lt; c &amp;&nbsp; d", ["a < b < c & d"]), ("<p title='never closed>story</p>", ["story"]), ("story<!-- no --> told<!-- no", ["story told"]),
    ("<article>one<span class=ad>no</span> two</article>", ["one", "two"]), ("", []), ("<", ["<"]), ("story <a", ["story"]),
])
def test_markup(html, texts):
    assert kept(html) == texts


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<!--", "</", "<script>", "<div>", "<p", "</b>", "<b><i>", "&amp", "<a '\""])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    begin = time.monotonic()
    page_blocks(part * (1_000_000 // len(part)))
    page_blocks("<div>" * 100_000 + part * 100_000)
    assert time.monotonic() - begin < 20


@pytest.mark.parametrize("part_words", [10, 2_000_000])
def test_repeated_runs_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(main_text, "PART_WORDS", part_words)  # the small one cuts every host
    rng = random.Random(part_words)
    phrases = [" ".join(rng.choices("abcdefghij", k=rng.randint(3, 14))) for _ in range(12)]
    rows = []
    for unit in range(60):
        text = " ".join(rng.choices(phrases, k=rng.randint(1, 5)))
        rows += [(unit % 3, unit, text, page) for page in rng.sample(range(8), rng.choice([1, 1, 2]))]
    where = {}
    for host, _, text, page in rows:
        words = text.split()
        for i in range(len(words) - 7):
            where.setdefault((host, *words[i:i + 8]), set()).add(page)
    expected = {}
    for host, unit, text, _ in rows:
        words = text.split()
        begins = [i for i in range(len(words) - 7) if len(where[(host, *words[i:i + 8])]) > 1]
        if begins:
            expected[unit] = begins
    found = repeated_runs(spark.createDataFrame(rows, "host bigint, unit bigint, text string, page bigint")).collect()
    assert {r.unit: sorted(r.begins) for r in found} == expected and len(found) == len(expected)


def test_articles_keep_shared_sentences(spark):
    quote = "we shall quote this very long sentence in each of our stories today"
    rows = [(i, f"http://h.example/{i}", f"<article><p>story {i}: {quote}</p></article><div>menu of all the pages on this very host</div>") for i in range(5)]
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"story {i}: {quote}" for i in range(5)}


def test_every_page_holds_the_text_of_its_document(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pages = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).collect()
    assert len(pages) == 250
    for page in pages:
        text = documents[int(re.search(r"/([0-9]+)", page.url.split("://")[1])[1])]
        assert "".join(text.split()) in "".join(page.text.split())
