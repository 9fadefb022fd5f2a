"""Main text of pages with known articles."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlens.llm.dom import parse
from ledgerlens.llm.html_text import extract_main_text, fit, main_text, sample_paragraphs
from ledgerlens.llm.layouts import MARK, training_page


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit(sample_paragraphs(spark.read.parquet(f"{small_dir}/pages.parquet")), spark)


def run(spark, model, pages: list) -> list:
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    return [r[1] for r in sorted(rows.select("i", main_text(model, "html", spark)).collect())]


def test_sample_pages_give_heading_and_paragraphs(spark, tiny_dir):
    for row in extract_main_text(spark.read.parquet(f"{tiny_dir}/pages.parquet")).collect():
        article = re.search(r"(?s)<article>(.*?)</article>", row["html"])[1]
        assert row["text"] == "\n".join(text for _, text in parse(article).blocks)


def test_new_layouts(spark, model):
    """Composed pages the model wasn't trained on: nearly all blocks must be judged right."""
    rng = random.Random(99)
    words = ["Some people said that the river had never been so high, and they were right about it.",
             "Nobody knew the answer, so the committee met again on Tuesday; it was a short meeting."]
    pages = [training_page(rng, words) for _ in range(150)]
    right = total = 0
    for page, text in zip(pages, run(spark, model, [p.replace(MARK, "") for p in pages])):
        parsed = parse(page.replace(MARK, 'role="marked"'))
        want = [t for owner, t in parsed.blocks if "marked" in parsed.tokens[owner]]
        got = text.split("\n") if text else []
        right += sum(a == b for a, b in zip(got, want)) if len(got) == len(want) else 0
        total += len(want)
    assert right / total > 0.85


def test_head_without_end():
    """Pages made up for the test that leave out </head> and <body>."""
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><noscript><p>no</p></noscript>\n"
    for start in ("<p>", "<div>", "<h1>", "<article><p>", "<a href=x>", "<img src=x>", "", "</head><p>", "<body>", "</head><body>"):
        assert [text for _, text in parse(head + start + "Rain fell.").blocks] == ["Rain fell."], start
    assert parse(head).blocks == []


def test_hand_made_page(spark, model):
    """A page made up for the test, with broken markup, references and comments."""
    page = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body>
      <header class="site-header"><a href="/">Home</a></header><div class="cookie-notice">We use cookies. Fine?</div>
      <main><article><h1>Rain &amp; sun</h1><p>The rain had stopped by noon,<br>and   the market filled <b>again.
      <p>People &lt;3 it, they said&#33; It was warm, and nobody wanted to go home before dark.</p>
      <aside class="ad">Buy umbrellas now, they are cheap!</aside></article></main>
      <section class="comments"><div class="comment"><p>Nice text, thank you for it.</p></div></section>
      <footer>All rights reserved.</footer>"""
    assert run(spark, model, [page, None, "", "<<<", "<p>" * 3000]) == [
        "Rain & sun\nThe rain had stopped by noon, and the market filled again.\n"
        "People <3 it, they said! It was warm, and nobody wanted to go home before dark.", "", "", run(spark, model, ["<<<"])[0], ""]


FIRST = "The rain had stopped by noon, and the market filled again with people who had waited indoors."
SECOND = "Nobody wanted to go home before dark, as it was warm and the lamps were lit."


@pytest.mark.parametrize("page, want", [
    (f"""<div class="page">Advertisement<div class="article-body"><h1>Rain</h1><p>{FIRST}</p><p>{SECOND}</p></div>
     Share this page</div>""", ["Rain", FIRST, SECOND]),
    (f'<div class="article-body">{FIRST}<p>{SECOND}</p></div>', [FIRST, SECOND]),
    (f"<main><h1>Rain</h1>{FIRST}<ul><li>Warm evenings, late trade.</li></ul>{SECOND}</main><footer>Imprint</footer>",
     ["Rain", FIRST, "Warm evenings, late trade.", SECOND]),
    (f"""<table><tr><td class="menu"><a href=/>Home</a><br><a href=/n>News</a></td><td class="content"><p>{FIRST}</p>
     <p>{SECOND}</p></td></tr></table>Copyright 2020""", [FIRST, SECOND]),
    (f"""<a href="#c">Skip to content</a><div id="wrap"><div id="nav"><a href=/>Home</a> | <a href=/b>Blog</a></div>
     <div class="post hentry"><h2 class="entry-title">Rain</h2><div class="entry"><p>{FIRST}</p><p>{SECOND}</p></div></div>
     <div id="footer"><p>Powered by something</p></div></div>""", ["Rain", FIRST, SECOND]),
])
def test_bare_text_and_older_layouts(spark, model, page, want):
    """Pages made up for the test, with text beside elements and with layouts of older sites."""
    assert run(spark, model, [page])[0].split("\n") == want


def test_text_beside_elements_is_an_element():
    page = parse('<div>one <a href=x>two</a><p>three</p><b class="share">four</b></div><div>five</div>')
    assert [(page.tags[owner], text) for owner, text in page.blocks] == [
        ("#text", "one two"), ("p", "three"), ("#text", "four"), ("div", "five")]
    texts = [owner for owner, _ in page.blocks]
    assert [page.tokens[i] for i in texts] == [[], [], ["share"], []]
    assert [page.link_chars[i] for i in texts] == [3, 0, 0, 0] and sum(page.link_chars) == 3


def test_empty_table_and_replaced_column(spark):
    pages = spark.createDataFrame([], "page_id int, html string, text int")
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "html", "text"] and result.collect() == []
