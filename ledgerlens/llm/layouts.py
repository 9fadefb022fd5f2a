"""Labelled training pages: sampled paragraphs set into many page layouts.

Web pages carry no labels that say which element holds the article. This
module makes such pages. It takes real paragraphs and composes each page from
an article and from the menus, notices, adverts, comments and other
furniture that sites put around and inside it. These pages only train the
extraction model and never appear in a result.
"""

from __future__ import annotations

import html
import random

#: Tag and class or id of elements around the article's text.
ARTICLE = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "article-body"),
           ("div", "entry-content"), ("div", "post-content"), ("div", "story"), ("section", "article-text"),
           ("div", "main-content"), ("div", "page-content"), ("div", "text")]
#: Furniture made of links or labels.
LINKS = [("nav", ""), ("nav", "navbar"), ("div", "nav"), ("div", "menu"), ("ul", "breadcrumbs"), ("div", "navigation"),
         ("div", "share-buttons"), ("div", "social"), ("div", "tags"), ("div", "pagination"), ("ul", "toolbar"),
         ("div", "related-links"), ("aside", "related"), ("aside", "toc")]
#: Furniture that may hold whole sentences.
PROSE = [("header", ""), ("header", "site-header"), ("div", "header"), ("footer", ""), ("footer", "site-footer"),
         ("div", "footer"), ("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "widget"),
         ("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"), ("div", "sponsored"),
         ("div", "promo"), ("div", "banner"), ("div", "cookie-notice"), ("div", "cookie-banner"), ("div", "notice"),
         ("div", "consent"), ("div", "alert"), ("div", "popup"), ("div", "newsletter"), ("div", "subscribe"),
         ("form", ""), ("form", "signup"), ("form", "search"), ("div", "author-bio"), ("div", "disclaimer"),
         ("div", "copyright"), ("div", "legal")]
#: Reader comments, several of them in one element.
COMMENTS = [("section", "comments"), ("div", "comments"), ("div", "comment-list"), ("ol", "comment-list"),
            ("div", "discussion"), ("div", "responses"), ("section", "reader-comments"), ("div", "replies")]

#: Attribute that marks the article's own blocks in a training page.
MARK = "data-main"


def _element(rng: random.Random, kind: tuple[str, str], inner: str) -> str:
    tag, name = kind
    return f'<{tag}{f" {rng.choice(["class", "class", "id"])}={chr(34)}{name}{chr(34)}" if name else ""}>{inner}</{tag}>'


def _short(rng: random.Random, text: str, most: int) -> str:
    return " ".join(text.split()[:rng.randint(1, most)])


def training_page(rng: random.Random, paragraphs: list[str]) -> str:
    """One page. Blocks of the article carry ``data-main``."""
    def text() -> str:
        return html.escape(rng.choice(paragraphs))

    def links() -> str:
        some = [f'<a href="/x">{_short(rng, text(), 3)}</a>' for _ in range(rng.randint(2, 9))]
        inner = "".join(f"<li>{link}</li>" for link in some)
        return _element(rng, rng.choice(LINKS), rng.choices([inner, f"<ul>{inner}</ul>", " | ".join(some)], [3, 6, 1])[0])

    def prose() -> str:
        said = text() if rng.random() < 0.4 else _short(rng, text(), 25)
        return _element(rng, rng.choice(PROSE), said if rng.random() < 0.6 else f"<p>{said}</p>" * rng.randint(1, 3))

    def comments() -> str:
        tag = rng.choice(["div", "li", "article"])
        return _element(rng, rng.choice(COMMENTS), "".join(
            _element(rng, (tag, rng.choice(["comment", "comment", "reply"])), f"<p>{text()}</p>")
            for _ in range(rng.randint(1, 6))))

    def bare() -> str:
        """A label or notice without an element of its own."""
        said = _short(rng, text(), rng.choice([2, 4, 8]))
        return rng.choice([said, said, f'<a href="/x">{said}</a>', f"<span>{said}</span>", f"<b>{said}</b>"])

    def furniture(chance: float) -> str:
        return "".join(make() for make in (bare, links, prose, bare, prose, comments, bare) if rng.random() < chance)

    body = [f"<h1 {MARK}>{_short(rng, text(), 12)}</h1>"] if rng.random() < 0.8 else []
    bare_paragraphs = 12 if rng.random() < 0.15 else 1
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13])):
        body.append(rng.choices([f"<p {MARK}>{text()}</p>", f"<p {MARK}>{_short(rng, text(), 8)}</p>",
                                 f"<h2 {MARK}>{_short(rng, text(), 8)}</h2>",
                                 f"<ul><li {MARK}>{text()}</li><li {MARK}>{_short(rng, text(), 9)}</li></ul>",
                                 f"<blockquote {MARK}>{text()}</blockquote>",
                                 f"<table><tr><td {MARK}>{_short(rng, text(), 5)}</td><td {MARK}>{text()}</td></tr></table>",
                                 f"<span {MARK}>{text()}</span><h2 {MARK}>{_short(rng, text(), 8)}</h2>",
                                 furniture(0.2)], [12 / bare_paragraphs, 4 / bare_paragraphs, 1, 1, 1, 0.5, bare_paragraphs, 1.5])[0])
    if rng.random() < 0.15:
        body.append(comments())
    article = _element(rng, rng.choice(ARTICLE), "".join(body))
    for _ in range(rng.choice([0, 0, 1, 2])):
        article = _element(rng, (rng.choice(["div", "section"]), rng.choice(["", "container", "wrapper", "row", "page"])),
                           furniture(0.15) + article + furniture(0.15))
    return f"<html><body>{furniture(0.5)}{article}{furniture(0.5)}</body></html>"
