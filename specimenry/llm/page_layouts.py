"""Build web pages whose blocks are known to be article or not, to train the block labeller.

Layouts differ in tags, nesting, names and order of the article and of the
parts around it; the words come from real pages.
"""

from __future__ import annotations

import random
from html import escape

Piece = tuple[str, list[int]]

ARTICLE_NAMES = ("content", "post", "entry-content", "article-body", "story", "main-content", "post-body", "text", "page")
NEUTRAL_NAMES = ("wrapper", "container", "row", "col", "inner", "site", "box")
# Names of elements inside an article.
PASSAGE_NAMES = ("table", "table-wrapper", "code", "highlight", "figure", "image", "caption", "section", "quote", "intro", "lead", "block")
# Class or id names by the kind of part they mark, and the tags such parts use.
AROUND = {
    "menu": (("nav", "nav", "div", "ul"), ("menu", "nav", "navbar", "main-navigation", "breadcrumb", "toc")),
    "header": (("header", "header", "div"), ("header", "site-header", "masthead", "top-bar", "banner")),
    "footer": (("footer", "footer", "div"), ("footer", "site-footer", "copyright", "bottom", "colophon")),
    "sidebar": (("aside", "aside", "div"), ("sidebar", "widget", "related", "secondary", "recommended", "popular")),
    "notice": (("div", "div", "section", "dialog"), ("notice", "cookie-notice", "cookie-banner", "consent", "alert", "popup", "gdpr", "modal", "message")),
    "advert": (("div", "div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot")),
    "form": (("form", "form", "div"), ("newsletter", "subscribe", "search-form", "login", "signup", "contact-form")),
    "comments": (("section", "div", "ol", "div"), ("comments", "comment-list", "comment", "reader-comments", "replies", "discussion", "disqus")),
    "share": (("div", "ul"), ("share", "social", "tags", "meta", "byline", "pagination")),
}


class LayoutBuilder:
    """Random pages as ``(html, label of each block with text)``."""

    def __init__(self, texts: list[str], seed: int):
        self.random = random.Random(seed)
        self.words = [w for t in texts for w in t.split()] or ["text"]

    def _text(self, low: int, high: int) -> str:
        at = self.random.randrange(len(self.words))
        n = self.random.randint(low, high)
        return escape(" ".join((self.words[at:at + n] or ["text"])))

    def _wrap(self, tag: str, name: str | None, piece: Piece) -> Piece:
        attribute = "" if name is None else f' {self.random.choice(("class", "class", "id"))}="{name}"'
        return f"<{tag}{attribute}>{piece[0]}</{tag}>", piece[1]

    def _join(self, pieces: list[Piece]) -> Piece:
        return "".join(p[0] for p in pieces), [x for p in pieces for x in p[1]]

    def _around(self, kind: str) -> Piece:
        tags, names = AROUND[kind]
        tag, rng = self.random.choice(tags), self.random
        links = kind in ("menu", "share") or rng.random() < 0.3
        long = kind == "comments" or kind in ("sidebar", "notice", "advert", "form") and rng.random() < 0.4
        items = []
        for _ in range(rng.randint(1, 7 if links or kind == "comments" else 3)):
            text = self._text(*((5, 60) if long else (1, 12)))
            text = f'<a href="/x">{text}</a>' if links else text
            inner = "li" if tag in ("ul", "ol") else rng.choice(("p", "p", "div", "span", "h3") if kind != "menu" else ("li", "p", "div"))
            items.append((f"<{inner}>{text}</{inner}>", [0]) if inner != "span" else (f"<p><span>{text}</span></p>", [0]))
        if rng.random() < 0.3 and tag not in ("ul", "ol"):
            items = [(self._text(1, 25), [0])]
        named = tag in ("div", "section", "ul", "ol", "dialog") or rng.random() < 0.4
        piece = self._wrap(tag, rng.choice(names) if named else None, self._join(items))
        return self._wrap("div", rng.choice(NEUTRAL_NAMES), piece) if rng.random() < 0.2 else piece

    def _listed(self, tag: str, inner: tuple[str, ...], high: int) -> Piece:
        """An element ``tag`` with a few elements of the kinds ``inner`` in turn."""
        items = [f"<{t}>{self._text(1, high)}</{t}>" for _ in range(self.random.randint(1, 5)) for t in inner]
        return f"<{tag}>{''.join(items)}</{tag}>", [1] * len(items)

    def _passage(self) -> Piece:
        """One element of an article."""
        rng, kind = self.random, self.random.random()
        if kind < 0.55:
            return f"<p>{rng.choice(('', '<b>', '<em>'))}{self._text(1, 90)}</p>", [1]
        if kind < 0.7:
            tag = rng.choice(("h2", "h2", "h3", "h4", "h5", "h6"))
            return f"<{tag}>{self._text(1, 8)}</{tag}>", [1]
        if kind < 0.78:
            return self._listed(rng.choice(("ul", "ol")), ("li",), 20)
        if kind < 0.82:
            return self._listed("dl", ("dt", "dd"), 15)
        if kind < 0.86:
            return f"<pre><code>{self._text(1, 40)}</code></pre>", [1]
        if kind < 0.9:
            return f'<figure><img src="/x.png"><figcaption>{self._text(1, 20)}</figcaption></figure>', [1]
        if kind < 0.93:
            return f"<blockquote><p>{self._text(3, 40)}</p></blockquote>", [1]
        if kind < 0.97:
            return f"<table><tr><th>{self._text(1, 3)}</th><td>{self._text(1, 5)}</td></tr></table>", [1, 1]
        return f"<div>{self._text(5, 60)}</div>", [1]

    def _article(self) -> Piece:
        rng, pieces = self.random, []
        if rng.random() < 0.8:
            title = f"<h1>{self._text(1, 12)}</h1>"
            pieces.append((f"<header>{title}</header>" if rng.random() < 0.15 else title, [1]))
        length = rng.choice((1, 2, 4, 8, 14)) if rng.random() < 0.998 else rng.randint(60, 200)
        for _ in range(length):
            passage = self._passage()
            if rng.random() < 0.15:
                # Any name may occur there, also one that no other page has.
                name = rng.choice((*PASSAGE_NAMES, *NEUTRAL_NAMES, *(f"{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}x",) * 9))
                passage = self._wrap(rng.choice(("div", "div", "section")), name, passage)
            pieces.append(passage)
            if rng.random() < min(0.06, 1 / length):
                pieces.append(self._around(rng.choice(("advert", "share", "notice", "form", "sidebar"))))
        if rng.random() < 0.15:
            pieces.append(self._around(rng.choice(("comments", "share"))))
        tag = rng.choice(("article", "article", "main", "div", "section"))
        piece = self._wrap(tag, rng.choice(ARTICLE_NAMES) if tag in ("div", "section") or rng.random() < 0.3 else None,
                           self._join(pieces))
        for _ in range(rng.choice((0, 0, 1, 2))):
            piece = self._wrap(rng.choice(("div", "div", "main")), rng.choice(NEUTRAL_NAMES + ARTICLE_NAMES), piece)
        return piece

    def page(self) -> Piece:
        """One page: parts around the article in a plausible order, any of which may be missing."""
        rng = self.random
        before = [k for k in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.4]
        after = [k for k in ("share", "comments", "sidebar", "form", "advert", "notice", "menu", "footer") if rng.random() < 0.4]
        pieces = [self._around(k) for k in before] + [self._article()] + [self._around(k) for k in after]
        body, labels = self._join(pieces)
        return f"<html><head><title>x</title></head><body>{body}</body></html>", labels
