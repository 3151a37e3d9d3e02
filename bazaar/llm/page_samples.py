"""Labelled pages for fitting the article model.

The pages are made up: filler words in the layouts that sites commonly use.
"""

from __future__ import annotations

import random

#: Put before the text of a block that belongs to the article.
ARTICLE_MARK = ""

ARTICLE_HOLDERS = ["article", "main", "article", "section", "div", "td", 'div class="post-content"', 'div class="entry"',
                   'div id="content"', 'div class="article-body"', 'div class="story text"', 'div id="main"']
FURNITURE = {
    "menu": ["nav", 'ul class="menu"', 'div class="navbar"', 'div id="breadcrumbs"', 'div class="pagination"', 'div role="navigation"'],
    "head": ["header", 'div id="header"', 'div class="masthead"', 'div class="site-header"', 'div class="topbar"'],
    "foot": ["footer", 'div id="footer"', 'div class="site-footer"', 'div class="copyright"', 'div role="contentinfo"'],
    "side": ["aside", 'div class="sidebar"', 'div class="widget"', 'div id="related"', 'section class="recommended"',
             'aside class="sidebar"', 'div class="popular-posts"'],
    "advert": ['div class="ad"', 'div class="ads banner"', 'div class="advert"', 'section class="sponsored"',
               'div id="ad-top"', 'div class="promo"', 'aside class="advertisement"', 'p class="ad"'],
    "notice": ['div class="cookie-notice"', 'div class="alert"', 'div id="consent"', 'div class="notice"',
               'div role="dialog"', 'div role="alert"', 'section class="gdpr"', 'p class="notice"'],
    "form": ["form", 'form class="search"', 'div class="newsletter"', 'form id="login"', 'div class="share"'],
    "comment": ['section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="reader-comments"',
                'div class="comment"', 'article class="comment"', 'div id="disqus_thread"', 'li class="reply"'],
}


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrstdmk") for _ in range(rng.randint(1, 9))) for _ in range(count))


def _sentences(rng: random.Random, most: int = 5) -> str:
    return " ".join(_words(rng, rng.randint(3, 18)).capitalize() + rng.choice("...!?") for _ in range(rng.randint(1, most)))


def _wrapped(holder: str, inside: str) -> str:
    return f"<{holder}>{inside}</{holder.split()[0]}>"


def _furniture(rng: random.Random, kind: str) -> str:
    holder = rng.choice(FURNITURE[kind])
    if holder.startswith("p "):
        return _wrapped(holder, _sentences(rng, 4))
    if kind == "menu" or (kind in ("head", "foot", "side") and rng.random() < 0.4):
        links = [f'<a href="/">{_words(rng, rng.randint(1, 3))}</a>' for _ in range(rng.randint(2, 7))]
        inside = "".join(f"<li>{x}</li>" for x in links) if rng.random() < 0.7 else " ".join(links)
    elif kind == "foot":
        inside = rng.choice(["&copy; ", "Copyright ", ""]) + _words(rng, rng.randint(2, 6)) + rng.choice([" &middot; ", ". "]) + _sentences(rng, 1)
    elif kind == "form":
        inside = f"<label>{_words(rng, 2)}</label><input><button>{_words(rng, 1)}</button>"
        if rng.random() < 0.5:
            inside = f"<p>{_sentences(rng, 2)}</p>" + inside
    else:
        inside = _sentences(rng, 4)
        if rng.random() < 0.6:
            inside = "".join(f"<p>{_sentences(rng, 4)}</p>" for _ in range(rng.randint(1, 3)))
        if rng.random() < 0.4:
            inside = f"<h3>{_words(rng, rng.randint(1, 4))}</h3>" + inside
    return _wrapped(holder, inside)


def _article_part(rng: random.Random) -> str:
    draw = rng.random()
    if draw < 0.72:
        return f"<p>{ARTICLE_MARK}{_sentences(rng, 6)}</p>"
    if draw < 0.8:
        return f"<h2>{ARTICLE_MARK}{_words(rng, rng.randint(1, 7))}</h2>"
    if draw < 0.87:
        return "<ul>" + "".join(f"<li>{ARTICLE_MARK}{_words(rng, rng.randint(2, 14))}</li>" for _ in range(3)) + "</ul>"
    if draw < 0.91:
        return f"<blockquote>{ARTICLE_MARK}{_sentences(rng, 3)}</blockquote>"
    if draw < 0.95:
        return "<table>" + f"<tr><td>{ARTICLE_MARK}{_words(rng, 3)}</td></tr>" * 2 + "</table>"
    return f"<p>{ARTICLE_MARK}{_words(rng, rng.randint(1, 8))}</p>"


def sample_page(rng: random.Random) -> str:
    """One page; blocks of the article start with ``ARTICLE_MARK``."""
    title = f"<h1>{ARTICLE_MARK}{_words(rng, rng.randint(2, 10))}</h1>"
    parts = [f"<header>{title}</header>" if rng.random() < 0.15 else title] * (rng.random() < 0.9)
    parts += [_article_part(rng) for _ in range(rng.randint(1, 12))]
    for kind in ("advert", "side", "notice", "form", "comment", "menu"):
        if rng.random() < 0.15:
            parts.insert(rng.randint(0, len(parts)), _furniture(rng, kind))
    before = [k for k in ("notice", "head", "menu", "advert", "side") if rng.random() < 0.6]
    after = [k for k in ("advert", "comment", "form", "side", "notice", "foot") if rng.random() < 0.6]
    return ("<html><body>" + "".join(_furniture(rng, k) for k in before)
            + _wrapped(rng.choice(ARTICLE_HOLDERS), "".join(parts))
            + "".join(_furniture(rng, k) for k in after) + "</body></html>")


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [sample_page(rng) for _ in range(count)]
