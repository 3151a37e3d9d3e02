"""Leaf blocks of an HTML page with the features that tell article text from page furniture."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that never show text, that hold no content, and that run within a line of text.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Start tags that can stand in head; any other one, or text, ends a head left open.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: A start tag of the first kind ends an open element of the second, up to the barrier.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
               "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
               "option": ({"option"}, {"select"})}
#: Elements whose presence among a block's ancestors is a feature.
ANCESTORS = frozenset("nav header footer aside form article main section table ul ol li blockquote figure pre dl "
                      "button select label fieldset textarea dialog menu address details".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What class, id, role and label attributes of an ancestor hint at.
HINTS = {
    "advert": r"\bads?\b|advert|adsense|sponsor|promo|\bbanner\b|commercial|outbrain|taboola|affiliate",
    "menu": r"\bnav|navig|menu|breadcrumb|pagination|pager|\btabs?\b|toolbar|skip|\btoc\b",
    "side": r"side|widget|related|recommend|popular|trending|more from|teaser|\btags?\b|read next|archive",
    "edge": r"foot|masthead|page head|site head|site info|top ?bar|\bheader\b|copyright|colophon|\blogo\b|contentinfo",
    "comment": r"comment|repl(?:y|ies)|disqus|discuss|respond|reader|guestbook|feedback",
    "notice": r"cookie|consent|notice|alert|gdpr|popup|modal|overlay|warning|dialog|message|privacy|announce",
    "form": r"\bform\b|newsletter|subscri|sign ?up|log ?in|search|register|contact|share|social|follow|vote|rating|poll",
    "content": r"article|content|\bpost\b|entry|story|\bbody\b|\bmain\b|\btext\b|prose",
}
#: Marks of ancestors that seldom hold article text.
FURNITURE_MARKS = frozenset({f"hint {name}" for name in HINTS if name != "content"}
                            | {f"in {tag}" for tag in ("nav", "aside", "form", "footer", "button", "label", "dialog")})
_HINTS = {name: re.compile(pattern) for name, pattern in HINTS.items()}
_LEGAL = re.compile(r"©|copyright|all rights reserved|privacy policy|terms of (?:use|service)|cookies", re.IGNORECASE)


def is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's own attributes keep it from being shown."""
    return any(key == "hidden" or (key == "style" and re.search(r"display\s*:\s*none", value or "", re.IGNORECASE))
               for key, value in attrs)


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]


@lru_cache(maxsize=10_000)
def hints_of(attributes: str) -> frozenset[str]:
    spaced = re.sub(r"[^a-z]+", " ", re.sub(r"([a-z])([A-Z])", r"\1 \2", attributes).lower())
    return frozenset(f"hint {name}" for name, pattern in _HINTS.items() if pattern.search(spaced))


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.hidden = 0
        self.covered: list[bool] = []
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        elif tag in ("img", "wbr"):
            return
        if tag in VOID:
            return
        self._imply_ends(tag)
        named = " ".join(value for key, value in attrs if value and key in ("class", "id", "role", "aria-label"))
        above = self.open[-1][1] if self.open else frozenset()
        marks = above | hints_of(named) if named else above
        if tag in ANCESTORS:
            marks = marks | {f"in {tag}"}
        self.open.append((tag, marks))
        self.covered.append(tag in HIDDEN or is_hidden(attrs))
        self.hidden += self.covered[-1]
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in INLINE and tag not in VOID:
            self.handle_endtag(tag)

    def _end_head(self, tag=None):
        """Close an open head; only the start of body also closes what is open within it."""
        if self.open[-1][0] == "head":
            self._close_from(len(self.open) - 1)
        elif tag == "body":
            names = [name for name, _ in self.open]
            if "head" in names:
                self._close_from(names.index("head"))

    def _imply_ends(self, tag):
        if self.hidden and tag not in IN_HEAD:
            self._end_head(tag)
        if tag in IMPLIED_END:
            ended, barrier = IMPLIED_END[tag]
        elif tag not in INLINE:
            ended, barrier = {"p"}, {"table", "td", "th", "li", "div", "article", "section", "body"}
        else:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                self._close_from(i)
                return
            if self.open[i][0] in barrier:
                return

    def _close_from(self, i):
        for name, _ in self.open[i:]:
            self.links -= name == "a"
        self.hidden -= sum(self.covered[i:])
        del self.open[i:], self.covered[i:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close_from(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data):
        if self.hidden and not data.isspace():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())

    def end_block(self):
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                self.blocks.append(Block(" ".join(words), self._features(words)))
            self.parts, self.linked = [], 0

    def _features(self, words):
        marks = set(self.open[-1][1]) if self.open else set()
        block = next((name for name, _ in reversed(self.open) if name not in INLINE), "body")
        marks.add("heading" if block in HEADINGS else f"tag {block}" if block in ("p", "div", "li", "td") else "tag other")
        size = len(words)
        marks.add("over 20 words" if size > 20 else "over 7 words" if size > 7 else "few words")
        if 2 * self.linked >= size:
            marks.add("linked")
        if words[-1][-1] in ".!?…。\"”»" and size > 3:
            marks.add("sentence")
        if size <= 40 and _LEGAL.search(" ".join(words)):
            marks.add("legal")
        holds_content = not marks.isdisjoint({"in article", "in main", "hint content"})
        marks.discard("hint content")
        if holds_content and marks.isdisjoint(FURNITURE_MARKS):
            marks.add("article path without furniture")
        return tuple(sorted(marks))


def leaf_blocks(html: str) -> list[Block]:
    """Blocks of visible text in page order, with white space collapsed and references decoded."""
    reader = _BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
