"""Tokenize possibly malformed HTML into a sequence of block-level tags and the text between them.

A tag's token is a hash of its full path from the root, so the same tag at a different path gets a different token.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

from sectorflow.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_OTHER_BLOCK_TAGS = "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary th ul"
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | frozenset(_OTHER_BLOCK_TAGS.split())
)
NON_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header login masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Neutral words that are ignored when matching a name against BOILERPLATE_WORDS.
QUALIFIER_WORDS = frozenset(
    """area articles bar block bottom box buttons container global left links list main media page panel posts primary
    reader right secondary section site slot top user wrap wrapper""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in NON_TEXT_TAGS
}
# Python refuses to parse integers with thousands of digits, and no valid code point is that long.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def _hash_token(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass(eq=False, slots=True)
class Element:
    """A block element and its class ``names``. Its start tag has the token code ``role``, and its end tag ``~role``."""

    tag: str
    role: int
    parent: "Element | None" = None
    is_furniture: bool = False
    names: str = ""
    children: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class Token:
    """An element's start or end tag, or a block of its ``text``. ``prose`` counts the characters outside links."""

    code: int
    element: Element
    text: str = ""
    prose: int = 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return (
        {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        if raw_attrs
        else {}
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )


def _classify_element(attrs: dict[str, str]) -> tuple[str, bool]:
    """Return an element's class, id and role names without digits, and whether any whole name marks boilerplate."""
    if not attrs:
        return "", False
    names = [
        re.findall("[a-z]+", name)
        for attr in ("class", "id", "role")
        for name in attrs.get(attr, "").split()
    ]
    keyword_sets = (set(words) - QUALIFIER_WORDS for words in names)
    return " ".join(map(" ".join, names)), any(
        keywords and keywords <= BOILERPLATE_WORDS for keywords in keyword_sets
    )


class Page:
    """A parsed page: its ``tokens``, with missing end tags inserted, and its ``elements``, parents before children."""

    def __init__(self, html: str):
        self.tokens: list[Token] = []
        self.elements = [Element("", 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._muted: list[str] = []
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._text(html[pos : match.start()])
            pos = match.end()
            is_end, tag, raw_attrs = match.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS:
                self._end_block()
                self._close(tag) if is_end else self._start(tag, raw_attrs)
            elif tag in NON_TEXT_TAGS and not is_end and not raw_attrs.endswith("/"):
                pos = _END_TAG_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._inline(tag, raw_attrs, bool(is_end))
        self._text(html[pos:])
        self._end_block()
        while self._current.parent:
            self._pop()

    def _text(self, text: str) -> None:
        if not self._muted:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub("�", text)) if "&" in text else text
            )
            self._parts.append(text)
            self._linked += self._in_link * len(text.strip())

    def _inline(self, tag: str, raw_attrs: str, is_end: bool) -> None:
        """Handle an inline tag. Controls and hidden elements suppress text until their end tag or the block's end."""
        if tag == "a":
            self._in_link = not is_end
        if tag in VOID_TAGS or raw_attrs.endswith("/"):
            self._text(" " if tag == "br" else "")
        elif tag in self._muted[-1:]:
            self._muted.pop() if is_end else self._muted.append(tag)
        elif (
            not is_end
            and not self._muted
            and (tag in CONTROL_TAGS or _is_hidden(_parse_attributes(raw_attrs)))
        ):
            self._muted.append(tag)

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            non_link_chars = max(len(text) - self._linked, 0)
            self.tokens.append(
                Token(
                    _hash_token(f" {text}", self._current.role),
                    self._current,
                    text,
                    non_link_chars,
                )
            )
        self._parts, self._linked, self._muted = [], 0, []

    def _start(self, tag: str, raw_attrs: str) -> None:
        while (
            self._current.tag == "p"
            or self._current.tag in HEADING_TAGS
            or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        if tag == "hr":
            return
        # Ignore attributes on <html> and <body>: their names describe what the page contains, not the element itself.
        attrs = _parse_attributes("" if tag in ("html", "body") else raw_attrs)
        names, has_boilerplate_name = _classify_element(attrs)
        is_article_header = tag == "header" and self._open["article"] > 0
        is_boilerplate = _is_hidden(attrs) or (
            not is_article_header and (has_boilerplate_name or tag in BOILERPLATE_TAGS)
        )
        label = f"{tag} {names}"
        sibling_counts = self._current.children
        if tag in CONTAINER_TAGS:
            # Unnamed containers can only be distinguished by their position among siblings.
            sibling_counts[label] = sibling_counts.get(label, 0) + 1
            label += str(sibling_counts[label])
        self._current = Element(
            tag,
            _hash_token(label, self._current.role),
            self._current,
            is_boilerplate,
            names,
        )
        self._open[tag] += 1
        self.elements.append(self._current)
        self.tokens.append(Token(self._current.role, self._current))

    def _close(self, tag: str) -> None:
        self._in_link, open_count = False, self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._pop()

    def _pop(self) -> None:
        self.tokens.append(Token(~self._current.role, self._current))
        self._open[self._current.tag] -= 1
        self._current = self._current.parent
