"""Lenient HTML parser that extracts block elements and their text, even from malformed markup."""

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by layout and closing behavior.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article body center div form main section table tbody td tr".split()
)
_BLOCK_TAGS = (HEADINGS | CONTAINERS) - {"body"} | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "header hgroup legend li menu nav ol p pre summary tfoot th thead ul".split()
)
_NON_CONTENT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_WIDGET_TAGS = frozenset("audio button canvas object select svg video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tag -> (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Keywords that indicate main content. Headers are boilerplate only outside such elements.
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_NON_CONTENT_TAG_PATTERN})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and int() rejects strings of thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Cap the nesting depth, as browsers do. Text in deeper elements is still extracted.
_MAX_DEPTH = 512


def hash_token(parent_token: int, content: str) -> int:
    """Hash an element or text with its DOM path, so equal tokens have the same structural role."""
    return xxh3_64_intdigest(content.encode(), parent_token) >> 1


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the page's ``texts[first:end]``."""

    tag: str
    token: int
    parent: "Element | None"
    is_furniture: bool
    is_article: bool
    in_content: bool
    first: int
    end: int = 0


@dataclass(slots=True, eq=False)
class TextBlock:
    """Text between block boundaries. ``linked`` is the number of characters inside links."""

    content: str
    token: int
    element: Element
    linked: int


class _ElementInfo(NamedTuple):
    """An element's DOM path segment (``name``) and flags derived from its tag and attributes."""

    name: str
    is_furniture: bool
    is_header: bool
    is_content: bool
    is_article: bool


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> _ElementInfo:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "role"))
    # Skip heading ids and long section ids: they derive from titles and may contain any word.
    if tag not in HEADINGS and len(_NAME_WORD.findall(attrs.get("id", ""))) <= 2:
        names += " " + attrs.get("id", "")
    words = {tag, *(word.lower() for word in _NAME_WORD.findall(names))}
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_hidden or bool(words & _BOILERPLATE_WORDS)
    )
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    primary_name = "".join(_NAME_WORD.findall("".join(names.split()[:1])))
    is_content = bool(words & _CONTENT_WORDS)
    return _ElementInfo(
        f"<{tag} {primary_name}",
        is_boilerplate,
        "header" in words,
        is_content,
        is_article,
    )


class Page:
    """A parsed page, with ``elements`` and ``texts`` in document order. Element 0 is the body.

    Scripts, styles, comments, controls, and hidden or boilerplate inline elements are skipped.
    Character references are decoded and whitespace is collapsed. A single ``<br>`` counts as
    whitespace, and two in a row end a text block.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", 0, None, False, False, False, 0)]
        self.texts: list[TextBlock] = []
        self._open = self.elements[:]
        self._run: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._muted_by: list[str] = []

        parts = _MARKUP.split(html)
        self._add(parts[0])
        for end_slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if end_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add(text)
        self._close(0)

    def _add(self, text: str) -> None:
        if text and not self._muted_by:
            if "&" in text:
                text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            self._run.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._in_link:
                self._linked += len(text.strip())

    def _end_run(self) -> None:
        self._muted_by.clear()
        if self._run:
            if content := " ".join("".join(self._run).split()):
                element = self._open[-1]
                link_chars = min(self._linked, len(content))
                self.texts.append(
                    TextBlock(
                        content, hash_token(element.token, content), element, link_chars
                    )
                )
            self._run, self._linked = [], 0

    def _close(self, depth: int) -> None:
        self._end_run()
        for element in self._open[depth:]:
            element.end = len(self.texts)
        del self._open[depth:]

    def _close_nearest(self, tags, scope_tags=()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return self._close(depth)
            if self._open[depth].tag in scope_tags:
                break
        self._end_run()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_run()
        elif tag == "br":
            self._run.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            return
        elif self._muted_by:
            self._muted_by += [tag] * (tag == self._muted_by[0])
        elif (
            tag in _WIDGET_TAGS
            or attributes
            and self._is_inline_furniture(tag, attributes)
        ):
            self._muted_by.append(tag)

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is boilerplate.

        Code blocks are exempt, since they use classes such as ``comment`` for syntax highlighting.
        """
        return (
            self._open[-1].tag != "pre"
            and _classify_element(tag, attributes).is_furniture
        )

    def _start_block(self, tag: str, attributes: str) -> None:
        current_tag = self._open[-1].tag
        if (
            current_tag == "p"
            or current_tag in HEADINGS
            and (tag == "p" or tag in HEADINGS)
        ):
            self._close(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        self._close(_MAX_DEPTH)
        info = _classify_element(tag, attributes)
        parent = self._open[-1]
        in_content = parent.in_content or info.is_content
        is_boilerplate = info.is_furniture or (info.is_header and not in_content)
        flags = is_boilerplate, info.is_article, in_content
        token = hash_token(parent.token, info.name)
        self._open.append(Element(tag, token, parent, *flags, len(self.texts)))
        self.elements.append(self._open[-1])

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_nearest(HEADINGS if tag in HEADINGS else (tag,))
            self._in_link = self._in_link and (tag == "p" or tag in HEADINGS)
        elif tag == "a":
            self._in_link = False
        elif self._muted_by and tag == self._muted_by[0]:
            self._muted_by.pop()
