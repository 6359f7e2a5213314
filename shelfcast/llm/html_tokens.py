"""Tokenize HTML, including malformed markup, into a balanced sequence of tokens.

A token is a block element's start tag, its end tag, or a text block. Its role is a hash of its DOM
path (plus the content, for text blocks), so the same tag at two paths yields two different tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Bit flags for a token's type and properties. FURNITURE marks boilerplate.
OPENS, CLOSES, TEXT, CONTAINER, ARTICLE, HEADLINE, FURNITURE = (
    1 << bit for bit in range(7)
)
MAIN, SECTION = 1 << 7, 1 << 8
# Matches a boilerplate marker that some sites also put on an element wrapping the whole article.
_MAYBE_BOILERPLATE = 1 << 9
_MIN_WRAPPED_ARTICLE_LENGTH = 200

# Tag names grouped by their function in a page.
_CONTAINER_TAGS = frozenset("article center div main section table td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg "
    "template video".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup li ol p pre summary th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS | _TEXT_BLOCK_TAGS
_INLINE_BOILERPLATE_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in classes, ids and ARIA roles that indicate non-article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords for elements whose headline is the site name.
_MASTHEAD_WORDS = frozenset("banner header masthead".split())
# Classes with these prefixes describe the page's layout or topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integers with thousands of digits. Eight are enough to exceed every code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


class Token(NamedTuple):
    """A tag or a text block. ``prose`` is the number of text characters outside links."""

    role: int
    flags: int
    prose: int = 0
    text: str = ""


class _Element(NamedTuple):
    name: str
    role: int
    flags: int


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a page, decoding entities, collapsing whitespace and dropping scripts and styles."""
    parts = _MARKUP.split(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    tokens = _parse_tokens(parts, ())
    wrapper_roles = _find_wrapper_roles(tokens)
    return _parse_tokens(parts, wrapper_roles) if wrapper_roles else tokens


def _find_wrapper_roles(tokens: Sequence[Token]) -> set[int]:
    """Return the roles of suspected boilerplate that wraps the headline and most of the text.

    Examples are a form around the whole body and a ``content-sidebar-wrap``. The search runs only
    if the rest of the page has neither a headline nor enough prose for an article.
    """
    if any(token.flags == TEXT | HEADLINE for token in tokens):
        return set()
    if sum(token.prose for token in tokens) >= _MIN_WRAPPED_ARTICLE_LENGTH:
        return set()
    min_length = max(
        _MIN_WRAPPED_ARTICLE_LENGTH, sum(len(token.text) for token in tokens) // 2
    )
    roles = set()
    stack = []
    offset = 0
    last_headline = -1
    for position, token in enumerate(tokens):
        offset += len(token.text)
        if token.flags & OPENS:
            stack.append((position, offset))
        elif token.flags & CLOSES:
            start, start_offset = stack.pop()
            wraps_article = (
                start < last_headline and offset - start_offset >= min_length
            )
            if wraps_article and tokens[start].flags & _MAYBE_BOILERPLATE:
                roles.add(tokens[start].role)
        elif token.flags & HEADLINE:
            last_headline = position
    return roles


def _parse_tokens(parts: Sequence[str], wrapper_roles: Container[int]) -> list[Token]:
    parser = _PageParser(wrapper_roles)
    parser.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    """Parser that tracks emitted tokens, open elements and the buffered text block."""

    def __init__(self, wrapper_roles: Container[int]) -> None:
        self.wrappers = wrapper_roles
        self.tokens = [Token(0, OPENS | CONTAINER)]
        self.stack = [_Element("", 0, CONTAINER)]
        self.open_count: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link, self.linked = False, 0

    def add_text(self, text: str) -> None:
        self.pieces.append(unescape(text))
        if self.in_link:
            self.linked += len(self.pieces[-1])

    def start_tag(self, name: str, attributes: str) -> None:
        if name in _BREAK_TAGS:
            self._end_text()
            return
        if name in _VOID_TAGS:
            return
        self.in_link |= name == "a"
        label, flags = _describe(name, attributes, self.open_count["article"] > 0)
        if name in _BLOCK_TAGS and name not in _INLINE_BOILERPLATE_TAGS:
            while self.stack[-1].name in ("p", *_IMPLIED_END_TAGS.get(name, ())):
                self._close()
        elif attributes.endswith("/") or not (
            flags & FURNITURE or self.open_count[name]
        ):
            return
        self._end_text()
        parent = self.stack[-1]
        role = _hash_role(label, parent.role)
        if role in self.wrappers:
            flags &= ~FURNITURE
        if name != "main":
            flags |= parent.flags & (FURNITURE | HEADLINE)
        self.stack.append(_Element(name, role, flags))
        self.open_count[name] += 1
        self.tokens.append(Token(role, OPENS | flags))

    def end_tag(self, name: str) -> None:
        self.in_link &= name != "a"
        if self.open_count[name]:
            while self._close() != name:
                pass
        elif name in _BLOCK_TAGS or name in _BREAK_TAGS:
            self._end_text()

    def finish(self) -> list[Token]:
        while self.stack:
            self._close()
        return self.tokens

    def _close(self) -> str:
        self._end_text()
        name, role, _ = self.stack.pop()
        self.open_count[name] -= 1
        self.tokens.append(Token(~role, CLOSES))
        return name

    def _end_text(self) -> None:
        if self.pieces:
            text = b" ".join("".join(self.pieces).encode().split()).decode()
            if text:
                _, parent_role, flags = self.stack[-1]
                flags = TEXT | flags & (FURNITURE | HEADLINE)
                prose = 0 if flags & FURNITURE else max(0, len(text) - self.linked)
                self.tokens.append(
                    Token(_hash_role(">" + text, parent_role), flags, prose, text)
                )
            self.pieces, self.linked = [], 0


def _hash_role(label: str, parent_role: int) -> int:
    return xxh3_64_intdigest(label.encode(), parent_role) >> 1


@lru_cache(maxsize=1024)
def _describe(name: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """Return an element's path segment, without page-specific numbers, and its flags."""
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    identifiers = " ".join(attrs.get(key, "") for key in ("id", "class", "role"))
    words = re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", identifiers))
    markers = _BOILERPLATE_WORDS.intersection(words) | _BOILERPLATE_TAGS.intersection(
        [name]
    )
    if in_article:
        # A header inside an article contains its headline, so it is not boilerplate.
        markers -= {"header"}
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    may_wrap = (name in _CONTAINER_TAGS or name == "form") and not (
        hidden or markers & _MASTHEAD_WORDS
    )
    return ".".join([name, *words]), (
        CONTAINER * (name in _CONTAINER_TAGS)
        | ARTICLE * (name == "article")
        | MAIN * (name == "main")
        | SECTION * (name == "section")
        | HEADLINE * (name == "h1")
        | FURNITURE * bool(hidden or markers and name != "main")
        | _MAYBE_BOILERPLATE * bool(markers and may_wrap)
    )
