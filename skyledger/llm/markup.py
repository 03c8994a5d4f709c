"""Parse an HTML page into text blocks and the hashed element subtrees that contain them.

The parser is lenient, single-pass and non-recursive. It runs in linear time even on malformed or deeply nested pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_digest

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches comments, declarations, raw text elements (whose content is neither markup nor page text) and all other tags.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES}"
    r"(?:(?<=/)>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Decimal character references with more digits than any code point needs; `int` rejects very long ones.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")

# HTML elements grouped by their effect on text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes. Block elements also close an open paragraph.
_TERMS, _CELLS = ("dd", "dt"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}
# Tags, ARIA roles and class/id keywords that identify non-content elements.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe widget""".split()
)


class Role(Enum):
    """An element's role, inferred from its own markup. `FURNITURE` is boilerplate; `UNSEEN` is hidden or non-text."""

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    UNSEEN = auto()


@dataclass(slots=True)
class Subtree:
    """A block element and the range of text blocks it contains.

    `place` hashes the tag path from the root. `digest` hashes that path with the subtree's structure and text. It
    excludes attributes, which vary between pages in otherwise identical menus.
    """

    tag: str
    role: Role
    place: bytes
    start: int
    stop: int = 0
    digest: bytes = b""
    parts: list[bytes] = field(default_factory=list)


class Page:
    """A parsed page: its text `blocks` in order, `is_link` flags for those that are mostly links, and their `subtrees`.

    Character references are decoded and whitespace within a block is collapsed. Subtrees are listed in pre-order, and
    those without text are omitted.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.is_link: list[bool] = []
        self.subtrees: list[Subtree] = []
        self._nest = [Subtree("", Role.PLAIN, b"", 0)]
        self._open: list[tuple[str, bool]] = []
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._muting = 0

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._pop()
        self._end_block()
        self.subtrees = [
            subtree for subtree in self.subtrees if subtree.stop > subtree.start
        ]

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while tag != "br" and (
                self._nest[-1].tag == "p"
                or self._nest[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._nest[-1].tag)
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        role = _classify_element(tag, attributes)
        skip_text = role is Role.UNSEEN or (
            role is Role.FURNITURE and not is_block and not self._open_count["code"]
        )
        self._open.append((tag, skip_text))
        self._open_count[tag] += 1
        self._muting += skip_text
        if is_block:
            self._nest.append(
                Subtree(
                    tag,
                    role,
                    xxh3_64_digest(self._nest[-1].place + tag.encode()),
                    len(self.blocks),
                )
            )
            self.subtrees.append(self._nest[-1])

    def _end(self, tag: str) -> None:
        if self._open_count[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _pop(self) -> str:
        tag, skip_text = self._open.pop()
        self._open_count[tag] -= 1
        self._muting -= skip_text
        if tag in _BLOCK_TAGS:
            self._end_block()
            subtree = self._nest.pop()
            subtree.stop, subtree.digest = len(self.blocks), xxh3_64_digest(
                subtree.place + b"".join(subtree.parts)
            )
            if subtree.parts:
                self._nest[-1].parts.append(subtree.digest)
        return tag

    def _add_text(self, text: str) -> None:
        if not self._muting:
            if "&" in text:
                text = unescape(_LONG_REFERENCE.sub(r"&#0\1", text))
            self._pieces.append(text)
            if self._open_count["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(text)
                self.is_link.append(2 * self._link_chars > len(text))
                self._nest[-1].parts.append(xxh3_64_digest(text.encode()))
            self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> Role:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    style = attrs.get("style", "").lower().replace(" ", "")
    role = attrs.get("role", "").lower()
    if tag in ("html", "body"):
        return Role.PLAIN
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return Role.UNSEEN
    if tag == "main" or role == "main":
        return Role.MAIN
    # Ignore heading ids, which derive from the heading text, and classes like `has-sidebar`, which describe context.
    names = attrs.get("class", "").split() + (
        [] if re.fullmatch("h[1-6]", tag) else [attrs.get("id", "")]
    )
    own_names = " ".join(
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    keywords = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", own_names)}
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return Role.FURNITURE
    if tag == "article" or role == "article":
        return Role.ARTICLE
    return Role.HEADER if tag == "header" or "header" in keywords else Role.PLAIN
