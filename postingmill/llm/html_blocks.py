"""Parse a web page into a sequence of leaf text blocks, each with its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
_NON_TEXT_TAGS = frozenset(
    "area base body col embed head html input link meta param track".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. ``path`` holds its own and its ancestors' tags and dot-prefixed class and id tokens."""

    tag: str
    parent: "Element | None"
    depth: int
    path: frozenset[str]
    unseen: bool
    prose_length: int = 0


@dataclass(frozen=True)
class Block:
    """A run of text between block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order. Tolerates unbalanced tags and converts line breaks to spaces."""
    parser = _BlockParser()
    # HTMLParser can fail on marked sections, so treat them as comments, as browsers do.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<!"))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("", None, 0, frozenset(), False)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._link_holder: Element | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._link_holder = (
                self._element if any(name == "href" for name, _ in attrs) else None
            )
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            if tag not in _INVISIBLE_TAGS:
                while (
                    self._element.tag == "p"
                    or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    self._leave()
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag == "a":
            self._link_holder = None
        elif self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data):
        if not self._element.unseen:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._link_holder else 0

    def close(self):
        super().close()
        while self._element.parent:
            self._leave()
        self._end_block()

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._element
        names = {tag}
        is_hidden = self._element.unseen or tag in _INVISIBLE_TAGS
        if attributes:
            words = _NAME_WORD.findall(
                " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
            )
            names.update("." + word.lower() for word in words)
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_DISPLAY_NONE.search(attributes.get("style") or ""))
            )
        if not is_hidden:
            self._end_block()
        path = parent.path if names <= parent.path else parent.path | names
        self._element = Element(tag, parent, parent.depth + 1, path, is_hidden)
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        closed = self._element
        if not closed.unseen:
            self._end_block()
        if closed is self._link_holder:
            self._link_holder = None
        closed.parent.prose_length += closed.prose_length
        self._open_tags[closed.tag] -= 1
        self._element = closed.parent
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_length = min(self._link_length, len(text))
            self.blocks.append(Block(text, link_length / len(text), self._element))
            self._element.prose_length += len(text) - link_length
        self._pieces, self._link_length = [], 0
