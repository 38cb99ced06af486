"""Generate training labels for the block labeller without manual annotation.

Labels are inferred from pages whose markup identifies the article and boilerplate. Since a corpus may use very few
templates, its text also fills synthetic layouts with known labels, ranging from semantic markup to unnamed containers.
"""

import html
import string
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import compress
from random import Random

from postingmill.llm.html_blocks import Block, Element, parse_leaf_blocks

# Maps each role to its semantic tag, if HTML has one, and common class names.
_ROLES = {
    "article": (
        "article",
        "article article-body content entry entry-content main post post-body story text",
    ),
    "wrapper": (
        "main",
        "col container content grid has-sidebar inner layout main page row site wrap wrapper",
    ),
    "header": (
        "header",
        "banner brand head header logo masthead site-header top topbar",
    ),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs crumbs links main-menu menu nav navbar navigation pager pagination tags",
    ),
    "sidebar": (
        "aside",
        "aside complementary more popular rail recommended related side sidebar teaser widget",
    ),
    "notice": (
        "div",
        "alert consent cookie cookie-banner cookies dialog disclaimer gdpr modal notice overlay popup",
    ),
    "advert": (
        "div",
        "ad ad-slot ads advert advertisement banner promo promotion share social sponsor sponsored",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "section",
        "comment-list comments discussion feedback reactions replies responses thread",
    ),
    "comment": ("article", "comment comment-body comment-content reply response"),
    "footer": (
        "footer",
        "bottom colophon contentinfo copyright foot footer legal site-footer",
    ),
}

# Common boilerplate phrases by role.
_PHRASES = {
    "header": ["Skip to content", "Sign in", "Welcome to our site"],
    "sidebar": [
        "Related articles",
        "Most read",
        "You may also like",
        "About the author",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "By using this site you accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save!", "Share this article"],
    "form": [
        "Subscribe to our newsletter",
        "Your email address",
        "Search",
        "Leave a reply",
    ],
    "comments": ["Comments", "3 comments", "Join the discussion"],
    "footer": [
        "© 2024 All rights reserved.",
        "Copyright · Terms of use · Privacy policy",
    ],
}

_TEXT_TAGS = frozenset(["p", "h1", "h2", "h3"])
_BOILERPLATE_NAMES = frozenset(
    "aside footer nav .ad .ads .advert .comment .comments .cookie .footer .menu .nav .related .share .sidebar".split()
)

# Private-use sentinel character that marks article blocks and is stripped after parsing.
_MARK = "\ue000"


def infer_labels_from_markup(blocks: Sequence[Block]) -> list[bool | None]:
    """Label each block as main text (True), boilerplate (False) or unknown (None) based on the page's markup.

    Main text is the paragraphs and headings that are direct children of the first ``article`` element. If there are
    none, the page's tag and class names are considered unreliable and every label is None.
    """
    elements = [block.element for block in blocks]
    is_text = [
        element.tag in _TEXT_TAGS and not element.path & _BOILERPLATE_NAMES
        for element in elements
    ]
    article = next(
        (
            element.parent
            for element in compress(elements, is_text)
            if element.parent.tag == "article"
        ),
        None,
    )
    if article is None:
        return [None] * len(blocks)

    def infer_label(element: Element) -> bool | None:
        if element.path & _BOILERPLATE_NAMES:
            return False
        is_unnamed = element.path <= article.path | _TEXT_TAGS
        return (
            True
            if element.parent is article and element.tag in _TEXT_TAGS and is_unnamed
            else None
        )

    return [infer_label(element) for element in elements]


def generate_synthetic_page(
    prose: Sequence[str], rng: Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from ``prose`` and return its blocks and labels (True for article blocks)."""
    blocks = parse_leaf_blocks(_LayoutGenerator(prose, rng).page())
    labels = [_MARK in block.text for block in blocks]
    return [
        replace(block, text=block.text.replace(_MARK, "")) for block in blocks
    ], labels


class _LayoutGenerator:
    def __init__(self, prose: Sequence[str], rng: Random):
        self._prose, self._random = prose, rng
        self._semantic, self._named = rng.choice(
            [(1, 0), (1, 0.8), (0.5, 1), (0, 1), (0, 0.7), (0, 0), (0, 0)]
        )
        self._paragraph_tag = rng.choice("p p p p p div".split())

    def page(self) -> str:
        if not self._semantic and self._chance(0.2):
            return self._table_page()
        before = self._some(menu=0.15, advert=0.3, notice=0.1)
        article = "" if self._is_marked() and self._chance(0.05) else self._article()
        after = self._some(advert=0.3, menu=0.2, sidebar=0.25, comments=0.6, form=0.25)
        columns = [
            self._wrapped(before + article + after),
            self._some(sidebar=0.6),
            self._some(menu=0.15),
        ]
        self._random.shuffle(columns)
        top = self._some(notice=0.3, header=0.6, menu=0.8, advert=0.2, form=0.1)
        bottom = self._some(comments=0.1, form=0.1, advert=0.1) + self._some(
            footer=0.9, notice=0.2
        )
        return self._wrapped(top + self._wrapped("".join(columns)) + bottom)

    def _table_page(self) -> str:
        def to_cell(markup: str) -> str:
            return markup and self._either(
                f"<td{markup.removeprefix('<div').removesuffix('div>')}td>",
                self._tag("td", markup),
            )

        above = [
            [self._some(header=0.5)],
            [self._some(menu=0.6)],
            [self._some(advert=0.25)],
        ]
        middle = [self._some(menu=0.6), self._article(), self._some(sidebar=0.4)]
        below = [[self._some(comments=0.2)], [self._some(footer=0.9)]]
        return self._tag(
            "table",
            "".join(
                self._tag("tr", "".join(map(to_cell, row)))
                for row in [*above, middle, *below]
            ),
        )

    def _article(self) -> str:
        headline = self._tag(
            self._random.choice(["h1", "h1", "h1", "h2"]), _MARK + self._words(2, 12)
        )
        headline = (
            self._tag("header", headline)
            if self._chance(0.2 * self._semantic)
            else headline
        )
        parts = [
            self._paragraph(_MARK),
            *(
                self._article_part()
                for _ in range(int(self._random.expovariate(1 / 7)))
            ),
        ]
        if self._chance(0.15):
            tag = "section" if self._semantic else "div"
            size = self._random.randint(1, 4)
            parts = [
                self._tag(tag, "".join(parts[start : start + size]))
                for start in range(0, len(parts), size)
            ]
        body = (
            self._box("article", "".join(parts), "div")
            if self._chance(0.25)
            else "".join(parts)
        )
        tail = (
            self._some(footer=0.08, comments=0.08, advert=0.1, menu=0.08, form=0.04)
            if self._is_marked()
            else ""
        )
        return self._box("article", headline * self._chance(0.85) + body + tail)

    def _article_part(self) -> str:
        def make_text(max_words: int) -> str:
            return _MARK + self._words(1, max_words)

        generator_weights = {
            lambda: self._paragraph(_MARK): 70,
            lambda: self._tag(
                self._random.choice(["h2", "h2", "h3", "h4"]), make_text(8)
            ): 10,
            lambda: self._tag(
                self._either("ul", "ol"), self._items("li", lambda: make_text(18))
            ): 6,
            lambda: self._tag(
                "blockquote", self._either(self._paragraph(_MARK), make_text(40))
            ): 4,
            lambda: self._tag("pre", make_text(30)): 1,
            lambda: self._tag(
                "p", self._either(_MARK, make_text(3) + " ") + self._link(2, 8)
            ): 2,
            lambda: self._tag("figure", self._tag("figcaption", make_text(15))): 1,
            lambda: self._tag(
                "table",
                self._items("tr", lambda: self._items("td", lambda: make_text(4))),
            ): 1,
            lambda: self._some(advert=0.7, sidebar=0.2, form=0.1, notice=0.1): 6
            * self._is_marked(),
            lambda: self._box("advert", self._link(3, 12)): 1,
        }
        return self._random.choices(
            list(generator_weights), generator_weights.values()
        )[0]()

    def _furniture(self, role: str) -> str:
        heading = self._tag(
            self._random.choice(["h2", "h3", "h4"]), self._line(role, 1, 4)
        ) * self._chance(0.6)
        if role == "menu":
            return self._box(role, self._links(1, 2))
        if role == "header":
            name = self._tag(
                self._random.choice(["h1", "div", "p"]),
                self._either(self._link(1, 3), self._words(1, 4)),
            )
            return self._box(
                role,
                name
                + self._text(role, 3, 12) * self._chance(0.5)
                + self._some(menu=0.4),
            )
        if role == "sidebar":
            teasers = self._items(
                "div",
                lambda: self._tag("h4", self._link(2, 9)) + self._text(role, 8, 30),
            )
            texts = "".join(
                self._paragraph() for _ in range(self._random.randint(1, 2))
            )
            links = self._links(2, 10)
            return self._box(
                role,
                heading
                + self._random.choice([links, links, teasers, texts, texts + links]),
            )
        if role == "comments":
            return self._box(role, heading + self._comments())
        if role == "form":
            fields = f"<label>{self._line(role, 1, 5)}</label><input><button>{self._words(1, 2)}</button>"
            return self._box(
                role, self._text(role, 4, 25) * self._chance(0.5) + fields, "form"
            )
        links = (
            self._either(self._links(1, 3), " " + self._link(1, 3))
            if self._chance(0.4)
            else ""
        )
        button = (
            self._tag("button", self._words(1, 2))
            if role == "notice" and self._chance(0.5)
            else ""
        )
        return self._box(role, self._text(role, 3, 35) + links + button)

    def _comments(self) -> str:
        tag = self._random.choice([None, "div", "li"])
        author_tag = self._random.choice(["div", "b", "h4", "p", "a", ""])
        is_flat = self._chance(0.2)
        use_paragraphs = self._chance(0.75)
        comments = []
        for _ in range(self._random.randint(1, 6)):
            author = (
                self._link(1, 2)
                if author_tag == "a"
                else author_tag and self._tag(author_tag, self._words(1, 4))
            )
            text = self._paragraph() if use_paragraphs else " " + self._words(3, 60)
            comments.append(
                self._paragraph()
                if is_flat
                else self._box("comment", author + text, tag)
            )
        return (
            self._tag("ol", "".join(comments))
            if tag == "li" and not is_flat
            else "".join(comments)
        )

    def _box(self, role: str, content: str, tag: str | None = None) -> str:
        semantic_tag, class_names = _ROLES[role]
        if role == "article" and self._chance(0.25):
            semantic_tag = "main"
        tag = tag or (semantic_tag if self._chance(self._semantic) else "div")
        # Semantic layouts still need a class name for roles that have no dedicated HTML tag.
        if self._chance(max(self._named, self._semantic * (tag in ("div", "section")))):
            class_name = self._random.choice(class_names.split())
        else:
            class_name = "".join(
                self._random.choices(
                    string.ascii_lowercase, k=self._random.choice([0, 0, 0, 2])
                )
            )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        while self._chance(0.35):
            content = self._box(
                "wrapper", content, None if self._chance(0.3) else "div"
            )
        return content

    def _some(self, **probabilities: float) -> str:
        roles = [
            role
            for role, probability in probabilities.items()
            if self._chance(probability)
        ]
        if self._chance(0.3):
            self._random.shuffle(roles)
        return "".join(map(self._furniture, roles))

    def _paragraph(self, marker: str = "") -> str:
        text = html.escape(self._random.choice(self._prose))
        if self._chance(0.15):
            text = f"{self._words(1, 12)} {self._link(1, 5)} {text}"
        return self._tag(self._paragraph_tag, marker + text)

    def _text(self, role: str, min_words: int, max_words: int) -> str:
        line = self._line(role, min_words, max_words) + self._either(".", "")
        return self._either(line, self._tag("p", line))

    def _line(self, role: str, min_words: int, max_words: int) -> str:
        use_stock_phrase = role in _PHRASES and self._chance(0.25)
        return (
            self._random.choice(_PHRASES[role])
            if use_stock_phrase
            else self._words(min_words, max_words)
        )

    def _links(self, min_words: int, max_words: int) -> str:
        if self._chance(0.6):
            return self._tag(
                "ul", self._items("li", lambda: self._link(min_words, max_words))
            )
        return self._either(" ", " | ").join(
            self._link(min_words, max_words) for _ in range(self._random.randint(2, 7))
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _items(self, tag: str, make_content: Callable[[], str]) -> str:
        return "".join(
            self._tag(tag, make_content()) for _ in range(self._random.randint(2, 5))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return html.escape(
            " ".join(self._random.choice(self._prose).split(maxsplit=count)[:count])
        )

    def _is_marked(self) -> bool:
        return max(self._semantic, self._named) == 1

    def _either(self, first: str, second: str) -> str:
        return first if self._chance(0.5) else second

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _tag(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
