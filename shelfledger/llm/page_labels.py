"""Generate content/boilerplate training labels for page blocks without manual annotation.

Labels come from two sources. Sampled pages are weakly labelled from their semantic markup. Their articles are also
rendered into random synthetic layouts, where the ground truth is known. Many of those layouts omit semantic tags and
class names, so the model learns to classify blocks from context on sites with uninformative markup.
"""

from __future__ import annotations

import random
from collections import Counter
from html import escape

from shelfledger.llm.markup import CONTENT_REGIONS, REGION_KEYWORDS, TextBlock, Element

# An HTML string and one label per text block in it (True for content).
Fragment = tuple[str, list[bool]]

_LINK_DENSITY_THRESHOLD = 0.7

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "main": "main",
    "article": "article",
}


def get_block_ancestor(block: TextBlock, levels: int) -> Element:
    """Return the block-level ancestor `levels` above the block's container, stopping at the page root."""
    element = block.element.container
    for _ in range(levels):
        element = (element.parent or element).container
    return element


def count_non_link_chars(block: TextBlock) -> float:
    return len(block.text) * (1 - block.link_share)


def label_blocks_from_markup(blocks: list[TextBlock]) -> list[bool]:
    """Label each block as content (True) or boilerplate (False) based on the page's markup.

    Blocks in boilerplate regions are never content. Of the rest, select those in an article, falling back to those
    in a main region, then to those under the element with the most non-link text. Both fallbacks skip link-heavy blocks.
    """
    regions = [block.element.regions for block in blocks]
    eligible = [block_regions <= CONTENT_REGIONS for block_regions in regions]
    in_article = [
        is_eligible and "article" in block_regions
        for is_eligible, block_regions in zip(eligible, regions)
    ]
    eligible = [
        is_eligible and block.link_share < _LINK_DENSITY_THRESHOLD
        for is_eligible, block in zip(eligible, blocks)
    ]
    in_main = [
        is_eligible and "main" in block_regions
        for is_eligible, block_regions in zip(eligible, regions)
    ]
    if any(in_article) or any(in_main) or not any(eligible):
        return in_article if any(in_article) else in_main
    chars_by_parent = Counter()
    for block, is_eligible in zip(blocks, eligible):
        chars_by_parent[
            get_block_ancestor(block, 1)
        ] += is_eligible * count_non_link_chars(block)
    [(content_root, _)] = chars_by_parent.most_common(1)
    in_content_root = (
        any(get_block_ancestor(block, levels) is content_root for levels in range(4))
        for block in blocks
    )
    return [
        is_eligible and is_inside
        for is_eligible, is_inside in zip(eligible, in_content_root)
    ]


class SyntheticLayout:
    """A randomly generated page layout. `filler` supplies the words for all text other than the source article."""

    def __init__(self, seed: int, filler: list[str]):
        self.random = random.Random(seed)
        self.filler = filler
        self.naming = self.random.choice(
            ("tags", "tags", "classes", "classes", "nothing")
        )
        self.paragraph = self.random.choice(("p", "p", "p", "div"))
        self.inset_share = self.random.choice((0, 0.02, 0.12))
        self.boxed_share = self.random.choice(
            (0, 0, 0.1, 0.1 if self.naming == "nothing" else 1)
        )

    def page(self, article: list[str]) -> Fragment:
        content = self._story(article)
        content = (
            _wrap_in_tag("article", content)
            if self._chance(0.2)
            else self._region("article", content, self._chance(0.6))
        )
        columns = [
            content,
            *self._some(0.35, self._advert, self._sidebar, self._comments, self._form),
        ]
        if self._chance(0.5):
            columns = [self._region("main", columns)]
        columns.insert(
            self.random.choice((0, len(columns))),
            _concat_fragments(self._some(0.5, self._sidebar)),
        )
        above = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        below = [
            *self._some(0.25, self._comments, self._form),
            *self._some(0.8, self._footer),
        ]
        parts = [*above, *columns, *below, *self._some(0.2, self._notice)]
        if self._chance(0.1):
            cells = [
                (self._words(1, 8), [False]),
                *parts,
                (self._words(2, 20), [False]),
            ]
            parts = [
                _wrap_in_tag(
                    "table",
                    [
                        _wrap_in_tag("tr", [_wrap_in_tag("td", [cell])])
                        for cell in cells
                    ],
                )
            ]
        for _ in range(self.random.randrange(3)):
            parts = [
                _wrap_in_tag(
                    self.random.choice(("div", "div", "div", "section", "center")),
                    parts,
                )
            ]
        return (
            _wrap_in_tag("html", [_wrap_in_tag("body", parts)])
            if self._chance(0.8)
            else _concat_fragments(parts)
        )

    def _story(self, article: list[str]) -> list[Fragment]:
        parts = (
            [self._leaf(self.random.choice(("h1", "h1", "h2")), 1, 10, True)]
            if self._chance(0.8)
            else []
        )
        if self.naming != "nothing" and self._chance(0.25):
            parts = [self._region("article", [self._region("header", parts)])]
        for text in article:
            extra_tag = self.random.choice(
                (
                    "h2",
                    "h3",
                    "blockquote",
                    "pre",
                    "ul",
                    "ol",
                    "table",
                    "figure",
                    *[None] * 16,
                )
            )
            if extra_tag in ("ul", "ol", "table", "figure"):
                item_tag = {"table": "td", "figure": "figcaption"}.get(extra_tag, "li")
                items = [
                    self._leaf(item_tag, 1, 15, True)
                    for _ in range(self.random.randint(1, 4))
                ]
                parts.append(
                    _wrap_in_tag(
                        extra_tag,
                        [_wrap_in_tag("tr", items)] if extra_tag == "table" else items,
                    )
                )
            elif extra_tag:
                parts.append(
                    self._leaf(
                        extra_tag, 1, 8 if extra_tag.startswith("h") else 40, True
                    )
                )
            link = f" <a>{self._words(1, 5)}</a>" if self._chance(0.2) else ""
            paragraph = _wrap_in_tag(self.paragraph, [(escape(text) + link, [True])])
            wrapped = _wrap_in_tag(self.random.choice(("section", "div")), [paragraph])
            parts.append(wrapped if self._chance(self.boxed_share) else paragraph)
            if self.naming != "nothing":
                parts += self._some(
                    self.inset_share,
                    self._advert,
                    self._sidebar,
                    self._form,
                    self._notice,
                    self._menu,
                )
        return parts + (
            self._some(0.2, self._footer, self._comments)
            if self.naming != "nothing"
            else []
        )

    def _menu(self) -> Fragment:
        return self._region("menu", [self._links()])

    def _header(self) -> Fragment:
        title = self._leaf(self.random.choice(("h1", "div", "p")), 1, 6)
        return self._region(
            "header",
            [title, *self._some(0.5, self._menu, lambda: self._leaf("p", 3, 12))],
        )

    def _footer(self) -> Fragment:
        return self._region(
            "footer", [*self._some(0.5, self._links), self._prose(2, 30)]
        )

    def _sidebar(self) -> Fragment:
        widgets = self._some(
            0.6, self._links, self._links, lambda: self._leaf("p", 5, 60)
        )
        return self._region(
            "sidebar",
            [self._leaf(self.random.choice(("h2", "h3", "h4")), 1, 3), *widgets],
        )

    def _notice(self) -> Fragment:
        return self._region("notice", [self._prose(4, 50)])

    def _advert(self) -> Fragment:
        return self._region("advert", [self._prose(1, 25)])

    def _form(self) -> Fragment:
        return self._region(
            "form",
            [*self._some(0.4, lambda: self._leaf("h3", 1, 4)), self._prose(1, 20)],
        )

    def _comments(self) -> Fragment:
        tag = self.random.choice(
            ("div", "li", "article") if self.naming == "tags" else ("div", "li")
        )
        has_author = self.naming == "nothing" or self._chance(0.6)
        num_posts = self.random.randint(1, 5)
        posts = [
            _wrap_in_tag(
                tag, [*[self._leaf("div", 1, 4)] * has_author, self._prose(3, 90)]
            )
            for _ in range(num_posts)
        ]
        return self._region(
            "comments", [*self._some(0.6, lambda: self._leaf("h3", 1, 3)), *posts]
        )

    def _links(self) -> Fragment:
        max_words = self.random.choice((1, 3, 10))
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self.random.randint(1, 6))
        ]
        if self._chance(0.3):
            return _wrap_in_tag("div", [(" | ".join(links), [False])])
        return _wrap_in_tag(
            "ul", [_wrap_in_tag("li", [(link, [False])]) for link in links]
        )

    def _region(
        self, region: str, parts: list[Fragment], use_semantic_markup: bool = True
    ) -> Fragment:
        if self.naming == "nothing" or not use_semantic_markup:
            return _wrap_in_tag("div", parts)
        if self.naming == "tags" and region in _SEMANTIC_TAGS:
            return _wrap_in_tag(_SEMANTIC_TAGS[region], parts)
        class_name = self.random.choice(REGION_KEYWORDS[region].split())
        return _wrap_in_tag(
            self.random.choice(("div", "div", "section")),
            parts,
            f' class="{class_name}"',
        )

    def _prose(self, min_words: int, max_words: int) -> Fragment:
        """Generate boilerplate text, either wrapped in a paragraph or as a bare text node."""
        return (
            self._leaf("p", min_words, max_words)
            if self._chance(0.5)
            else (self._words(min_words, max_words), [False])
        )

    def _leaf(
        self, tag: str, min_words: int, max_words: int, is_content: bool = False
    ) -> Fragment:
        return _wrap_in_tag(tag, [(self._words(min_words, max_words), [is_content])])

    def _words(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.filler))
        return escape(
            " ".join(
                self.filler[start : start + self.random.randint(min_words, max_words)]
            )
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _some(self, probability: float, *builders) -> list[Fragment]:
        return [
            build()
            for build in self.random.sample(builders, len(builders))
            if self._chance(probability)
        ]


def _concat_fragments(parts: list[Fragment]) -> Fragment:
    return "".join(markup for markup, _ in parts), [
        label for _, labels in parts for label in labels
    ]


def _wrap_in_tag(tag: str, parts: list[Fragment], attributes: str = "") -> Fragment:
    markup, labels = _concat_fragments(parts)
    return f"<{tag}{attributes}>{markup}</{tag}>", labels
