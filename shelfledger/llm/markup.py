"""Parse possibly malformed HTML into text blocks, each with the path of its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Standard HTML tag names, grouped by how the parser treats them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table td th tr ul""".split()
)

# Start tag -> (open tags that it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in tag names, classes, ids and roles that commonly identify a page region.
REGION_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toolbar topbar",
    "header": "header masthead",
    "footer": "colophon contentinfo copyright footer",
    "sidebar": "aside complementary rail recommended related share sharing sidebar social trending widget",
    "notice": "alert alertdialog banner consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond",
    "main": "content entry main post story",
    "article": "article articlebody",
}
_KEYWORD_TO_REGION = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
CONTENT_REGIONS = frozenset(("main", "article"))

# Region keywords that can also be the topic of an article section, and so appear in its id.
_AMBIGUOUS_KEYWORDS = frozenset(
    """alert complementary consent copyright dialog discussion form login menu modal navigation overlay rail
    recommended related search share sharing social trending""".split()
)

# A form with a heading and at least this many characters of prose contains more than fields and labels.
_FORM_PROSE_THRESHOLD = 200

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_BUTTON_TAG_PATTERN = re.compile(r"<(/?)button(?=[\s/>])|\Z", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" or "tag-social" describe an element but do not identify its region.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)\S*\b(?:has|with|no|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """A DOM node. `path` and `regions` hold the block tags and regions of the element and all its ancestors.

    `prose` counts the characters in its subtree outside links and `h1` headlines, and `own_prose` those in its direct
    child paragraphs. `topics` holds the regions matched by ambiguous keywords in its id, which may only be its topic.
    """

    __slots__ = (
        *(
            "name",
            "parent",
            "container",
            "depth",
            "path",
            "regions",
            "topics",
            "hidden",
        ),
        *("prose", "own_prose", "has_headline", "has_heading"),
    )

    def __init__(
        self,
        name: str,
        parent: Element | None,
        regions: frozenset,
        topics: frozenset,
        hidden: bool,
    ):
        self.name = name
        self.parent = parent
        self.topics = topics
        self.prose = 0
        self.own_prose = 0
        self.has_headline = name == "h1"
        self.has_heading = name in HEADING_TAGS
        self.container = (
            self if name in BLOCK_TAGS or parent is None else parent.container
        )
        self.depth = 0
        self.path = frozenset()
        self.regions = regions
        self.hidden = hidden
        if parent is not None:
            self.depth = parent.depth + (name in BLOCK_TAGS)
            self.hidden = hidden or parent.hidden
            self.path = (
                parent.path | {name}
                if name in BLOCK_TAGS and name not in parent.path
                else parent.path
            )


class TextBlock(NamedTuple):
    """The text between block-level tags, with the innermost element that encloses its longest fragment."""

    text: str
    link_share: float
    element: Element


def _classify_element(name: str, attributes: str) -> tuple[frozenset, frozenset, bool]:
    """Return an element's regions, the ambiguous regions that may only be topics, and whether it is hidden."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    keywords, topics = {name}, set()
    if name not in ("html", "body"):
        for key in attrs.keys() & {"class", "id", "role", "itemprop"}:
            for word in map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(
                    _DESCRIPTIVE_CLASS_PATTERN.sub("", attrs[key])
                ),
            ):
                (
                    topics if key == "id" and word in _AMBIGUOUS_KEYWORDS else keywords
                ).add(word)
    hidden = (
        name in NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return (
        *(
            frozenset(
                _KEYWORD_TO_REGION[word] for word in words if word in _KEYWORD_TO_REGION
            )
            for words in (keywords, topics)
        ),
        hidden,
    )


class _PageParser:
    """Parser state for one page: the open elements and the text buffered since the last block boundary."""

    def __init__(self):
        self.open = Element("", None, frozenset(), frozenset(), False)
        self.button_closes = True
        self.open_names, self.pieces, self.blocks, self.elements = (
            Counter(),
            [],
            [],
            [self.open],
        )

    def text(self, raw_text: str) -> None:
        if not self.open.hidden:
            self.pieces.append(
                (unescape(raw_text), self.open_names["a"] > 0, self.open)
            )

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.end_block()
            if not self.button_closes:
                self.close("button")
            self.close("p")
            self._close_implied(name)
        elif name in ("a", "button"):
            self.close(name)
        if name == "br":
            self.text(" ")
        elif name not in VOID_TAGS and not (
            attributes.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            self.open = Element(name, self.open, *_classify_element(name, attributes))
            self.open_names[name] += 1
            self.elements.append(self.open)

    def end(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_block()
        container_tag = self.open.container.name
        self.close(
            container_tag
            if name in HEADING_TAGS and container_tag in HEADING_TAGS
            else name
        )

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name, and its descendants. No-op if none is open."""
        while self.open_names[name]:
            closed, self.open = self.open, self.open.parent
            self.open_names[closed.name] -= 1
            if closed.name == name:
                return

    def _close_implied(self, name: str) -> None:
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(name, ((), ()))
        if any(self.open_names[tag] for tag in tags_to_close):
            element = self.open
            while element.name not in tags_to_close and element.name not in scope_tags:
                element = element.parent
            if element.name in tags_to_close:
                self.close(element.name)

    def end_block(self) -> None:
        if self.pieces:
            block_text = "".join(text for text, _, _ in self.pieces)
            if words := block_text.split():
                link_chars = sum(
                    len(text) for text, in_link, _ in self.pieces if in_link
                )
                _, _, element = max(
                    self.pieces, key=lambda piece: len(piece[0].strip())
                )
                self.blocks.append(
                    TextBlock(" ".join(words), link_chars / len(block_text), element)
                )
                element.prose += (len(block_text) - link_chars) * (
                    "h1" not in element.path
                )
                if element.container.name == "p":
                    element.container.parent.own_prose += len(block_text) - link_chars
            self.pieces = []

    def hand_down_regions(self) -> None:
        """Propagate regions from ancestors to descendants, after the whole page has been parsed.

        Some sites wrap the entire page in a form, or in a container named after their sidebar. An element with a
        headline and most of the page's prose is treated as such a wrapper, regardless of its name. Likewise, an
        article section made up mostly of paragraphs is content, even if its id is "discussion" or "market-share".
        """
        root, *elements = self.elements
        for element in reversed(elements):
            element.parent.prose += element.prose
            element.parent.has_headline |= element.has_headline
            element.parent.has_heading |= element.has_heading
        for element in elements:
            if element.topics and not _is_article_section(element):
                element.regions |= element.topics
            is_content_form = (
                element.name == "form"
                and element.has_heading
                and element.prose >= _FORM_PROSE_THRESHOLD
            )
            is_wrapper = (
                (element.has_headline or is_content_form)
                and 2 * element.prose > root.prose
                and element.name != "header"
            )
            element.regions = element.parent.regions | (
                element.regions & CONTENT_REGIONS if is_wrapper else element.regions
            )
            # A header inside an article holds its headline and is not the page header.
            if "article" in element.regions and "header" not in element.parent.regions:
                element.regions -= {"header"}


def _is_article_section(element: Element) -> bool:
    is_section = element.name == "section" or element.has_heading
    return (
        is_section
        and "article" in element.parent.regions
        and 2 * element.own_prose > element.prose
    )


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    while tag := _MARKUP_PATTERN.search(html, position):
        if tag.start() > position:
            parser.text(html[position : tag.start()])
        position, name = tag.end(), (tag[2] or "").lower()
        if tag[1]:
            parser.end(name)
        elif name in RAW_TEXT_TAGS and not tag[3].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
        elif name:
            parser.start(name, tag[3])
            if name == "button":
                parser.button_closes = bool(
                    _BUTTON_TAG_PATTERN.search(html, position)[1]
                )
    parser.text(html[position:])
    parser.end_block()
    parser.hand_down_regions()
    return parser.blocks
