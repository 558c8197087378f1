"""Parse HTML into a flat list of text blocks and compute numeric features for each block."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "article_level",
    "beside_article",
)

# Inline tags do not end a block, void tags contain no text, and ignored tags contain no readable prose.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements with an optional end tag, implicitly closed by the next element of the same type.
_IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd td th tr".split())

# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_HEADER_WORDS = frozenset({"head", "header"})

# Keywords that indicate a general content container (level 1) or the article itself (level 2).
_ARTICLE_LEVELS = {
    "main": 1,
    "content": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}

# Classes such as `has-sidebar` or `tag-social` are modifiers and do not identify the element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|\b(?:has|no|with)-\S*"
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """Text between two block-level tags, with whitespace collapsed to single spaces."""

    text: str
    words: int
    link_density: float
    is_heading: bool
    in_furniture: bool
    article_level: int


_EMPTY_BLOCK = Block("", 0, 0.0, False, False, 0)


class _Element(NamedTuple):
    """An open HTML element, with flags derived from its own markup and its ancestors."""

    tag: str = ""
    unread: bool = False
    link: bool = False
    heading: bool = False
    furniture: bool = False
    form: bool = False
    article_level: int = 0

    def child(self, tag: str, attributes: dict[str, str | None]) -> "_Element":
        keywords = {tag}
        if attributes and tag not in ("html", "body"):
            attr_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            keywords.update(
                map(
                    str.lower,
                    _IDENTIFIER_WORD_PATTERN.findall(
                        _DESCRIPTIVE_CLASS_PATTERN.sub("", attr_text)
                    ),
                )
            )
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        level = max(
            self.article_level,
            *(_ARTICLE_LEVELS.get(keyword, 0) for keyword in keywords),
        )
        # An article's header contains its title, and some sites wrap the whole page in a form or a layout class.
        is_page_header = level < 2 and not keywords.isdisjoint(_HEADER_WORDS)
        in_form = tag == "form" or (self.form and tag not in ("article", "main"))
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        )
        return _Element(
            tag,
            self.unread or is_hidden or tag in _IGNORED_TAGS,
            self.link or (tag == "a" and "href" in attributes),
            self.heading or tag in _HEADING_TAGS,
            is_boilerplate or (self.furniture and tag != "main"),
            in_form,
            level,
        )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_block()
            self._close_implied(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._open[-1].child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS and tag != "br":
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append((data, self._open[-1]))

    def close(self) -> None:
        super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _close_implied(self, start_tag: str) -> None:
        enclosing_tag = next(
            element.tag
            for element in reversed(self._open)
            if element.tag not in _INLINE_TAGS
        )
        if enclosing_tag == "p" or (
            enclosing_tag == start_tag and start_tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self._close(enclosing_tag)

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join(data for data, _ in fragments).split():
            sizes = [(len(data.strip()), element) for data, element in fragments]
            link_density = sum(size for size, element in sizes if element.link) / sum(
                size for size, _ in sizes
            )
            _, dominant = max(sizes, key=lambda pair: pair[0])
            is_boilerplate = dominant.furniture or dominant.form
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    link_density,
                    dominant.heading,
                    is_boilerplate,
                    dominant.article_level,
                )
            )


def extract_text_blocks(html: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with character references decoded. Tolerates malformed HTML."""
    parser = _BlockParser()
    # HTMLParser can raise on `<![...>` and on overlong numeric character references, which browsers treat as a
    # comment and a replacement character respectively.
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! [")
        )
    )
    parser.close()
    return parser.blocks


def describe(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return a feature vector, in `FEATURES` order, for each block of a page."""
    max_level = max(
        (block.article_level for block in blocks if not block.in_furniture), default=0
    )
    feature_vectors = []
    for prev_block, block, next_block in zip(
        [_EMPTY_BLOCK, *blocks], blocks, [*blocks[1:], _EMPTY_BLOCK]
    ):
        text_features = (
            value
            for b in (block, prev_block, next_block)
            for value in (b.words, b.link_density)
        )
        markup_features = (
            block.is_heading,
            block.in_furniture,
            block.article_level,
            block.article_level < max_level,
        )
        feature_vectors.append(tuple(map(float, (*text_features, *markup_features))))
    return feature_vectors
