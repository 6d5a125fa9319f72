"""Split HTML pages into text blocks with markup features. ``main_text`` classifies the blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa

BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "link_density": pa.float64(),
            "tag": pa.string(),
            # 2 inside an article, 1 inside the page's main element, 0 elsewhere.
            "zone": pa.int32(),
            # DOM depth of the block, and of its lowest common ancestor with the previous block.
            "depth": pa.int32(),
            "meeting_depth": pa.int32(),
            # On pages without article markup: true outside the element containing the headline and most of the prose.
            "outside": pa.bool_(),
        }
    )
)

# HTML tags grouped by layout behaviour.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS | {"p"}
)

# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside button dialog footer form header iframe menu nav noscript object script select style svg template
    textarea title""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad adbox ads adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply respond share sharing sidebar sidenav signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_PAGE_HEADER_KEYWORDS = frozenset("banner header masthead".split())
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)|article|story"
)
# Modifier class names, which describe an element's state or topic rather than its purpose.
_MODIFIER_NAME_PATTERN = re.compile(r"(?:has|with|without|no|is|tag|category)[-_]")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\d ]*(?:reader )?(?:comments?|kommentare?|commentaires?|comentarios?)[\d ():]*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

# Blocks with fewer non-link characters than this are ignored when locating the article.
_MIN_PARAGRAPH_CHARS = 70


class _Block(NamedTuple):
    """The fields of ``BLOCKS_TYPE`` plus ``entered``, the element kinds from ``meeting_depth`` down to the block."""

    text: str
    link_density: float
    tag: str
    zone: int
    depth: int
    meeting_depth: int
    outside: bool
    entered: list[str]


def split_blocks(pages: pa.Array) -> pa.Array:
    """Return each page's text blocks in document order, excluding those the markup identifies as boilerplate."""
    page_blocks = (
        _flag_blocks_outside_article(_parse_page(page.as_py() or "")) for page in pages
    )
    return pa.concat_arrays(
        [
            pa.array([[block[:-1] for block in blocks]], BLOCKS_TYPE)
            for blocks in page_blocks
        ]
    )


def _parse_page(html: str) -> list[_Block]:
    """Parse a page into blocks, reparsing if a page wrapper, such as a ``<form>``, was mistaken for boilerplate.

    A wrapper contains the headline, either the article or nested boilerplate, and most of the text.
    """
    parser = _BlockParser()
    blocks = parser.read(html)
    wrapper_positions = parser.around_headline & parser.around_landmark
    if not wrapper_positions or any(
        block.tag == "h1" or block.zone for block in blocks
    ):
        return blocks
    reparsed_blocks = _BlockParser().read(html, wrapper_positions)
    return (
        reparsed_blocks
        if _count_chars(reparsed_blocks) > 2 * _count_chars(blocks)
        else blocks
    )


def _count_chars(blocks: list[_Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _flag_blocks_outside_article(blocks: list[_Block]) -> list[_Block]:
    """Flag blocks outside the inferred article container on pages without article markup.

    The container is the smallest element with a headline, two paragraphs and most of the prose. Nothing is flagged
    if the article may continue after it, in a paragraph or in another element with the same tag and classes.
    """
    if not blocks or any(block.zone == 2 for block in blocks):
        return blocks
    non_link_chars = (len(block.text) * (1 - block.link_density) for block in blocks)
    prose_chars = [
        chars * (chars >= _MIN_PARAGRAPH_CHARS and block.tag != "h1")
        for chars, block in zip(non_link_chars, blocks)
    ]
    chars_before = [0, *accumulate(prose_chars)]
    paragraphs_before = [0, *accumulate(map(bool, prose_chars))]
    half_chars = chars_before[-1] / 2
    h1_indices = [
        i
        for i, block in enumerate(blocks)
        if block.tag == "h1" and chars_before[i] < half_chars
    ]
    if not h1_indices or paragraphs_before[-1] < 2:
        return blocks

    start, end, depth = h1_indices[-1], h1_indices[-1] + 1, blocks[h1_indices[-1]].depth
    while (
        chars_before[end] - chars_before[start] <= half_chars
        or paragraphs_before[end] - paragraphs_before[start] < 2
    ):
        depth -= 1
        while start and blocks[start].meeting_depth >= depth:
            start -= 1
        while end < len(blocks) and blocks[end].meeting_depth >= depth:
            end += 1
    # Treat prose under an earlier headline as a section of the same article.
    if not depth or chars_before[start] > chars_before[h1_indices[0]]:
        return blocks

    container_kind = blocks[start].entered[depth - blocks[start].meeting_depth - 1]
    kind = None
    for block, chars in zip(blocks[end:], prose_chars[end:]):
        if block.meeting_depth < depth:
            kind = (
                block.entered[depth - block.meeting_depth - 1]
                if block.depth >= depth
                else None
            )
        if chars and kind in (container_kind, "p"):
            return blocks
    return [
        block._replace(outside=not start <= i < end) for i, block in enumerate(blocks)
    ]


class _Element(NamedTuple):
    """An open element on the parser stack, with the state its descendants inherit."""

    tag: str
    # The tag followed by its class names.
    kind: str = ""
    block_depth: int = 0
    zone: int = 0
    in_link: bool = False
    in_code: bool = False
    in_heading: bool = False
    furniture: bool = False
    article_header: bool = False
    is_landmark: bool = False
    # Start line and column of the outermost boilerplate element, if it could be a page wrapper.
    frame: tuple[int, int] | None = None


class _BlockParser(HTMLParser):
    def read(
        self, html: str, wrapper_positions: Container[tuple[int, int]] = ()
    ) -> list[_Block]:
        self._frames, self.around_headline, self.around_landmark = (
            wrapper_positions,
            set(),
            set(),
        )
        self._open, self._open_tags = [_Element("")], Counter()
        self._blocks, self._parts, self._link_chars = [], [], 0
        self._meeting_depth = 0
        # HTMLParser can raise on marked sections and very long numeric character references, which browsers tolerate.
        self.feed(re.sub(r"&#[0-9]{100,}", "&#0", html.replace("<![", "<! [")))
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close_from(self._open[-1].block_depth)
        if tag == "br":
            self._parts.append(" ")
        if tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._enter(
                _create_child_element(
                    self._open[-1],
                    tag,
                    dict(attributes),
                    len(self._open),
                    self.getpos(),
                )
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close_from(
                next(
                    i
                    for i in reversed(range(len(self._open)))
                    if self._open[i].tag == tag
                )
            )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].furniture:
            self._parts.append(data)
            self._link_chars += (
                len("".join(data.split())) if self._open[-1].in_link else 0
            )

    def _enter(self, element: _Element) -> None:
        if element.frame in self._frames:
            element = element._replace(furniture=False, frame=None)
        if element.frame and element.tag == "h1":
            self.around_headline.add(element.frame)
        if element.frame and element.is_landmark:
            self.around_landmark.add(element.frame)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self._end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
        self._meeting_depth = min(self._meeting_depth, depth - 1)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            depth = self._open[-1].block_depth
            tag = self._open[depth].tag
            if tag in _HEADING_TAGS - {"h1"} and _COMMENTS_HEADING_PATTERN.fullmatch(
                text
            ):
                self._open[depth - 1] = self._open[depth - 1]._replace(furniture=True)
            else:
                link_density = self._link_chars / (len(text) - text.count(" "))
                zone = self._open[-1].zone
                ancestor_depth = self._meeting_depth
                path_kinds = [
                    element.kind
                    for element in self._open[ancestor_depth + 1 : depth + 1]
                ]
                self._blocks.append(
                    _Block(
                        text,
                        link_density,
                        tag,
                        zone,
                        depth,
                        ancestor_depth,
                        False,
                        path_kinds,
                    )
                )
                self._meeting_depth = depth
        self._parts, self._link_chars = [], 0


def _create_child_element(
    parent: _Element,
    tag: str,
    attributes: dict[str, str | None],
    depth: int,
    position: tuple[int, int],
) -> _Element:
    role = attributes.get("role")
    in_code = parent.in_code and tag not in _BLOCK_TAGS
    in_heading = tag in _HEADING_TAGS or parent.in_heading and tag not in _BLOCK_TAGS
    # Skip heading ids, which repeat the heading text, and class names in code, which are only for syntax highlighting.
    name_attributes = (
        () if in_code else ("class",) if in_heading else ("class", "id", "itemprop")
    )
    raw_names = " ".join(attributes.get(name) or "" for name in name_attributes)
    normalized_names = (
        re.sub("(?<=[a-z])(?=[A-Z])", "-", raw_names).lower() if attributes else ""
    )
    names = [
        name
        for name in normalized_names.split()
        if not _MODIFIER_NAME_PATTERN.match(name)
    ]
    keywords = _BOILERPLATE_KEYWORDS.intersection(
        word for name in names for word in re.split(r"[^a-z]+", name)
    )
    if in_heading:
        keywords -= {"header"}

    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role) or any(
        map(_ARTICLE_NAME_PATTERN.fullmatch, names)
    )
    is_page = tag in ("html", "body")
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    is_boilerplate = not (is_page or is_main) and bool(
        tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or keywords or is_hidden
    )
    # Inside an article's header, only headings count as content.
    opens_header = (
        parent.zone > 0
        and not parent.furniture
        and (tag == "header" or keywords == {"header"})
    )
    resets_boilerplate = is_main or parent.article_header and tag in _HEADING_TAGS
    # A partial match such as content-sidebar-wrap is only weak evidence of boilerplate.
    is_weak_match = (
        bool(keywords)
        and keywords.isdisjoint([*names, *_PAGE_HEADER_KEYWORDS])
        and tag not in _BOILERPLATE_TAGS
    )
    opens_wrapper = (
        is_boilerplate
        and not (parent.furniture or is_hidden or role in _BOILERPLATE_ROLES)
        and (is_weak_match or tag == "form")
    )
    return _Element(
        tag,
        kind=f"{tag} {attributes.get('class') or ''}".strip(),
        block_depth=depth if tag in _BLOCK_TAGS else parent.block_depth,
        zone=0 if is_page else max(parent.zone, 2 * is_article, is_main * 1),
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        in_code=tag in ("pre", "code") or in_code,
        in_heading=in_heading,
        furniture=is_boilerplate or parent.furniture and not resets_boilerplate,
        article_header=opens_header or parent.article_header and not is_boilerplate,
        is_landmark=is_article
        or is_boilerplate
        and not opens_wrapper
        and tag in _BLOCK_TAGS
        and tag != "form",
        frame=position if opens_wrapper else parent.frame,
    )
