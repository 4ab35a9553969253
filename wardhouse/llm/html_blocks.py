"""Split an HTML page into blocks of visible text, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Collection
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Zones inferred from the markup: unclassified, main content, article, boilerplate (FURNITURE), or not visible as text.
UNMARKED = "unmarked"
MAIN = "main"
ARTICLE = "article"
FURNITURE = "furniture"
HIDDEN = "hidden"

# HTML tags grouped by how the parser treats them.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id, role or custom tag that indicate boilerplate: ads, layout regions and other non-content.
_ADVERT_WORDS = set("ad ads advert advertisement promo sponsored".split())
_REGION_WORDS = set("footer header menu nav navbar navigation sidebar".split())
_BOILERPLATE_WORDS = (_ADVERT_WORDS | _REGION_WORDS).union(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies masthead "
    "newsletter notice pagination popup related share social sponsor subscribe".split()
)

# Modifier classes such as `has-sidebar` describe an element's contents or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S*")

# A page wrapper must contain more than this multiple of the page's non-boilerplate text.
_WRAPPER_FACTOR = 10

BLOCK_TYPE = "struct<text:string, link_chars:int, tag:string, zone:string, parent:int, grandparent:int>"


class Block(NamedTuple):
    """Text between two block boundaries. `parent` and `grandparent` are the ids of its element's ancestors."""

    text: str
    link_chars: int
    tag: str
    zone: str
    parent: int
    grandparent: int


class _Element(NamedTuple):
    tag: str
    zone: str
    number: int = 0
    parent: int = 0
    grandparent: int = 0
    may_frame: bool = False
    chars_before: int = 0
    marks_before: int = 0


@lru_cache(maxsize=1024)
def _tokenize_names(names: str) -> frozenset[str]:
    hyphenated = re.sub("(?<=[a-z]{2})(?=[A-Z][a-z])", "-", names).lower()
    return frozenset(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", hyphenated)))


def _extract_hints(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """Return the keywords in an element's class, id, role and custom tag name."""
    if tag in ("html", "body") or not (attributes or "-" in tag):
        return frozenset()
    names = [tag if "-" in tag else None, *map(attributes.get, ("class", "id", "role"))]
    return _tokenize_names(" ".join(filter(None, names)))


def _classify_element(
    tag: str, attributes: dict[str, str | None], hints: frozenset[str]
) -> str:
    """Return an element's own zone. Only ad hints apply to inline elements, where `comment` often marks code."""
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style:
        return HIDDEN
    if tag not in _BLOCK_TAGS and "-" not in tag:
        return HIDDEN if hints & _ADVERT_WORDS else UNMARKED
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    if tag in _BOILERPLATE_TAGS or hints & _BOILERPLATE_WORDS:
        return FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else UNMARKED
    )


def _resolve_zone(own_zone: str, parent_zone: str) -> str:
    """Return the effective zone. An article in boilerplate is a teaser or comment, but a visible MAIN always applies."""
    inherits = (
        parent_zone == HIDDEN
        or own_zone == UNMARKED
        or (parent_zone == FURNITURE and own_zone == ARTICLE)
    )
    return parent_zone if inherits else own_zone


def _may_wrap_page(tag: str, hints: frozenset[str]) -> bool:
    """Return whether a boilerplate element could be a whole-page wrapper, such as `content-sidebar-wrap`."""
    matched_hints = hints & _BOILERPLATE_WORDS
    return tag == "form" or (
        tag not in _BOILERPLATE_TAGS
        and matched_hints <= _REGION_WORDS
        and matched_hints < hints
    )


class _Segmenter(HTMLParser):
    """Parser that tracks open block-level and classified elements. Other inline elements do not split text.

    Elements get sequential ids in start-tag order. Those in `wrapper_ids` are treated as unmarked.
    """

    def __init__(self, wrapper_ids: Collection[int] = ()) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._frames = wrapper_ids
        self._open = [_Element("", UNMARKED)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._wrapped_chars: dict[int, int] = {}
        self._elements = self._marks = self._unlinked_chars = self._link_chars = 0
        self._in_link = False

    def find_frames(self) -> set[int]:
        """Return the ids of page wrappers misclassified as boilerplate.

        A wrapper contains classified elements and most of the non-link text, leaving almost no other content.
        """
        if not self._wrapped_chars or any(
            block.zone == ARTICLE for block in self.blocks
        ):
            return set()
        content_chars = sum(
            len(block.text) - block.link_chars
            for block in self.blocks
            if block.zone != FURNITURE
        )
        threshold = max(self._unlinked_chars / 2, _WRAPPER_FACTOR * content_chars)
        return {
            element_id
            for element_id, chars in self._wrapped_chars.items()
            if chars > threshold
        }

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            tag, zone, _, parent, grandparent, *_ = next(
                elem for elem in reversed(self._open) if elem.zone != HIDDEN
            )
            self.blocks.append(
                Block(
                    text,
                    min(self._link_chars, len(text)),
                    tag,
                    zone,
                    parent,
                    grandparent,
                )
            )
            self._unlinked_chars += len(text) - self.blocks[-1].link_chars
        self._texts, self._link_chars = [], 0

    def _end_element(self, end_tag: str | None = None) -> str:
        if self._open[-1].zone != HIDDEN:
            self._end_block()
            self._in_link = False
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        is_unclosed = element.tag in ("header", "nav") and element.tag != end_tag
        if (element.may_frame or is_unclosed) and self._marks > element.marks_before:
            self._wrapped_chars[element.number] = (
                self._unlinked_chars - element.chars_before
            )
        return element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._elements += 1
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._in_link = True
        attributes = dict(attrs)
        hints = _extract_hints(tag, attributes)
        own_zone = (
            UNMARKED
            if self._elements in self._frames
            else _classify_element(tag, attributes, hints)
        )
        if tag in _BLOCK_TAGS or own_zone != UNMARKED:
            self._start_element(
                tag, own_zone, own_zone == FURNITURE and _may_wrap_page(tag, hints)
            )

    def _start_element(self, tag: str, own_zone: str, may_wrap_page: bool) -> None:
        parent = self._open[-1]
        zone = _resolve_zone(own_zone, parent.zone)
        if zone != HIDDEN:
            self._end_block()
            self._marks += own_zone != UNMARKED
        if tag not in _VOID_TAGS:
            element_ids = self._elements, parent.number, parent.parent
            self._open.append(
                _Element(
                    tag,
                    zone,
                    *element_ids,
                    may_wrap_page,
                    self._unlinked_chars,
                    self._marks,
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._end_element(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].zone != HIDDEN:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The standard library parser fails on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        while len(self._open) > 1:
            self._end_element()
        self._end_block()


def _segment(html: str, wrapper_ids: Collection[int] = ()) -> _Segmenter:
    segmenter = _Segmenter(wrapper_ids)
    segmenter.feed(html)
    segmenter.close()
    return segmenter


def split_blocks(html: str | None) -> list[Block]:
    """Return a page's text blocks in order, with character references decoded and whitespace collapsed.

    Some pages are wrapped entirely in a form, a container named after the sidebar, or an unclosed header. These are
    parsed a second time with the wrappers treated as unmarked rather than as boilerplate.
    """
    segmenter = _segment(html or "")
    if wrapper_ids := segmenter.find_frames():
        segmenter = _segment(html, wrapper_ids)
    return segmenter.blocks
