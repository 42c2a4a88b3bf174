"""Parse possibly malformed HTML into a sequence of text blocks annotated with markup metadata."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Zones declared by the markup, ordered from least to most likely to be main content. FURNITURE means boilerplate.
FURNITURE, UNDECLARED, MAIN, ARTICLE = range(4)
# Headers are boilerplate, except for headings in the header of an article or main element.
_HEADER = -1

# HTML elements grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q s samp "
    "select small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_CLOSED_BY_SIBLING_TAGS = frozenset("a dd dt li option td th tr".split())

# ARIA roles and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disclaimer disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar trending".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Names such as has-sidebar or tag-cookies describe features of the page, not the role of the element.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block-level tags. Blocks in the same container element share a ``container`` id."""

    tag: str
    text: str
    zone: int
    container: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    zone: int
    container: int
    muted: bool = False
    in_header: bool = False


def _get_declared_zone(tag: str, attribute_text: str) -> int:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    if tag in ("html", "body"):
        return UNDECLARED
    if "main" in (tag, role):
        return MAIN
    class_and_id = _DESCRIPTIVE_NAME.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    keywords = set(map(str.lower, _NAME_WORD.findall(class_and_id)))
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_KEYWORDS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return FURNITURE
    if tag == "header" or "header" in keywords and tag not in _HEADING_TAGS:
        return _HEADER
    return (
        ARTICLE
        if "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        else UNDECLARED
    )


class _BlockParser:
    """Track the stack of open elements and implicitly close those whose end tags are commonly omitted."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("", "body", UNDECLARED, 0)]
        self._n_open: Counter[str] = Counter()
        self._n_containers = 0
        self._pieces: list[str] = []
        self._linked_chars = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].muted:
            self._pieces.append(unescape(text))
            self._linked_chars += len(text.strip()) if self._n_open["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            _, tag, zone, container, _, in_header = self._open[-1]
            in_header = in_header and not (zone >= MAIN and tag in _HEADING_TAGS)
            high_link_density = (
                zone != ARTICLE
                and tag != "h1"
                and 3 * self._linked_chars > 2 * len(text)
            )
            self.blocks.append(
                Block(
                    tag,
                    text,
                    FURNITURE if in_header or high_link_density else zone,
                    container,
                )
            )
        self._pieces, self._linked_chars = [], 0

    def open(self, tag: str, attribute_text: str) -> None:
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self.end_block()
        if (
            tag in _VOID_TAGS
            or attribute_text.endswith(('"/', "'/", " /"))
            or attribute_text == "/"
        ):
            return
        if (
            not is_inline
            and self._open[-1].block_tag == "p"
            and not self._open[-1].muted
        ):
            self.close("p")
        if tag in _CLOSED_BY_SIBLING_TAGS and tag in self._open[-1][:2]:
            self.close(tag)
        _, block_tag, zone, container, skip_text, in_header = self._open[-1]
        declared_zone = _get_declared_zone(tag, attribute_text)
        if is_inline:
            skip_text = skip_text or declared_zone == FURNITURE
        elif declared_zone == MAIN or FURNITURE not in (zone, declared_zone):
            block_tag, zone = tag, max(zone, declared_zone)
        else:
            block_tag, zone = tag, FURNITURE
        if tag in _CONTAINER_TAGS:
            container = self._n_containers = self._n_containers + 1
        self._open.append(
            _Element(
                tag,
                block_tag,
                zone,
                container,
                skip_text,
                in_header or declared_zone == _HEADER,
            )
        )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        while self._n_open[tag] and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return


def parse_blocks(html: str) -> list[Block]:
    """Parse ``html`` into blocks in document order, decoding character references and collapsing whitespace.

    Scripts, styles, comments and the title are ignored. A ``<br>`` tag ends a block.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position, (_, closing_slash, tag, attribute_text) = match.end(), match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attribute_text)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks
