"""Parse HTML into blocks of visible text, classified by their markup as article, boilerplate or unmarked."""

import html
import re
from collections import Counter
from dataclasses import dataclass

UNMARKED = "unmarked"
ARTICLE = "article"
FURNITURE = "furniture"
# Provisional zones used while parsing: boilerplate that may just be a wrapper, and an article inside such a wrapper.
_FORM = "form"
_WRAPPER = "wrapper"
_WRAPPED = "wrapped"

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?![^\s/>]) [^>]*+
             (?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Void elements have no content; inline elements do not break a line of text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that are implicitly closed by the next sibling in the same group.
_SIBLING_TAG_GROUPS = {
    "li": "li",
    "dt": "dd",
    "dd": "dd",
    "td": "td",
    "th": "td",
    "option": "option",
}
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_WRAPPER_NAMES = set(
    "banner footer header masthead menu modal nav navbar navigation sidebar toolbar".split()
)
_BOILERPLATE_NAMES = _WRAPPER_NAMES | set(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies "
    "newsletter notice pager pagination popup promo related replies reply share sharing signup social sponsor "
    "sponsored subscribe".split()
)
# Words that only describe position or structure and are safe to ignore. Any other word may change a name's meaning.
_LAYOUT_NAMES = set(
    "area articles bar block body bottom box buttons container form icons item left links list main posts right "
    "section site slot top unit user widget wrap wrapper".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_NAME = re.compile(
    r"(?:^|[-_])(?:(?:has|with|without|no|tag|category)[-_]|section[-_]head)"
)


@dataclass
class Block:
    text: str
    zone: str
    container: int
    """Identifies the block's containing element within the page."""
    suspect: bool
    """Whether a class or id such as "social-impact" suggests boilerplate, which only repetition can confirm."""


@dataclass
class _Element:
    tag: str
    zone: str
    suspect: bool
    box: int
    """Start offset of the nearest block-level element, including this one."""
    container: int
    """Start offset of the block-level element that contains ``box``."""


def _find_boilerplate_words(attributes: dict[str, str]) -> tuple[set[str], bool]:
    """Return the boilerplate keywords in unambiguous class/id names, and whether any name only partially matches."""
    keywords, has_partial_match = set(), False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = (
            set()
            if _MODIFIER_NAME.search(name)
            else set(re.findall("[a-z]+", name)) - _LAYOUT_NAMES
        )
        if words <= _BOILERPLATE_NAMES:
            keywords |= words
        elif words & _BOILERPLATE_NAMES:
            has_partial_match = True
    return keywords, has_partial_match


def _place(tag: str, attribute_text: str, parent: _Element) -> tuple[str, bool]:
    """Return an element's zone and whether it is suspected boilerplate."""
    if tag in ("html", "body"):
        return parent.zone, parent.suspect
    if tag == "main":
        return ARTICLE, False
    keywords, has_partial_match = set(), False
    if attribute_text and (parent.zone != FURNITURE or tag not in _INLINE_TAGS):
        attributes = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text.lower())
        }
        if (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articlebody"
        ):
            return ARTICLE, False
        keywords, has_partial_match = _find_boilerplate_words(attributes)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if (
            is_hidden
            or keywords - _WRAPPER_NAMES
            or attributes.get("role") in _BOILERPLATE_ROLES
        ):
            return FURNITURE, False
    if parent.zone == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE, False
    if tag == "article":
        return (
            _WRAPPED if keywords or parent.zone in (_WRAPPER, _WRAPPED) else ARTICLE
        ), False
    if keywords or tag == "header" or parent.zone == _WRAPPER:
        return _WRAPPER, False
    return _FORM if tag == "form" else parent.zone, parent.suspect or (
        has_partial_match and tag not in _INLINE_TAGS
    )


class _PageParser:
    """Tracks open elements and completed blocks while parsing a page. Tolerates malformed markup."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", UNMARKED, False, -1, -1)]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, raw_text: str) -> None:
        self._parts.append(text := html.unescape(raw_text))
        if self._open["a"]:
            self._linked += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            is_menu = (
                element.zone == UNMARKED
                and self._linked > len(text) / 2
                and not self._open["h1"]
            )
            self.blocks.append(
                Block(
                    text,
                    FURNITURE if is_menu else element.zone,
                    element.container,
                    element.suspect,
                )
            )
        self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str, position: int) -> None:
        is_inline = tag in _INLINE_TAGS
        if tag in _VOID_TAGS or (attributes.endswith("/") and not is_inline):
            if not is_inline:
                self._parts.append(" ")
            return
        if not is_inline:
            self.close("p")
            if (
                tag in _SIBLING_TAG_GROUPS
                and _SIBLING_TAG_GROUPS.get(self._stack[-1].tag)
                == _SIBLING_TAG_GROUPS[tag]
            ):
                self.close(self._stack[-1].tag)
        parent = self._stack[-1]
        is_headline = (
            tag == "h1"
            and parent.tag == "header"
            and self._stack[-2].zone in (ARTICLE, _WRAPPED)
        )
        zone, is_suspect = (
            (self._stack[-2].zone, False)
            if is_headline
            else _place(tag, attributes, parent)
        )
        if is_inline:
            if zone != parent.zone:
                self.end_block()
            self._stack.append(
                _Element(tag, zone, is_suspect, parent.box, parent.container)
            )
        else:
            self._stack.append(_Element(tag, zone, is_suspect, position, parent.box))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._close_inline(tag)
            return
        if self._parts:
            self.end_block()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def settle_wrappers(self) -> None:
        """Resolve provisional zones to article or boilerplate.

        Articles inside a wrapper such as a sidebar count as main text only if their combined length exceeds
        that of all other article and unmarked text on the page.
        """
        chars_by_zone = Counter()
        for block in self.blocks:
            chars_by_zone[block.zone] += len(block.text)
        zone = (
            ARTICLE
            if chars_by_zone[_WRAPPED]
            > chars_by_zone[ARTICLE] + chars_by_zone[UNMARKED]
            else FURNITURE
        )
        resolved_zones = {_FORM: FURNITURE, _WRAPPER: FURNITURE, _WRAPPED: zone}
        for block in self.blocks:
            block.zone = resolved_zones.get(block.zone, block.zone)

    def _close_inline(self, tag: str) -> None:
        """Close an inline element, stopping at the enclosing block-level element."""
        while self._open[tag] and self._stack[-1].tag in _INLINE_TAGS:
            if self._stack[-1].zone != self._stack[-2].zone:
                self.end_block()
            if self._pop() == tag:
                return

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag


def parse_blocks(markup: str) -> list[Block]:
    """Return a page's visible text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.group("closing", "tag", "attributes")
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
    parser.add_text(markup[position:])
    parser.end_block()
    parser.settle_wrappers()
    return parser.blocks
