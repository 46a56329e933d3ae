"""Strip HTML markup and produce the weighted lines that :mod:`html_text` scores.

Minified pages have no line breaks, so lines are derived from the markup, one per text block. All
visible text is kept. Tags and class names that suggest boilerplate only reduce a line's weighted
length and determine how lines are grouped. Parsing takes linear time, even for malformed HTML.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Tag names by category, in alphabetical order.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title".split()
NON_TEXT_TAGS = "audio button canvas noscript object select svg template video".split()
HEADING_TAGS = "h1 h2 h3 h4 h5 h6".split()
TEXT_BLOCK_TAGS = """address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
CONTAINER_TAGS = "article body center div fieldset html main section td".split()
BOILERPLATE_TAGS = "aside dialog footer form header menu nav".split()
# Keywords in a class, id or role. Boilerplate words apply in any context. Ambiguous words indicate
# boilerplate only alongside neutral words, as in "related-posts" but not "related-work".
BOILERPLATE_WORDS = (
    """ad ads adsbygoogle advert advertisement advertising adverts alertdialog
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright disqus footer gdpr masthead menubar nav navbar newsletter pagination popup
    promo sidebar sponsor sponsored subscribe toolbar topbar""".split()
)
AMBIGUOUS_WORDS = (
    """alert banner dialog foot header menu modal navigation notice related replies
    search share sharing social widget""".split()
)
CONTENT_WORDS = "article body content entry main post story text".split()
NEUTRAL_WORDS = """area articles bar block bottom box buttons container form item left links list
    page posts reader right section site slot stories top unit user wrap wrapper""".split()
# Names containing these words describe the page's layout, state or topic, not the element's purpose.
MODIFIER_WORDS = (
    "category closed enabled has is layout no open tag with without".split()
)

# Per-character weights for boilerplate, possible boilerplate, links within a heading or article,
# and text outside the main content on pages that declare it.
BOILERPLATE_WEIGHT = 0.05
AMBIGUOUS_WEIGHT = 0.5
LINK_WEIGHT = 0.1
UNDECLARED_WEIGHT = 0.1

_VOID = frozenset(VOID_TAGS)
_CONTAINERS = frozenset(CONTAINER_TAGS + BOILERPLATE_TAGS)
_BLOCKS = _CONTAINERS.union(HEADING_TAGS, TEXT_BLOCK_TAGS)
_IMPLICITLY_CLOSED_TAGS = frozenset(("dd", "dt", "li", "td", "th", "tr"))

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\s*+>|\Z))
    |(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python limits the length of integer strings it converts; no code point exceeds seven digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{8})0*+([0-9]{0,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its ``first`` and ``last`` line numbers and enclosing elements.

    ``flow`` is the enclosing boilerplate element, if any. ``box`` is the nearest container, and
    ``group`` is the nearest multiline container. Inside an article, both refer to the article.
    """

    name: str
    parent: Element | None
    weight: float = 1
    hidden: bool = False
    declared: bool = False
    in_article: bool = False
    is_header: bool = False
    holds_heading: bool = False
    holds_groups: bool = False
    first: int = -1
    last: int = -1
    chars: int = 0
    flow: Element | None = None
    box: Element | None = None
    group: Element | None = None

    def holds(self, first: int, last: int) -> bool:
        return self.first <= first and last <= self.last


@dataclass(slots=True, eq=False)
class Line:
    """A block's text, its weighted ``length``, and whether it is the page's title."""

    number: int
    text: str
    link_chars: int
    element: Element
    length: float = 0
    is_title: bool = False

    @property
    def is_heading(self) -> bool:
        return self.element.name in HEADING_TAGS

    @property
    def stretch(self) -> tuple:
        """Grouping key shared by lines in the same page region.

        If a group has nested groups, lines in child containers get a different key from its own.
        """
        group = self.element.group
        return group, group.holds_groups and self.element.box is not group


def extract_page_lines(html: str) -> list[Line]:
    """Return the visible text blocks in document order."""
    parser, offset = _PageParser(), 0
    for tag in _MARKUP.finditer(html):
        parser.add_text(html[offset : tag.start()])
        offset = tag.end()
        if tag["closing"]:
            parser.close(tag["name"].lower())
        elif tag["name"]:
            parser.open(tag["name"].lower(), tag["attributes"])
    parser.add_text(html[offset:])
    return parser.lines()


class _PageParser:
    """Collects text blocks as lists of fragments, each with its innermost element."""

    def __init__(self):
        self._root = self._current = Element("", None)
        self._root.box = self._root.group = self._root
        self._elements: list[Element] = []
        self._open: Counter[str] = Counter()
        self._blocks: list[list[tuple[str, Element, bool]]] = [[]]
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        if text and not self._current.hidden:
            self._blocks[-1].append((text, self._current, self._in_link))
            self._after_break = self._after_break and text.isspace()

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self._line_break()
        elif name == "a":
            self._in_link = "href" in attributes.lower()
        elif name in _BLOCKS:
            self.close("p")
            if name in _IMPLICITLY_CLOSED_TAGS and self._current.name == name:
                self.close(name)
        if (
            name in _VOID
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        element = _classify_element(name, attributes, self._current)
        # Track a plain inline element only if its end tag could otherwise close another element.
        is_plain = element.weight == 1 and not (element.hidden or element.declared)
        if name in _BLOCKS or not is_plain or self._open[name]:
            element.hidden |= self._current.hidden
            element.declared |= self._current.declared
            element.in_article |= self._current.in_article
            self._elements.append(element)
            self._open[name] += 1
            self._current = element

    def close(self, name: str) -> None:
        if name in _BLOCKS and self._blocks[-1]:
            self._blocks.append([])
        if name == "a" or name in _BLOCKS and self._open[name]:
            self._in_link = False
        while self._open[name]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.name] -= 1
            if closed.name == name:
                break

    def lines(self) -> list[Line]:
        lines = self._numbered_lines()
        self._measure(lines)
        title = self._title(lines)
        self._hand_down(title)
        declares_main_content = any(element.declared for element in self._elements)
        for line in lines:
            element, line.is_title = line.element, line is title
            link_length = (
                LINK_WEIGHT * line.link_chars * (element.in_article or line.is_heading)
            )
            weight = element.weight * (
                UNDECLARED_WEIGHT if declares_main_content > element.declared else 1
            )
            line.length = weight * (len(line.text) - line.link_chars + link_length)
        return lines

    def _line_break(self) -> None:
        """Treat one ``<br>`` as a space and two in a row as the end of the block."""
        self.add_text(" ")
        if self._after_break:
            self._blocks.append([])
        self._after_break = True

    def _numbered_lines(self) -> list[Line]:
        """Build one line per block, plus one for each boilerplate element within a block."""
        owners = {self._root: self._root}
        for element in self._elements:
            has_own_line = (
                element.name in _BLOCKS or element.weight == BOILERPLATE_WEIGHT
            )
            owners[element] = element if has_own_line else owners[element.parent]
        lines = []
        for block in self._blocks:
            fragments_by_owner: dict[Element, list[tuple[str, bool]]] = {}
            for text, element, in_link in block:
                fragments_by_owner.setdefault(owners[element], []).append(
                    (text, in_link)
                )
            for element, fragments in fragments_by_owner.items():
                if text := _to_plain_text(frag for frag, _ in fragments):
                    link_text = _to_plain_text(
                        frag for frag, in_link in fragments if in_link or frag.isspace()
                    )
                    lines.append(Line(len(lines), text, len(link_text), element))
        return lines

    def _measure(self, lines: list[Line]) -> None:
        """Compute each element's line range and non-link character count."""

        def update_stats(
            element: Element, first: int, last: int, chars: int, has_heading: bool
        ) -> None:
            element.first = first if element.first < 0 else min(element.first, first)
            element.last = max(element.last, last)
            element.chars += chars
            element.holds_heading |= has_heading

        for line in lines:
            chars = len(line.text) - line.link_chars
            update_stats(line.element, line.number, line.number, chars, line.is_heading)
        for child in reversed(self._elements):
            if child.first >= 0:
                update_stats(
                    child.parent,
                    child.first,
                    child.last,
                    child.chars,
                    child.holds_heading,
                )
                child.parent.holds_groups |= (
                    child.holds_groups or _is_multiline_container(child)
                )

    def _title(self, lines: list[Line]) -> Line | None:
        """Return the first highest-level heading outside the site header."""
        in_site_header = {self._root: False}
        for element in self._elements:
            is_site_header = element.is_header and not self._heads_content(element)
            in_site_header[element] = is_site_header or in_site_header[element.parent]
        headings = (
            line
            for line in lines
            if line.is_heading and not in_site_header[line.element]
        )
        return min(
            headings,
            key=lambda h: (h.element.name, not h.element.declared),
            default=None,
        )

    def _heads_content(self, header: Element) -> bool:
        is_page_level = header.parent.holds(self._root.first, self._root.last)
        return header.holds_heading and (header.declared or not is_page_level)

    def _hand_down(self, title: Line | None) -> None:
        """Propagate weights and enclosing elements from parents to children.

        An element containing the title and most of the text is a page wrapper, whatever its name.
        """
        for element in self._elements:
            parent = element.parent
            has_most_text = 2 * element.chars > self._root.chars
            is_wrapper = (
                has_most_text
                and title is not None
                and element.holds(title.number, title.number)
            )
            if is_wrapper or element.is_header and self._heads_content(element):
                element.weight = 1
            element.flow = (
                element if element.weight == BOILERPLATE_WEIGHT else parent.flow
            )
            element.weight = max(element.weight * parent.weight, BOILERPLATE_WEIGHT**3)
            is_container = element.name in _CONTAINERS and not parent.in_article
            element.box = element if is_container else parent.box
            element.group = (
                element
                if is_container and _is_multiline_container(element)
                else parent.group
            )


def _is_multiline_container(element: Element) -> bool:
    is_multiline = element.first < element.last or element.name in ("article", "main")
    return is_multiline and element.name in _CONTAINERS


def _classify_element(name: str, attributes: str, parent: Element) -> Element:
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    in_article = name == "article" or attrs.get("itemprop") == "articleBody"
    # Treat a nested article as a comment on the enclosing article.
    is_boilerplate = name in BOILERPLATE_TAGS or name == "article" and parent.in_article
    element = Element(
        name,
        parent,
        weight=BOILERPLATE_WEIGHT if is_boilerplate else 1,
        hidden=name in NON_TEXT_TAGS,
        declared=in_article or "main" in (name, attrs.get("role")),
        in_article=in_article,
        is_header=name == "header",
    )
    if not attrs or name in ("body", "html"):
        return element
    element.hidden |= "hidden" in attrs or bool(
        _INVISIBLE.search(attrs.get("style", ""))
    )
    # Skip headings, whose ids and classes repeat their text, and syntax-highlighting classes.
    if name not in HEADING_TAGS and parent.name != "pre":
        classes = f"{attrs.get('class', '')} {attrs.get('role', '')}"
        element.weight = min(
            element.weight, _class_and_id_weight(classes, attrs.get("id", ""))
        )
        element.is_header |= "header" in f"{classes} {attrs.get('id')}".lower()
    return element


@lru_cache(4096)
def _class_and_id_weight(classes: str, anchor: str) -> float:
    """Return the text weight implied by an element's classes and id.

    An id may be derived from a section heading, so it only marks boilerplate if all of its other
    words are content or neutral words.
    """
    weight, has_content_name = 1, False
    for name, is_class in [
        *((name, True) for name in classes.split()),
        (anchor, False),
    ]:
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        has_content_name |= bool(words) and words.issubset(CONTENT_WORDS)
        hints = words.intersection(BOILERPLATE_WORDS + AMBIGUOUS_WORDS)
        if hints and words.isdisjoint(MODIFIER_WORDS):
            only_known_words = (words - hints).issubset(CONTENT_WORDS + NEUTRAL_WORDS)
            is_boilerplate = (
                only_known_words or is_class and not hints.isdisjoint(BOILERPLATE_WORDS)
            )
            weight = min(
                weight, BOILERPLATE_WEIGHT if is_boilerplate else AMBIGUOUS_WEIGHT
            )
    return max(weight, AMBIGUOUS_WEIGHT) if has_content_name else weight


def _to_plain_text(fragments: Iterable[str]) -> str:
    return " ".join("".join(map(_decode_entities, fragments)).split())


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text
