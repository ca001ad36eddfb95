"""Parse a web page into text blocks, each with features that distinguish main content from boilerplate.

Real pages are rarely well-formed, so the parser makes a single error-tolerant pass over the tags, in linear time.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <!\[CDATA\[.*?(?:\]\]>|\Z) | <[!?][^>]*>?
    | <(?P<slash>/?) (?P<name>[A-Za-z][^\s/>]*) (?P<attributes>(?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric references this long are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")

# Elements whose content is not readable text, mapped to their end tag patterns.
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE)
    for name in "script style title noscript template svg iframe object textarea select button".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption caption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form head header hgroup hr html
    legend main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# Tags and class, id or role tokens that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_LEVELS = {
    "main": 1,
    "content": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
# Names with these prefixes, such as "has-sidebar", describe the page rather than the element itself.
_CLASS_MODIFIERS = frozenset("category has no tag with without".split())


class Block(NamedTuple):
    """The text between two block-level tags, with its classification features.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed.
        words: The word count.
        link_density: The fraction of characters that are inside links.
        in_furniture: 1 inside a hidden element or one marked as boilerplate (menu, advert, comment, etc.).
        content_level: 2 inside an element marked as an article, 1 inside the page's main area, otherwise 0.
        is_headline: 1 for a top-level heading.
        is_prose: 1 for a paragraph, heading, list item or similar element.
        in_densest: 2 inside the container whose direct paragraphs have the most unlinked words, or 1 if that
            container spans the whole page and is therefore uninformative; otherwise 0.
    """

    text: str
    words: int
    link_density: float
    in_furniture: int
    content_level: int
    is_headline: int
    is_prose: int
    in_densest: int = 0


BLOCK_TYPE = (
    "struct<text: string, words: int, link_density: double, in_furniture: int, content_level: int, "
    "is_headline: int, is_prose: int, in_densest: int>"
)


def extract_text_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks of `page` in document order."""
    parser = _BlockParser()
    for name, attributes, text in _tokenize_html(page):
        if not name:
            parser.add(text)
        elif attributes is None:
            parser.close(name)
        else:
            parser.open(name, attributes)
    return parser.finish()


def _tokenize_html(page: str) -> Iterator[tuple[str, str | None, str]]:
    """Yield start tags as (name, attributes, ""), end tags as (name, None, "") and text as ("", None, text)."""
    position, unclosed_tags = 0, set()
    while tag := _MARKUP_PATTERN.search(page, position):
        yield "", None, page[position : tag.start()]
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name not in _SKIPPED_TAG_END_PATTERNS:
            if name:
                yield name, None if tag["slash"] else tag["attributes"], ""
        elif not (
            tag["slash"] or tag["attributes"].endswith("/") or name in unclosed_tags
        ):
            if end_tag := _SKIPPED_TAG_END_PATTERNS[name].search(page, position):
                position = end_tag.end()
            elif name in ("script", "style"):
                return
            else:
                unclosed_tags.add(name)
    yield "", None, page[position:]


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the tokens in an element's class, id, role and itemprop attributes, and whether it is hidden."""
    tokens, is_hidden = set(), False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for parts in map(_NAME_PART_PATTERN.findall, value.split()):
                if parts and parts[0].lower() not in _CLASS_MODIFIERS:
                    tokens.update(map(str.lower, parts))
        is_hidden |= name == "hidden" or (
            name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
    return tokens, is_hidden


@dataclass(slots=True)
class _Element:
    """An open element. `box` and `container` are stack indices of the nearest block and non-prose block elements."""

    name: str
    furniture: frozenset[str] = frozenset()
    content_level: int = 0
    in_link: bool = False
    box: int = 0
    container: int = 0
    first_block: int = 0
    own_words: float = 0.0


class _BlockParser:
    """Tracks open elements and ends a text block at each boundary of a block-level or boilerplate element."""

    def __init__(self) -> None:
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._densest = (0.0, range(0))

    def add(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._stack[-1].in_link:
            self._linked += sum(map(len, text.split()))

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while (
                tag := self._stack[self._stack[-1].box].name
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(name, ()):
                self.close(tag)
        elif name in ("a", "br"):
            self.close(name)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith((" /", '"/'))
            and attributes != "/"
        ):
            element = self._describe(name, attributes)
            if element.furniture and not self._stack[-1].furniture:
                self._end_block()
            self._stack.append(element)
            self._open[name] += 1

    def close(self, name: str) -> None:
        if name == "br":
            self._pieces.append(" ")
        elif name in _BLOCK_TAGS:
            self._end_block()
        if self._open[name]:
            while self._pop() != name:
                pass

    def finish(self) -> list[Block]:
        self._end_block()
        while self._stack:
            self._pop()
        densest_range = self._densest[1]
        level = 2 if len(densest_range) < len(self._blocks) else 1
        return [
            block._replace(in_densest=level * (index in densest_range))
            for index, block in enumerate(self._blocks)
        ]

    def _describe(self, name: str, attributes: str) -> _Element:
        parent = self._stack[-1]
        stack_index = len(self._stack)
        tokens, is_hidden = _parse_attributes(
            attributes if name not in ("html", "body") else ""
        )
        is_container = name in _BLOCK_TAGS and name not in _PROSE_TAGS
        level = (
            max(_CONTENT_LEVELS.get(token, 0) for token in (name, *tokens))
            * is_container
        )
        markers = (
            (tokens & _BOILERPLATE_NAMES)
            | ({name} & _BOILERPLATE_TAGS)
            | ({"hidden"} if is_hidden else set())
        )
        inherited_markers = parent.furniture
        # Drop misleading markers: a form or sidebar-named element may wrap a whole page, and headers hold headlines.
        if name == "main":
            inherited_markers = frozenset()
        elif level:
            inherited_markers -= {"form"}
        elif name == "h1" and parent.content_level == 2:
            inherited_markers -= {"header"}

        box_index = stack_index if name in _BLOCK_TAGS else parent.box
        container_index = stack_index if is_container else parent.container
        level = max(level, parent.content_level)
        in_link = parent.in_link or name == "a"
        return _Element(
            name,
            inherited_markers | markers,
            level,
            in_link,
            box_index,
            container_index,
            len(self._blocks),
        )

    def _pop(self) -> str:
        element = self._stack[-1]
        if element.name in _BLOCK_TAGS or (
            element.furniture and not self._stack[-2].furniture
        ):
            self._end_block()
        self._stack.pop()
        self._open[element.name] -= 1
        if element.own_words > self._densest[0]:
            self._densest = (
                element.own_words,
                range(element.first_block, len(self._blocks)),
            )
        return element.name

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            element, text = self._stack[-1], " ".join(words)
            block_tag = self._stack[element.box].name
            link_density = min(self._linked / (len(text) - len(words) + 1), 1.0)
            if not element.furniture:
                self._stack[element.container].own_words += len(words) * (
                    1 - link_density
                )
            features = (
                bool(element.furniture),
                element.content_level,
                block_tag == "h1",
                block_tag in _PROSE_TAGS,
            )
            self._blocks.append(
                Block(text, len(words), link_density, *map(int, features))
            )
        self._pieces, self._linked = [], 0
