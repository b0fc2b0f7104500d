"""Parse an HTML page into a tree of block-level elements and the text blocks between their tags."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that start a new text block, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form main menu nav td th".split()
)
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure header hgroup legend li ol p pre section summary "
    "table tbody tfoot thead tr ul".split()
)
# Elements with no readable text, followed by void elements, which have no content.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Optional end tags: start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dd": ({"dd", "dt"}, {"dl", "table"}),
    "dt": ({"dd", "dt"}, {"dl", "table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"table"}),
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits, which already exceeds the Unicode range: Python rejects integers with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Class names such as "has-sidebar" or "tag-social" describe a state or topic, not the element's role.
STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's text blocks from `first` (inclusive) to `stop` (exclusive)."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None" = field(repr=False)
    first: int
    stop: int = 0
    has_children: bool = False

    def holds(self, other: "Element") -> bool:
        return self.first <= other.first and other.stop <= self.stop


@dataclass(slots=True)
class Block:
    text: str
    linked: int
    element: Element


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", (), None, 0)]
        self.blocks = []
        self.current = self.elements[0]
        self.open = []
        self.places = {}
        self.parts, self.linked, self.unread = [], 0, 0

    def _innermost(self, tags) -> int:
        return max(
            [indices[-1] for tag in tags if (indices := self.places.get(tag))],
            default=-1,
        )

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, min(self.linked, len(text)), self.current))
        self.parts, self.linked = [], 0

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            tag, element, is_skipped = self.open.pop()
            self.places[tag].pop()
            self.unread -= is_skipped
            if element:
                self.end_block()
                element.stop, self.current = len(self.blocks), element.parent

    def handle_starttag(self, tag, attrs):
        is_block = tag in PROSE_TAGS or tag in LAYOUT_TAGS or tag == "hr"
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag) or (
            ("p",) if is_block else (),
            SKIPPED_TAGS,
        )
        if (
            stack_idx := self._innermost(tags_to_close)
        ) >= 0 and stack_idx > self._innermost(scope_tags):
            self.close_from(stack_idx)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if is_block:
                self.end_block()
            elif tag == "br":
                self.parts.append(" ")
            return
        attr_map = dict(attrs)
        is_skipped = (
            tag in SKIPPED_TAGS
            or "hidden" in attr_map
            or bool(HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
        )
        element = None
        if is_block and not self.unread:
            self.end_block()
            labels = " ".join(
                attr_map.get(key) or "" for key in ("class", "id", "role", "itemprop")
            )
            names = tuple(
                word.lower()
                for word in IDENTIFIER_WORD_PATTERN.findall(
                    STATE_CLASS_PATTERN.sub("", labels)
                )
            )
            element = Element(tag, names, self.current, len(self.blocks))
            self.elements.append(element)
            self.current.has_children, self.current = True, element
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, element, is_skipped))
        self.unread += is_skipped

    def handle_endtag(self, tag):
        stack_idx = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if stack_idx >= 0 and (
            tag in PROSE_TAGS
            or tag in LAYOUT_TAGS
            or self.open[stack_idx][2]
            or not self.open[-1][1]
        ):
            self.close_from(stack_idx)
        elif stack_idx >= 0:
            # Misnested tags: closing an inline element does not close a block that was opened inside it.
            self.places[tag].pop()
            self.places.setdefault("", []).append(stack_idx)
            self.open[stack_idx] = ("", None, False)
        elif tag == "p" and not self.unread:
            self.end_block()

    def handle_data(self, data):
        if not self.unread:
            self.parts.append(data)
            if self.places.get("a"):
                self.linked += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse `<![...` as a comment, as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements in preorder from the body, and the non-empty text blocks in document order.

    Character references are decoded, and whitespace within a block, including line breaks, collapses to one space.
    """
    parser = _PageParser()
    parser.feed(
        LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    parser.close_from(0)
    parser.end_block()
    parser.elements[0].stop = len(parser.blocks)
    return parser.elements, parser.blocks
