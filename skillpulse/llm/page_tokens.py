"""Parse an HTML page into a tree of block elements and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags by category: block-level elements, elements treated as void, and boilerplate.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
}
# Words in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Modifier classes such as 'has-sidebar' do not mark the element itself as boilerplate.
_QUALIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Elements nested deeper than this are flattened into their parent, as in browsers. Their text is preserved.
_MAX_DEPTH = 100

# An unclosed construct consumes the rest of the page, so no character is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """An element with `children`, or a block of `text`. Nodes with the same label can be aligned."""

    tag: str
    label: str
    is_furniture: bool = False
    in_article: bool = False
    text: str = ""
    linked_chars: int = 0
    children: list = field(default_factory=list)

    def blocks(self) -> Iterator["Node"]:
        """Yield the text blocks under this node in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            node = stack.pop()
            if node.text:
                yield node
            elif not node.is_furniture:
                stack.extend(reversed(node.children))


def tokenize(page: str) -> Node:
    """Parse any string as HTML, inferring missing end tags and dropping scripts, styles, comments and inline tags."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            builder.write(page[position : match.start()])
        position = match.end()
        if match["closes"]:
            builder.close(match["tag"].lower())
        elif match["tag"]:
            builder.open(match["tag"].lower(), match["attributes"])
    builder.write(page[position:])
    builder.end_block()
    return builder.path[0]


class _TreeBuilder:
    def __init__(self):
        self.path = [Node("body", "body")]
        self._open = Counter()
        self._landmarks = {"main", "h1"}
        self._pieces = []
        self._linked_chars = 0
        self._in_link = False

    def write(self, raw: str) -> None:
        self._pieces.append(
            html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        self._linked_chars += self._in_link and len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self.path[-1]
            parent.children.append(
                Node(
                    parent.tag, TEXT, False, parent.in_article, text, self._linked_chars
                )
            )
        self._pieces, self._linked_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            element = _build_element(tag, attributes, self.path[-1].in_article)
            if tag in _BLOCK_TAGS or element.is_furniture or self._open[tag]:
                self._enter(element)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS or self._open[tag]:
            self.end_block()
            self._in_link, remaining_open = False, max(self._open[tag] - 1, 0)
            while self._open[tag] > remaining_open:
                self._leave()

    def _enter(self, element: Node) -> None:
        self.end_block()
        while element.tag in _BLOCK_TAGS and (
            self.path[-1].tag == "p"
            or self.path[-1].tag in _IMPLIED_END_TAGS.get(element.tag, ())
        ):
            self._leave()
        if element.tag in self._landmarks:
            # A form or boilerplate-like class around the first <main> or <h1> is a layout wrapper, not boilerplate.
            self._landmarks.remove(element.tag)
            for ancestor in self.path:
                ancestor.is_furniture &= (
                    ancestor.tag in _BOILERPLATE_TAGS or ancestor.tag == "header"
                )
        if len(self.path) < _MAX_DEPTH:
            self.path[-1].children.append(element)
            self.path.append(element)
            self._open[element.tag] += 1

    def _leave(self) -> None:
        self._open[self.path.pop().tag] -= 1


def _build_element(tag: str, attributes: str, in_article: bool) -> Node:
    label = tag
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or tag == "form"
        or (tag == "header" and not in_article)
    )
    if attributes:
        attr_values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        names = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role")
        ).split()
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
        words = set(
            re.findall(
                "[a-z0-9]+",
                " ".join(
                    name for name in names if not name.startswith(_QUALIFIER_PREFIXES)
                ),
            )
        )
        is_boilerplate |= (
            is_hidden
            or bool(words & _BOILERPLATE_WORDS)
            or ("header" in words and not in_article)
        )
        if names:
            label += "." + re.sub(r"[-_]\d+", "", names[0])
    return Node(tag, label, is_boilerplate, in_article or tag in ("article", "main"))
